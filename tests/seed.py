"""The 17 seed rows from FIXTURES.md §2, with placeholder names. The four resulting fact rows total 1457.70."""

from datetime import datetime
from decimal import Decimal

SEED_TIMESTAMP = datetime(2026, 1, 1)

SHOP = {
    "shop_categories": [
        (1, "Electrónica", SEED_TIMESTAMP),
        (2, "Casa", SEED_TIMESTAMP),
        (3, "Accesorios", SEED_TIMESTAMP),
    ],
    "shop_products": [
        (1, "Micrófono", 1, Decimal("129.90"), True, SEED_TIMESTAMP),
        (2, "Ratón", 1, Decimal("249.00"), True, SEED_TIMESTAMP),
        (3, "Horno", 2, Decimal("899.00"), True, SEED_TIMESTAMP),
        (4, "Cargador", 3, Decimal("89.90"), True, SEED_TIMESTAMP),
    ],
    "shop_customers": [
        (1, "Cliente Uno", "c1@example.com", "Cusco", "PE", SEED_TIMESTAMP),
        (2, "Cliente Dos", "c2@example.com", "Huánuco", "PE", SEED_TIMESTAMP),
        (3, "Cliente Tres", "c3@example.com", "Piura", "PE", SEED_TIMESTAMP),
    ],
    "shop_orders": [
        (1, 1, datetime(2026, 6, 1, 10, 15), "DELIVERED"),
        (2, 2, datetime(2026, 6, 3, 16, 40), "SHIPPED"),
        (3, 1, datetime(2026, 6, 10, 9, 5), "CONFIRMED"),
    ],
    "shop_order_items": [
        (1, 1, 1, 1, Decimal("129.90")),
        (2, 1, 4, 2, Decimal("89.90")),
        (3, 2, 3, 1, Decimal("899.00")),
        (4, 3, 2, 1, Decimal("249.00")),
    ],
}

FACTS = [
    (20260601, 1, 1, 1, 1, Decimal("129.90"), Decimal("129.90")),
    (20260601, 1, 4, 1, 2, Decimal("89.90"), Decimal("179.80")),
    (20260603, 2, 3, 2, 1, Decimal("899.00"), Decimal("899.00")),
    (20260610, 1, 2, 3, 1, Decimal("249.00"), Decimal("249.00")),
]

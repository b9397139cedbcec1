"""Small extracts covering edge cases. All names, addresses and malformed text are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import zip_longest
from random import Random

_random = Random(11)
_pick = _random.choice
at = datetime.fromisoformat
EARLY = at("2025-05-05 05:05:05")
BIG_ID = 2**62

CATEGORIES = [
    (1, "Tools", EARLY),
    (2, "tools", EARLY),
    (3, "Tools ", EARLY),
    (4, "Tools", EARLY),
    (5, "", EARLY),
]
PRODUCTS = [
    (-7, "Saw", 1, Decimal("0.00"), True, EARLY),
    (1, " Ñandú lamp ", 2, Decimal("10.00"), False, EARLY),
    (2, "x" * 250, 99, Decimal("9999999999.99"), True, at("2026-07-01 00:00:00")),
    (3, "", 4, Decimal("-1.50"), True, at("2026-06-30 23:59:59.999999")),
    (10, "SAW", 3, Decimal("5.00"), True, at("2026-08-01 00:00:00")),
    (BIG_ID, "Lamp", 5, Decimal("7.25"), True, EARLY),
]
PRIOR_PRODUCTS = [
    (40, 1, "Lamp", "Tools", Decimal("9.00")),
    (3, 2, "Old", "Tools", Decimal("1.00")),
    (-2, 3, "", None, Decimal("-1.50")),
    (17, 4, "Withdrawn", None, Decimal("2.00")),
    (18, -7, "Saw", "Tools", Decimal("0.00")),
]
CUSTOMERS = [
    (-3, "Ana Uno", "A@example.com ", "Lima", "PE", EARLY),
    (1, "Bea Dos", "a@example.com", None, "PE", EARLY),
    (2, " ana uno", None, "LIMA", "pe", EARLY),
    (3, "Jose\u0301", "", "", "PE ", EARLY),
    (4, "José", " ", "", "CL", EARLY),
    (5, "Bea Dos", "\tb@example.com", None, "", at("2027-01-01 00:00:00")),
    (8, "a@example.com", "b@example.com", "email", "PER", EARLY),
    (BIG_ID, "\U0001f600" * 201, "b@example.com", "Lima", "PE", EARLY),
]
PRIOR_CUSTOMERS = [
    (9, 1, "Bea Dos", "Ica", "PE"),
    (-4, 2, " ana uno", "LIMA", "pe"),
    (30, 3, "José", None, None),
    (2, 6, "Gone", None, None),
    (5, 5, "Bea Dos", None, ""),
]

_ORDER_DATES = [
    None,
    *map(
        at,
        [
            "2025-12-31 23:59:59.999999",
            "2026-01-01 00:00:00",
            "2026-03-08 02:30:00",
            "2026-03-09 10:00:00",
        ],
    ),
    *map(
        at,
        [
            "2026-06-30 23:59:59",
            "2026-11-01 01:30:00",
            "2026-12-31 23:59:59.999999",
            "2027-01-01 00:00:00",
        ],
    ),
    *map(at, ["2000-02-29 00:00:00", "1500-03-01 12:00:00"]),
]
_STATUSES = ["CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED"] * 3 + [
    None,
    "",
    " shipped ",
    "SHIPPED\t",
    "LOST",
]
_CUSTOMER_IDS = [None, -3, 1, 1, 1, 2, 3, 5, 6, 77, BIG_ID]
_ORDER_IDS = [*range(-2, 70), 1, 2, 2, 3, None]
ORDERS = [
    (key, _pick(_CUSTOMER_IDS), _pick(_ORDER_DATES), _pick(_STATUSES))
    for key in _ORDER_IDS
]
ORDERS += [
    *ORDERS[10:16],
    (None, None, None, None),
    (None, None, None, None),
    (100, 1, _ORDER_DATES[3], "SHIPPED"),
]

_PRODUCT_IDS = [None, -7, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 10, 55, BIG_ID]
_PRICES = [
    None,
    *map(
        Decimal, ["0.00", "0.01", "-3.30", "10.00", "10.00", "19.99", "9999999999.99"]
    ),
]
LINES = [
    (
        _pick([key] * 20 + [None, 5]),
        _pick([None, *range(-3, 73)]),
        _pick(_PRODUCT_IDS),
        quantity,
        _pick(_PRICES),
    )
    for key, quantity in enumerate(
        [None, 0, -2, 1, 1, 2, 3, 100, 101, -101, 2**31 - 1] * 70
    )
]
LINES += [
    *LINES[:12],
    (None, None, None, None, None),
    (9001, 100, 1, 1000, Decimal("1000000000.00")),
    (9002, 100, 1, -1000, Decimal("1000000000.00")),
    (9003, 100, 1, 1000, Decimal("999999999.99")),
    (9004, -(2**63), 1, 1, Decimal("1.00")),
]

_VALID_BATCH_DATES = [
    date(2026, 3, 8),
    date(2026, 3, 9),
    date(2026, 6, 30),
    date(2026, 7, 1),
    date(2026, 11, 1),
]
_BATCHES = [
    (
        day,
        key,
        _pick(["Bea", "Bea", "bea "]),
        None,
        _pick([None, "", "Ica", "Ica"]),
        _pick(["PE", "PE", "PE   ", None]),
    )
    for day in _VALID_BATCH_DATES
    for key in _random.sample([-3, 1, 2, 77, 78, 70_000, BIG_ID], 5)
] + [
    (date(2026, 7, 2), 1, "\U0001f600" * 200, "e" * 201, "Wide email only", "PE"),
    (date(2026, 4, 1), None, "No id", None, None, None),
    (date(2026, 4, 1), None, "No id", None, None, None),
    (date(2026, 4, 1), 90, "Beside a null id", None, None, None),
    (date(2026, 5, 1), 2, None, None, "No name", "PE"),
    (date(2026, 12, 1), 1, "Twice", None, "Tacna", "PE"),
    (date(2026, 12, 1), 1, "Twice", None, None, "PE"),
    (date(2026, 12, 2), 91, "Equal", "one@example.com", None, "PE"),
    (date(2026, 12, 2), 91, "Equal", "two@example.com", None, "PE"),
    (date(2026, 12, 3), 3, "Wide", None, "c" * 100 + "\t", "PE"),
    (date(2026, 12, 4), 3, "n" * 201, None, None, " PE"),
]
BATCHES = [
    (key, *row) for key, row in enumerate(_random.sample(_BATCHES, len(_BATCHES)))
]

_FEED_PRICES = [
    None,
    "",
    " ",
    " 1.005 ",
    "-1.005",
    "+7",
    "1.",
    ".5",
    "1,5",
    "1e3",
    "NaN",
    "1.230",
    "1.2301",
    "-0.001",
]
_FEED_PRICES += [
    "9999999999.994",
    "9999999999.995",
    "1" * 50,
    "0" * 50 + "1",
    "0.004" + "9" * 60,
    "5\n",
    "\t5",
    "٣",
]
_FEED_FLAGS = [None, "", " TRUE ", "fAlSe", "1", "0", "yes", "t", "true\n"]
_FEED_TIMES = [
    None,
    "",
    "2026-02-28",
    "2026-02-29",
    "2024-02-29T23:59:59.999999999999",
    " 2026-03-08 02:30:00.000 ",
]
_FEED_TIMES += [
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31 23:59:59.0000001",
    "2026-01-01 24:00:00",
]
_FEED_TIMES += ["2026-01-01 00:00:60", "2026-1-1", "01/02/2026", "2026-01-01 10:00"]
_FEED_TIMES += ["2026-01-01T10:00:00Z", "2026-01-01\n"]
_FEED_NAMES = ["Saw", "Saw", "", "n" * 200 + "  ", "Lamp", None, "n" * 201]
FEED = [
    (
        100 - key,
        _FEED_NAMES[key % 7],
        [1, 2, 3, 4, 5, 1, 2, 3, 99, None][key % 10],
        *raw_values,
    )
    for key, raw_values in enumerate(
        zip_longest(_FEED_PRICES * 2, _FEED_FLAGS * 3, _FEED_TIMES * 2)
    )
]

COPY_CONFIG = [
    (9, "shop", "shop_orders", "landing", "orders", 5, True),
    (2, "any label", "shop_categories", "_Landing", "_names", 5, True),
    (3, "shop", "shop_products", "landing", "twice", -1, True),
    (4, "shop", "shop_customers", "LANDING", "Twice", 7, True),
    (5, "shop", "SHOP_ORDERS", "landing", "upper", 0, True),
    (6, "shop", "run_events", "landing", "events", 0, True),
    (7, "shop", "shop_orders", "landing", "../outside", 0, True),
    (8, "shop", "shop_orders", "landing", "line_break\n", 0, True),
    (1, "shop", "shop_order_items", "Landing", "ORDERS", 1, False),
    (10, "", "", "", "", 1, False),
]

_RUN_IDS = [
    None,
    "manual",
    "manual",
    "manual",
    "Manual",
    "manual ",
    "",
    *"abcdefghijkl",
]
_EVENT_STATUSES = (
    ["STARTED"] * 7
    + ["SUCCESS"] * 3
    + ["FAILED"] * 3
    + ["TIMEOUT", "success", "started", "", None]
)
_EVENT_BASE_TIMES = [
    at("2026-02-28 23:50:00"),
    at("2026-03-08 01:55:00"),
    at("2026-11-01 00:59:00"),
]
RUN_EVENTS = [
    (
        key,
        _pick(_RUN_IDS),
        _pick([None, "copy", "copy", "copy", "Copy", ""]),
        _pick(_EVENT_BASE_TIMES)
        + timedelta(
            minutes=_random.randrange(40), milliseconds=_pick([0, 0, 0, 400, 999])
        ),
        _pick(_EVENT_STATUSES),
        _pick([None, 0, 7, 2**40]),
    )
    for key in _random.sample(range(-50, 5000), 500)
]

_DICTIONARY = [
    "| Column | Type | Nullable | Key |\n| before_heading | INT | yes | |",
    "#\u00a0`a.one` ",
    "|---|\n| `COLUMN` | type |Nullable| KEY | More |\n|:---|---|",
    "|| `id` | INT | NO | PK | **the** key | extra ||\n  | a__b__c |\n| skipped | a---b |\n|\n| x | | maybe |",
    "\n| Column | Type |\n| not | counted |\n####### seven\n#no space\n\n|---|---|\n\n###### ``",
    "| column | type | nullable | key |\u2028| y \\| z | T | Yes | FK",
]
_NOTE = [
    "##### ****nested**** __twice__    spaced\r\n\r\n> quote *it*\r>no quote\x85>\x0b\u2003- item\x0c• glyph • more",
    "*\tstar\u2029٣٤.\u3000numbered\n1.no\n---\n----\n- \n2 * 3 * 4 and *a * b* and ***c***",
    "[a](b) [](c) [d]() [e [f](g) **open\nclosed** ` ` \n`\n**\n****\n\x1c\u200b\ufeff\n$1 \\ <b>&amp; %s \x00",
    "long " * 3000 + "**tail**",
]
_DIAGRAM = [
    "graph LR\n  %% A --> C\n\tA --> B\n A[ a.one ] \nA[ second ]\nB[\u00a0a.two]\nC[]\nD[x[1]]\nE[a.one]\nÑ[n]",
    "A-->B\nB\u2003-->\tC\nC --> D\nA --> E\nA -.-> D\nA --> Z\nA --> B --> C\nÑ --> A\nA --> D %% note\n| a | b |\n ",
]
_CYCLE = "P[a.two]\rQ[b.q]\rR[b.r]\rS[b.s]\rT[b.t]\rA[a.one]\rA --> P\rP --> Q\rQ --> R\rR --> Q\rR --> S\rT --> T"
_MATRIX = "| Source | `Target` |\n|---|---|\n| `a.one` | a.two |\n| a.one | a.two |\n"
_MATRIX += "| a.one | | x |\n| lone |\n| A | B |"
DOC_FILES = [
    (5, 1, "dictionary", "a/tables.md", "\n".join(_DICTIONARY)),
    (2, 1, "diagram", "a/flows.mmd", "\n".join(_DIAGRAM)),
    (3, 1, "diagram", "a/copy.mmd", "\n".join(_DIAGRAM)),
    (4, 1, "matrix", "a/flows.md", _MATRIX),
    (9, 1, "dictionary", "a/more.md", "\n".join(_NOTE)),
    (1, 1, "dictionary", "a/none.md", None),
    (6, 1, "note", "a/notes.md", "\n".join(_NOTE)),
    (7, 2, "diagram", "b/flows.mmd", _CYCLE),
    (8, 2, "matrix", "b/flows.md", ""),
    (10, 3, "Diagram", "c/flows.mmd", _CYCLE),
    (11, 3, "diagram", "c/none.mmd", None),
    (12, 4, "matrix", "d/flows.md", _MATRIX + "\n"),
    (13, 4, "note", "d/blank.md", " \n\t\n"),
]

_MARKDOWN_PIECES = [
    *"**__`[]()|#>-•.1ab  \t\xa0\r\n\n",
    "**",
    "---",
    "](",
    "\n|",
    "\n|",
    "\n# ",
    "\n> ",
    "\n1. ",
    "%%",
]
_MARKDOWN_PIECES += ["\n\n|Column|Type|Nullable|Key|\n|", "\n\n|source|target\n|"]
_DIAGRAM_LINES = [
    "{}[{}]",
    "{}[ t{} ]",
    "{} --> {}",
    "\t{}-->{} ",
    "{} --> {}",
    "{} -.-> {}",
    "%% {}[{}]",
]


def _generate_random_document(kind):
    if kind == "diagram":
        return "\n".join(
            _pick(_DIAGRAM_LINES).format(*_random.choices("ABCDE", k=2))
            for _ in range(14)
        )
    return "".join(_random.choices(_MARKDOWN_PIECES, k=300))


DOC_FILES += [
    (key, key % 5, kind, f"scrambled/{key}", _generate_random_document(kind))
    for key, kind in enumerate(
        ["dictionary", "matrix", "diagram", "note"] * 12, start=100
    )
]

# A later extract with deleted, duplicated, updated and inserted rows, and product IDs swapped between lines.
LATER_ORDERS = [
    *ORDERS[9:],
    *ORDERS[20:23],
    *((*order[:3], "DELIVERED") for order in ORDERS[:3]),
]
LATER_ORDERS += [(500, *ORDERS[30][1:])]
LATER_LINES = [*LINES[20:], *LINES[40:44], (9000, 500, 1, 1, Decimal("1.00"))]
LATER_LINES += [
    (*line[:2], other[2], *line[3:])
    for line, other in zip(LINES[:10], reversed(LINES[:10]))
]

TABLES = {
    "later_orders": LATER_ORDERS,
    "later_order_items": LATER_LINES,
    "shop_categories": CATEGORIES,
    "shop_products": PRODUCTS,
    "shop_customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "shop_order_items": LINES,
    "prior_dim_customer": PRIOR_CUSTOMERS,
    "prior_dim_product": PRIOR_PRODUCTS,
    "customer_batches": BATCHES,
    "product_feed": FEED,
    "copy_config": COPY_CONFIG,
    "run_events": RUN_EVENTS,
    "doc_files": DOC_FILES,
}

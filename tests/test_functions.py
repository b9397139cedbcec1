from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload import model
from starload.functions.dates import seconds_between, utc_now
from starload.functions.money import line_total
from starload.operators.calendar import build_date_dimension
from starload.operators.conform import apply_defaults, conform_to_schema
from tests.support import collect_tuples


def test_date_dimension_covers_leap_year(spark):
    days = {
        row[0]: row
        for row in collect_tuples(
            build_date_dimension(spark, date(2024, 1, 1), date(2024, 12, 31))
        )
    }
    assert len(days) == 366
    assert days[20240229] == (
        20240229,
        date(2024, 2, 29),
        2024,
        1,
        2,
        "February",
        29,
        4,
    )
    assert [days[20241201][-1], days[20241202][-1]] == [7, 1]


def test_date_dimension_accepts_custom_month_names(spark):
    month_names = [f"mes {month}" for month in range(1, 13)]
    assert (
        build_date_dimension(spark, date(2026, 6, 1), date(2026, 6, 1), month_names)
        .first()
        .month_name
        == "mes 6"
    )


def test_date_dimension_rejects_reversed_range(spark):
    with pytest.raises(ValueError, match="before it starts"):
        build_date_dimension(spark, date(2026, 1, 2), date(2026, 1, 1))


def test_line_total_is_null_on_overflow_or_null_input(frame):
    price = Decimal("9999999999.99")
    items_df = frame(
        "quantity int, unit_price decimal(12,2)",
        (100, price),
        (101, price),
        (-101, price),
        (None, price),
    )
    assert collect_tuples(items_df.select(line_total())) == [
        (Decimal("999999999999.00"),),
        (None,),
        (None,),
        (None,),
    ]


def test_seconds_between_ignores_session_dst_transition(frame):
    df = frame(
        "a timestamp_ntz, b timestamp_ntz",
        (datetime(2026, 3, 8, 1, 0, 0, 900), datetime(2026, 3, 8, 4)),
    )
    assert collect_tuples(df.select(seconds_between("a", "b"))) == [(3 * 3600 - 1,)]


def test_utc_now_returns_utc_truncated_to_seconds(spark):
    [(now,)] = collect_tuples(spark.range(1).select(utc_now()))
    assert now.microsecond == 0
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_conform_matches_columns_ignoring_case_and_order(frame):
    target_schema = StructType.fromDDL("id bigint, `a.b` decimal(4,1), absent date")
    assert collect_tuples(
        conform_to_schema(frame("`A.B` string, ID int", (" 1.25", 7)), target_schema)
    ) == [(7, Decimal("1.3"), None)]


@pytest.mark.parametrize(
    ("source", "value", "target", "stored"),
    [
        ("string", "1.25", "decimal(4,1)", Decimal("1.3")),
        ("double", 1.9, "int", 1),
        ("string", "2026-01-01T10:00:00.5", "timestamp_ntz", datetime(2026, 1, 1, 10)),
        ("timestamp_ntz", datetime(2026, 1, 1, 10), "date", date(2026, 1, 1)),
    ],
)
def test_conform_loses_precision_only_when_allowed(
    frame, source, value, target, stored
):
    df = frame(f"v {source}", (value,))
    target_schema = StructType.fromDDL(f"v {target}")
    assert collect_tuples(conform_to_schema(df, target_schema)) == [(stored,)]
    with pytest.raises(PySparkException, match="does not fit"):
        conform_to_schema(df, target_schema, allow_truncation=False).collect()


@pytest.mark.parametrize(
    ("source", "value", "target"),
    [("bigint", 2**40, "int"), ("string", "1", "boolean")],
)
def test_conform_raises_on_invalid_cast(frame, source, value, target):
    with pytest.raises(PySparkException, match="does not fit"):
        conform_to_schema(
            frame(f"v {source}", (value,)), StructType.fromDDL(f"v {target}")
        ).collect()


def test_conform_rejects_extra_columns_and_boolean_to_numeric_casts(frame):
    with pytest.raises(ValueError, match="no column for extra"):
        conform_to_schema(frame("v int, extra int"), StructType.fromDDL("v int"))
    with pytest.raises(TypeError, match="boolean does not convert"):
        conform_to_schema(frame("v boolean"), StructType.fromDDL("v int"))


def test_defaults_fill_missing_columns_but_not_explicit_nulls(frame):
    now = datetime(2026, 3, 8, 2, 30)
    customers_df = frame("full_name string", ("Ana",))
    assert collect_tuples(apply_defaults(customers_df, model.CUSTOMERS, now)) == [
        ("Ana", "PE", now)
    ]
    null_country_df = customers_df.withColumn(
        "country_code", F.lit(None).cast("string")
    )
    assert collect_tuples(apply_defaults(null_country_df, model.CUSTOMERS, now)) == [
        ("Ana", None, now)
    ]


@pytest.mark.parametrize(
    ("target", "exact", "lossy", "invalid"),
    [
        (
            "date",
            [" 2026-01-01", "2026-01-01T00:00:00.0"],
            ["2026-01-01 10:30:00"],
            ["2026-01-01 rubbish", "2026"],
        ),
        (
            "timestamp",
            ["2026-01-01 10:30:00.123456Z"],
            ["2026-01-01 10:30:00.1234567"],
            ["2026"],
        ),
        ("tinyint", ["-7", "+7.00"], ["7.5"], ["128"]),
        (
            "float",
            ["0.1", "-1.50e3", "0", "1200"],
            ["16777217", "1e-60"],
            ["1e60", "NaN"],
        ),
    ],
)
def test_string_casts_do_not_silently_lose_data(frame, target, exact, lossy, invalid):
    def cast_strings(texts, allow_truncation):
        return conform_to_schema(
            frame("v string", *zip(texts)),
            StructType.fromDDL(f"v {target}"),
            allow_truncation,
        ).collect()

    assert all(
        row.v is not None
        for row in cast_strings(exact, False) + cast_strings(lossy, True)
    )
    for text, allow_truncation in [
        *((text, False) for text in lossy + invalid),
        (invalid[0], True),
    ]:
        with pytest.raises(PySparkException, match="does not fit"):
            cast_strings([text], allow_truncation)

"""Date dimension generation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import ENGLISH_MONTHS, date_key, iso_weekday, month_name


def date_series(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one `full_date` row per day from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the calendar would end on {end_date}, before it starts on {start_date}"
        )
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("full_date")
    )


def expand_to_full_years(dates_df: DataFrame) -> DataFrame:
    """Return one `full_date` row for every day of each year present in `dates_df`."""
    years_df = dates_df.select(F.year("full_date").alias("year")).dropna().distinct()
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    year_end = F.make_date("year", F.lit(12), F.lit(31))
    return years_df.select(
        F.explode(F.sequence(F.unix_date(year_start), F.unix_date(year_end))).alias(
            "day"
        )
    ).select(F.date_from_unix_date("day").alias("full_date"))


def add_date_attributes(
    dates_df: DataFrame, month_names: Sequence[str] = ENGLISH_MONTHS
) -> DataFrame:
    """Derive the date dimension columns from `full_date`."""
    full_date = F.col("full_date")
    return dates_df.select(
        date_key(full_date).alias("date_sk"),
        full_date,
        F.year(full_date).cast("smallint").alias("year"),
        F.quarter(full_date).cast("tinyint").alias("quarter"),
        F.month(full_date).cast("tinyint").alias("month"),
        month_name(full_date, month_names).alias("month_name"),
        F.dayofmonth(full_date).cast("tinyint").alias("day"),
        iso_weekday(full_date).cast("tinyint").alias("day_of_week"),
    )


def build_date_dimension(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    month_names: Sequence[str] = ENGLISH_MONTHS,
) -> DataFrame:
    """Build the date dimension from `start_date` to `end_date`, inclusive."""
    return add_date_attributes(date_series(spark, start_date, end_date), month_names)

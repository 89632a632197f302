"""Contiguous date ranges. Their size depends on the date span, not on the input row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_sub,
    dayname,
    dayofmonth,
    explode,
    month,
    rpad,
    sequence,
    to_date,
    trunc,
    weekday,
    weekofyear,
    year,
)


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return weekday(date_col) + 1


def date_span(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Return one row with an array of all dates from min to max ``date_col``; null if no dates."""
    return df.agg(sequence(F.min(date_col), F.max(date_col)).alias("dates"))


def dates_around(timestamps: DataFrame, days_before: int, days_after: int) -> DataFrame:
    """Return each ``date`` in the given range around the values of single-column ``timestamps``."""
    days = timestamps.toDF("time").select(to_date("time").alias("day")).distinct()
    date_range = sequence(date_sub("day", days_before), date_add("day", days_after))
    return days.select(explode(date_range).alias("date"))


def build_calendar_dimension(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Build a calendar dimension covering the date range of ``df``.

    ``week_of_year`` is the ISO week but ``year`` is the calendar year, so 2023-01-01 is in week 52.
    ``month_name`` is padded to nine characters.
    """
    dates = date_span(df, date_col).select(explode("dates").alias("date"))
    return dates.select(
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        dayofmonth("date").alias("day"),
        iso_weekday("date").alias("day_of_week_iso"),
        dayname("date").alias("day_name_short"),
        rpad(date_format(trunc("date", "month"), "MMMM"), 9, " ").alias("month_name"),
        weekofyear("date").alias("week_of_year"),
        (iso_weekday("date") >= 6).alias("is_weekend"),
    )

"""Build the date dimension and join it to fact tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.days import is_public_holiday, iso_weekday
from ordermill.operators.series import generate_date_range

# New Year's Day, Labour Day and Christmas Day, as MM-dd.
YEARLY_HOLIDAYS = ("01-01", "05-01", "12-25")


def join_on_calendar_date(
    df: DataFrame, dates: DataFrame, date_col: str, how: str = "left"
) -> DataFrame:
    """Join ``dates``, which has one narrow row per ``calendar_dt``, to ``df`` on ``date_col``.

    ``dates`` has at most 366 rows per year regardless of fact table size, so it is broadcast.
    """
    return df.join(
        F.broadcast(dates.withColumnRenamed("calendar_dt", date_col)), date_col, how
    )


def get_public_holidays(dates: DataFrame) -> DataFrame:
    return dates.filter(is_public_holiday()).select("calendar_dt")


def with_holiday_flag(df: DataFrame, dates: DataFrame, date_col: str) -> DataFrame:
    """Add ``is_public_holiday``, which is false for dates missing from the calendar."""
    flagged = join_on_calendar_date(df, dates, date_col).withColumn(
        "is_public_holiday", is_public_holiday()
    )
    return flagged.drop("day_of_the_week_num", "working_day")


def extend_calendar(
    dates: DataFrame, start_date: date, end_date: date, holidays: Sequence[str]
) -> DataFrame:
    """Add a row for each missing date in the range, leaving existing dates unchanged."""
    is_holiday = F.date_format("calendar_dt", "MM-dd").isin(list(holidays))
    new_dates = (
        generate_date_range(dates.sparkSession, start_date, end_date, "calendar_dt")
        .join(dates, "calendar_dt", "left_anti")
        .withColumn("day_of_the_week_num", iso_weekday("calendar_dt"))
        .withColumn("working_day", (F.col("day_of_the_week_num") <= 5) & ~is_holiday)
    )
    return dates.selectExpr("*", "false as is_added").union(
        new_dates.selectExpr("*", "true")
    )


def with_working_days_between(
    df: DataFrame, dates: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Add the number of working days after ``start_col``, up to and including ``end_col``.

    Subtracting two running counts avoids joining each row to every day in between.
    """
    working_days = dates.filter("working_day").selectExpr(
        "calendar_dt", "true as is_working"
    )
    min_date, max_date = working_days.agg(
        F.min("calendar_dt"), F.max("calendar_dt")
    ).first()
    if min_date is None:
        return df.withColumn(output_col, F.expr("0L"))
    running_count = F.count("is_working").over(Window.orderBy("calendar_dt"))
    date_spine = generate_date_range(df.sparkSession, min_date, max_date, "calendar_dt")
    flagged_dates = date_spine.join(working_days, "calendar_dt", "left")
    counts = flagged_dates.select("calendar_dt", running_count.alias("count"))
    for date_col in (start_col, end_col):
        clamped = df.withColumn("_day", F.least(date_col, F.lit(max_date)))
        df = join_on_calendar_date(
            clamped, counts.withColumnRenamed("count", f"_by_{date_col}"), "_day"
        )
    working_day_count = F.expr(
        f"coalesce(_by_{end_col}, 0) - coalesce(_by_{start_col}, 0)"
    )
    return df.withColumn(output_col, working_day_count).drop(
        "_day", f"_by_{start_col}", f"_by_{end_col}"
    )


def explode_periods(df: DataFrame, date_col: str) -> DataFrame:
    """Explode rows by ``grain`` (month, year, all) and ``period``. Aggregate the input first."""
    stack_expr = f"""stack(3, 'month', date_format({date_col}, 'yyyy-MM'),
                           'year', date_format({date_col}, 'yyyy'),
                           'all', 'all') as (grain, period)"""
    return df.selectExpr("*", stack_expr)

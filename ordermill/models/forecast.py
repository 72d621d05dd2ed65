"""Multiplicative forecast of daily orders from trend, weekday, seasonality and public holidays.

The regression is fitted on log counts. This makes the factors additive and keeps outliers, such as
sale days with many times the usual volume, from inflating the forecast for other days.
"""

import logging
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.days import is_public_holiday
from ordermill.plans.holidays import calendar_with_orders
from ordermill.storage.scratch import materialize

log = logging.getLogger(__name__)

DAYS_PER_YEAR = 365.25
FOURIER_ORDER = 2
RIDGE_PENALTY = 0.005


def forecast_daily_orders(
    orders: DataFrame,
    dates: DataFrame,
    start_date: date,
    end_date: date,
    weekly_only: bool = False,
) -> DataFrame:
    """Return actual and predicted orders per calendar day in the range, training on earlier days."""
    daily_orders = materialize(calendar_with_orders(orders, dates))
    train_df = daily_orders.filter(F.col("calendar_dt") < start_date).withColumn(
        "label", F.log1p("order_count")
    )
    forecast_df = daily_orders.filter(
        F.col("calendar_dt").between(start_date, end_date)
    )
    num_train_days = train_df.count()
    if num_train_days:
        if num_train_days < int(DAYS_PER_YEAR) and not weekly_only:
            log.warning(
                "%d days can't tell trend from season; consider weekly_only",
                num_train_days,
            )
        features = _build_features(start_date, weekly_only)
        regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
        model = regression.fit(train_df.withColumn("features", features))
        forecast_df = model.transform(forecast_df.withColumn("features", features))
    else:
        forecast_df = forecast_df.withColumn("prediction", F.lit(0.0))
    return forecast_df.selectExpr(
        "calendar_dt",
        "order_count as actual_orders",
        "greatest(expm1(prediction), 0D) as predicted_orders",
    )


def _build_features(start_date: date, weekly_only: bool) -> Column:
    features = [
        is_public_holiday(),
        *(F.expr(f"weekday(calendar_dt) = {day}") for day in range(7)),
    ]
    if not weekly_only:
        years_sql = f"datediff(calendar_dt, date'{start_date}') / {DAYS_PER_YEAR}D"
        features.append(F.expr(years_sql))
        for harmonic in range(1, FOURIER_ORDER + 1):
            angle = F.expr(f"2 * pi() * {harmonic} * {years_sql}")
            features += [F.sin(angle), F.cos(angle)]
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))

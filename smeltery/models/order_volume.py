"""Forecast daily order counts per category to help detect incomplete data loads.

Expected orders = (linear trend of the daily total) x (weekday factor) x (category share). All
three are fitted with exponential decay weights that favor recent days. Days with no fact rows are
treated as missing loads and excluded from the fit.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    get,
    greatest,
    lit,
    sequence,
)

from smeltery.functions.aggregates import total
from smeltery.functions.dates import date_from_key
from smeltery.plans.sales import with_category
from smeltery.scratch import materialize

HALF_LIFE_DAYS = 90
# The slope is damped towards zero unless the history spans well over this many days.
DAMPING_DAYS = 14
FORECAST_DAYS = 14
WEEKDAYS = 7


@dataclass(frozen=True)
class Trend:
    """A daily order trend: `level + slope * day`, scaled by weekday factors (Monday to Sunday)."""

    level: float = 0.0
    slope: float = 0.0
    weekday_factors: tuple[float, ...] = (1.0,) * WEEKDAYS

    def expected(self, day_offset: Column, weekday: Column) -> Column:
        """Return the expected daily total, floored at zero."""
        baseline = greatest(self.level + self.slope * day_offset, lit(0.0))
        return baseline * get(lit(list(self.weekday_factors)), weekday)


def forecast_orders(
    fact_orders: DataFrame,
    dim_product: DataFrame,
    first_day: date,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and actual orders for `days` days from `first_day`, fitted on prior days."""
    counts = materialize(
        with_category(fact_orders, dim_product)
        .groupBy("date_sk", "category")
        .agg(count("category").alias("orders"))
        .select(date_from_key("date_sk").alias("full_date"), "category", "orders")
    )
    day_offset = datediff("full_date", lit(first_day)).cast("double")
    # The lower bound prevents weights from underflowing to zero for centuries-old history.
    weight = greatest(F.pow(lit(2.0), day_offset / HALF_LIFE_DAYS), lit(1e-100))
    history = counts.filter(day_offset < 0).withColumns(
        {"x": day_offset, "weight": weight}
    )

    moments = _compute_weekday_moments(history)
    weighted_orders = sum(row.y for row in moments)
    shares = history.filter("category IS NOT NULL").groupBy("category")
    shares = shares.agg(
        (total(col("weight") * col("orders")) / weighted_orders).alias("share")
    )

    horizon = sequence(lit(first_day), lit(first_day + timedelta(days=days - 1)))
    expected = col("share") * fit_trend(moments).expected(
        day_offset, F.weekday("full_date")
    )
    return (
        shares.withColumn("full_date", explode(horizon))
        .join(counts, ["category", "full_date"], "left")
        .select(
            "category",
            "full_date",
            coalesce("orders", lit(0)).alias("actual_orders"),
            expected.alias("forecast_orders"),
        )
    )


def _compute_weekday_moments(history: DataFrame) -> list[Row]:
    """Collect the weighted sums for a least-squares fit, one row per weekday (at most seven)."""
    daily_totals = history.groupBy("full_date", "x", "weight").agg(
        F.sum("orders").alias("y")
    )
    terms = {"w": "1", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    sums = [expr(f"sum(weight * {term}) AS {name}") for name, term in terms.items()]
    return (
        daily_totals.groupBy(F.weekday("full_date").alias("weekday"))
        .agg(*sums)
        .collect()
    )


def fit_trend(moments: list[Row]) -> Trend:
    """Fit a weighted least-squares line and weekday factors (observed / fitted orders)."""
    if not moments:
        return Trend()
    weight = sum(row.w for row in moments)
    x, y, xx, xy = (
        sum(row[name] for row in moments) / weight for name in ("x", "y", "xx", "xy")
    )
    slope = (xy - x * y) / (xx - x * x + DAMPING_DAYS**2)
    level = y - slope * x
    factors = [1.0] * WEEKDAYS
    for row in moments:
        fitted = level * row.w + slope * row.x
        if fitted > 0:
            factors[row.weekday] = row.y / fitted
    return Trend(level, slope, tuple(factors))

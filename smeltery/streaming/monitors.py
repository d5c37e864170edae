"""Streaming aggregations over bronze orders: hourly data quality metrics and daily revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit, split
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.dates import truncate_to_hour
from smeltery.jobs.run import Run
from smeltery.operators.merge import union_all
from smeltery.operators.rules import REASON_SEPARATOR, reason_text, filter_valid
from smeltery.plans.cleaning import validate_bronze
from smeltery.plans.entities import ORDERS
from smeltery.streaming.newest import stage_newest
from smeltery.streaming.runner import Stream

HOURLY_QUALITY = "hourly_order_quality"
DAILY_REVENUE = "daily_revenue"
COUNTED_ORDERS = "counted_orders"


def monitor_order_quality(stream: Stream, bronze_orders: DataFrame) -> StreamingQuery:
    """Track the count and share of valid rows and of each rule's failures per ingestion hour.

    The streaming state holds one counter per hour and combination of rejection reasons. It stays
    small without a watermark, so rows are counted in their ingestion hour however late they arrive.
    """
    outcomes = coalesce(reason_text(ORDERS.rules(stream.now())), lit("valid"))
    counters = bronze_orders.groupBy(
        truncate_to_hour("ingestion_ts").alias("window_start"),
        outcomes.alias("outcomes"),
    ).count()
    return stream.start(counters, _write_quality_metrics, output_mode="complete")


def _write_quality_metrics(run: Run, counters: DataFrame) -> None:
    metrics_df = (
        counters.withColumn(
            "hour_rows", F.sum("count").over(Window.partitionBy("window_start"))
        )
        .withColumn("outcome", explode(split("outcomes", REASON_SEPARATOR)))
        .groupBy("window_start", "outcome")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) / max(hour_rows) AS share"),
        )
    )
    run.warehouse.replace(HOURLY_QUALITY, metrics_df)


def monitor_daily_revenue(stream: Stream, bronze_orders: DataFrame) -> StreamingQuery:
    """Track orders, units and amount by order date and status, using each order's latest row."""
    return stream.start(bronze_orders, update_daily_revenue)


def update_daily_revenue(run: Run, batch: DataFrame) -> None:
    """Retract the previous contributions of a micro-batch's orders and add their current ones.

    The totals are committed before the underlying orders. A micro-batch replayed after a restart
    therefore either still reads the previous orders or finds the totals already committed.
    """
    warehouse = run.warehouse
    incoming_df = validate_bronze(
        batch.filter("order_id IS NOT NULL"), ORDERS, run.as_of
    )
    selection, staged = stage_newest(warehouse, COUNTED_ORDERS, ORDERS, incoming_df)
    if not warehouse.has_load(DAILY_REVENUE, run.run_id):
        revenue_dfs = [
            _compute_revenue_delta(staged.read(), 1),
            _compute_revenue_delta(selection.rows, -1),
        ]
        if warehouse.exists(DAILY_REVENUE):
            revenue_dfs.append(warehouse.read(DAILY_REVENUE))
        sum_exprs = (F.sum(name).alias(name) for name in ("orders", "units", "amount"))
        totals_df = (
            union_all(revenue_dfs)
            .groupBy("order_date", "status", "unsummable")
            .agg(*sum_exprs)
        )
        warehouse.replace(DAILY_REVENUE, totals_df, load=run.run_id)
    warehouse.rewrite(selection, staged)


def get_revenue_totals(daily_revenue: DataFrame) -> DataFrame:
    """Return orders, units and amount by date and status from the revenue stream's output."""
    return (
        daily_revenue.filter("orders > 0")
        .groupBy("order_date", "status")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
            expr("sum(coalesce(unsummable * orders, double(amount))) AS amount"),
        )
    )


def _compute_revenue_delta(validated_orders_df: DataFrame, sign: int) -> DataFrame:
    """Return each valid order's signed contribution to the revenue totals.

    Amounts are cast to decimal because retracting a double would leave a rounding error. Amounts
    that do not fit the decimal type, such as infinity, are counted in separate rows instead.
    """
    decimal_amount = f"try_cast({sign} * total_amount AS decimal(28, 2))"
    return filter_valid(validated_orders_df).selectExpr(
        "order_date",
        "status",
        f"IF({decimal_amount} IS NULL, total_amount, NULL) AS unsummable",
        f"{sign} AS orders",
        f"{sign} * coalesce(quantity, 0) AS units",
        f"coalesce({decimal_amount}, 0) AS amount",
    )

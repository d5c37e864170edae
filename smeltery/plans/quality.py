"""Data quality reports on the bronze layer: cleaning outcomes, duplicates and late arrivals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nullif,
    split,
    struct,
    when,
    xxhash64,
)

from smeltery.operators.joins import lookup
from smeltery.operators.merge import union_all
from smeltery.operators.rules import REASON_COLUMN, REASON_SEPARATOR, filter_rejected
from smeltery.operators.sizes import get_shuffle_partitions
from smeltery.plans.cleaning import (
    validate_latest,
    validate_per_load,
    validate_bronze,
    get_latest_per_load,
    build_silver,
)
from smeltery.plans.entities import ENTITIES, ORDER_STATUSES, ORDERS, Entity

WEEK_DAYS = 7
MONTH_DAYS = 30


def count_cleaning_outcomes(
    bronze_orders: DataFrame,
    bronze_customers: DataFrame,
    bronze_products: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Count the bronze rows that each cleaning step keeps, quarantines and drops as duplicates."""

    def count_outcomes(entity: Entity, bronze: DataFrame) -> DataFrame:
        input_counts = bronze.selectExpr(
            "count(*) AS row_count_in",
            f"count_if({entity.key} IS NULL) AS null_id_rows",
        )
        validation_counts = validate_latest(bronze, entity, as_of).selectExpr(
            "count(*) AS checked", f"count({REASON_COLUMN}) AS quarantined_count"
        )
        return union_all([input_counts, validation_counts]).selectExpr(
            f"'{entity.silver}' AS step_name",
            "sum(row_count_in) AS row_count_in",
            "sum(checked) - sum(quarantined_count) AS row_count_out",
            "sum(quarantined_count) AS quarantined_count",
            "sum(null_id_rows) AS null_id_rows",
            "sum(row_count_in) - sum(checked) AS duplicates_removed",
        )

    return union_all(
        map(
            count_outcomes, ENTITIES, (bronze_orders, bronze_customers, bronze_products)
        )
    )


def count_rejection_reasons(
    bronze_orders: DataFrame,
    bronze_customers: DataFrame,
    bronze_products: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Per entity and rule, report failed rows, rows failing only that rule, and failure rate."""
    validated = union_all(
        validate_latest(bronze, entity, as_of).select(
            lit(entity.name).alias("entity"), REASON_COLUMN
        )
        for entity, bronze in zip(
            ENTITIES, (bronze_orders, bronze_customers, bronze_products)
        )
    )
    reason_counts = validated.groupBy("entity", REASON_COLUMN).count()
    with_totals = reason_counts.withColumns(
        {
            "checked": F.sum("count").over(Window.partitionBy("entity")),
            "reasons": split(REASON_COLUMN, REASON_SEPARATOR),
        }
    )
    return (
        with_totals.withColumn("reason", explode("reasons"))
        .groupBy("entity", "reason")
        .agg(
            expr("sum(count) AS failed_rows"),
            expr("sum(IF(size(reasons) = 1, count, 0)) AS sole_reason_rows"),
            expr("sum(count) / max(checked) AS failed_share"),
        )
    )


def build_rejection_history(bronze_orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return the first rejection time, reason and recovery time of each order ever rejected.

    `recovered_at` is the first load after the last rejected one, null while the order is still
    quarantined. Only the few orders with at least one invalid row are ranked.
    """
    invalid_ids = (
        filter_rejected(validate_bronze(bronze_orders, ORDERS, as_of))
        .select("order_id")
        .distinct()
    )
    candidates = lookup(bronze_orders, invalid_ids, "order_id", "left_semi")
    order_window = Window.partitionBy("order_id").orderBy("ingestion_ts")
    loads = validate_per_load(candidates, ORDERS, as_of).select(
        "order_id",
        REASON_COLUMN,
        when(isnotnull(REASON_COLUMN), col("ingestion_ts")).alias("rejected_at"),
        lead("ingestion_ts").over(order_window).alias("next_load"),
    )
    history = loads.groupBy("order_id").agg(
        count("*").alias("loads"),
        count("rejected_at").alias("rejected_loads"),
        F.min("rejected_at").alias("first_rejected_at"),
        min_by(REASON_COLUMN, "rejected_at").alias("first_reason"),
        max_by("next_load", "rejected_at").alias("recovered_at"),
    )
    return history.filter("rejected_loads > 0")


def find_duplicate_orders(bronze_orders: DataFrame, as_of: datetime) -> DataFrame:
    """Find duplicate bronze orders, distinguishing exact duplicates from conflicting versions.

    `newest_versions` > 1 means deduplication needs a tiebreaker beyond ingestion time. Each
    distinct count has its own grouping set, so hot keys are partially aggregated before the shuffle.
    """
    value_columns = [
        name for name in ORDERS.columns if name not in ("order_id", "source_file")
    ]
    orders = bronze_orders.filter("order_id IS NOT NULL").withColumn(
        "load", col("ingestion_ts")
    )
    grouped_counts = orders.groupingSets(
        [
            ["order_id", "load"],
            ["order_id", "source_file"],
            ["order_id", *value_columns],
        ],
        *("order_id", "load", "source_file", *value_columns),
    ).agg(
        expr("grouping(load) = 0 AS is_load"),
        expr("grouping(source_file) = 0 AS is_file"),
        expr("grouping(status) = 0 AS is_version"),
        count("*").alias("copies"),
        F.max("ingestion_ts").alias("last_seen"),
    )
    counts_by_last_load = grouped_counts.groupBy("order_id", "last_seen").agg(
        expr("sum(IF(is_load, copies, 0)) AS bronze_rows"),
        count_if("is_load").alias("loads"),
        count_if("is_file").alias("files"),
        count_if("is_version").alias("versions"),
    )
    duplicates = (
        counts_by_last_load.groupBy("order_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("bronze_rows", "loads", "files", "versions")
            ),
            max_by("versions", "last_seen").alias("newest_versions"),
        )
        .filter("bronze_rows > 1")
    )
    silver = build_silver(bronze_orders, ORDERS, as_of).selectExpr(
        "order_id", "1L AS silver_rows"
    )
    return duplicates.join(silver, "order_id", "left").fillna({"silver_rows": 0})


def summarize_late_arrivals(bronze_orders: DataFrame) -> DataFrame:
    """Bucket each load's new orders by the delay between order date and ingestion."""
    first_arrivals = (
        bronze_orders.filter("order_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(xxhash64("order_id"), "order_id")
        .agg(F.min(struct("ingestion_ts", "order_date")).alias("first"))
        .select("first.*")
    )
    daily_counts = first_arrivals.groupBy("ingestion_ts", "order_date").count()
    delay = datediff(col("ingestion_ts").cast("date"), "order_date")
    buckets = {
        "dated_ahead": delay < 0,
        "within_week": delay.between(0, WEEK_DAYS),
        "within_month": delay.between(WEEK_DAYS + 1, MONTH_DAYS),
        "older": delay > MONTH_DAYS,
    }
    order_count = col("count")
    return daily_counts.groupBy("ingestion_ts").agg(
        F.sum(order_count).alias("new_orders"),
        *(
            F.sum(when(cond, order_count).otherwise(0)).alias(name)
            for name, cond in buckets.items()
        ),
        F.max(delay).alias("max_delay_days"),
        count("*").alias("days_touched"),
    )


def count_status_transitions(bronze_orders: DataFrame) -> DataFrame:
    """Count status transitions between consecutive loads of the same order.

    The latest row takes precedence, so a `backward` transition, such as delivered to pending,
    means a stale file has overwritten a fact. A null or unrecognized status gives `unknown`.
    """

    def get_status_rank(column: str) -> Column:
        return nullif(array_position(lit(list(ORDER_STATUSES)), col(column)), lit(0))

    # Prune the ranking columns after status: they only break ties among rows with the same status.
    ranking = ORDERS.ranking(bronze_orders.columns)
    pruned_orders = bronze_orders.select(
        "order_id", *ranking[: ranking.index("status") + 1]
    )
    order_window = Window.partitionBy("order_id").orderBy("ingestion_ts")
    transitions = (
        get_latest_per_load(pruned_orders, ORDERS)
        # IDs and statuses compress so well that Spark would sort millions of rows in a single task.
        .repartition(get_shuffle_partitions(bronze_orders.sparkSession), "order_id")
        .withColumn("before", lag(struct("status")).over(order_window))
        .filter("before IS NOT NULL AND NOT before.status <=> status")
        .groupBy(
            col("before.status").alias("from_status"), col("status").alias("to_status")
        )
        .agg(count("*").alias("moves"))
    )
    rank_gap = get_status_rank("to_status") - get_status_rank("from_status")
    direction = (
        when(rank_gap > 0, "forward")
        .when(rank_gap < 0, "backward")
        .otherwise("unknown")
    )
    return transitions.withColumn("direction", direction)


def detect_file_revisions(bronze_orders: DataFrame) -> DataFrame:
    """Classify each order file in each load as new, unchanged or revised.

    Upstream edits to a delivered file silently change history. Contents are compared using
    order-independent checksums, so only one row per file and load is shuffled.
    """
    # Spark's hash functions skip nulls, so include null flags to capture their positions.
    values = [*ORDERS.columns, *map(isnull, ORDERS.columns)]
    checksum = struct(
        count("*").alias("row_count"),
        bit_xor(xxhash64(*values)),
        F.sum(F.hash(*values)),
    )
    file_loads = bronze_orders.groupBy("source_file", "ingestion_ts").agg(
        checksum.alias("content")
    )
    file_window = Window.partitionBy("source_file").orderBy("ingestion_ts")
    return file_loads.withColumn("before", lag("content").over(file_window)).selectExpr(
        "source_file",
        "ingestion_ts",
        "content.row_count",
        "before.row_count AS previous_row_count",
        """CASE WHEN before IS NULL THEN 'first'
                WHEN before = content THEN 'same'
                ELSE 'revised' END AS verdict""",
    )

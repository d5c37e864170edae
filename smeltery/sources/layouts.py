"""Table partition specs. A row's partition depends only on its values, not on table size."""

from __future__ import annotations

from typing import NamedTuple

PARTITION_COLUMNS = LOAD_DAY, ORDER_MONTH, ID_BUCKET = (
    "load_day",
    "order_month",
    "id_bucket",
)

# Spark config key and default for the bucket count of a new dimension table.
BUCKETS_CONFIG_KEY = "spark.smeltery.buckets"
DEFAULT_BUCKETS = 8


class PartitionSpec(NamedTuple):
    """A partition column and its SQL expression. `key` is set if that ID alone determines it."""

    column: str
    sql: str
    key: str | None = None

    @property
    def follows_loads(self) -> bool:
        """Whether rows from the same load share a partition, so no shuffle is needed."""
        return self.column == LOAD_DAY

    @property
    def follows_time(self) -> bool:
        """Whether partitioning is by day or month, so a file or merge usually touches few."""
        return self.column != ID_BUCKET


def get_partition_spec(table: str, num_buckets: int) -> PartitionSpec | None:
    """Return the partition spec for a new table, or None for small or fully overwritten tables.

    Raw rows are partitioned by load day (yyyyMMdd) and orders by order month (yyyyMM), with 0 for
    unknown dates. Dimensions are bucketed by a hash of the ID; closed versions go in bucket -1.
    """

    def bucket_sql(key: str) -> str:
        return f"pmod(xxhash64({key}), {num_buckets})"

    def month_sql(date_column: str) -> str:
        return f"(year({date_column}) * 100 + month({date_column}))"

    match table:
        case (
            "bronze_orders"
            | "bronze_customers"
            | "bronze_products"
            | "customer_records"
        ):
            day_sql = f"{month_sql('ingestion_ts')} * 100 + day(ingestion_ts)"
            return PartitionSpec(LOAD_DAY, f"coalesce({day_sql}, 0)")
        case (
            "silver_orders"
            | "quarantine_orders"
            | "quarantine_fact_orders"
            | "counted_orders"
        ):
            return PartitionSpec(ORDER_MONTH, f"coalesce({month_sql('order_date')}, 0)")
        case "fact_orders":
            return PartitionSpec(ORDER_MONTH, "coalesce(date_sk div 100, 0)")
        case "silver_products" | "dim_product":
            return PartitionSpec(ID_BUCKET, bucket_sql("product_id"), "product_id")
        case "customer_history":
            return PartitionSpec(ID_BUCKET, bucket_sql("customer_id"), "customer_id")
        case "dim_customer":
            return PartitionSpec(
                ID_BUCKET, f"IF(is_current, {bucket_sql('customer_id')}, -1)"
            )
    return None

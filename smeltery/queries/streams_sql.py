"""Expected results of `streams` in DuckDB SQL, independent of micro-batch boundaries."""

from smeltery.queries.cleaning_sql import (
    SILVER_ORDERS,
    deduplicate_sql,
    validate_sql,
    validate_latest_sql,
    valid,
)
from smeltery.queries.history_sql import CUSTOMER_HISTORY_REBUILD
from smeltery.queries.ingestion_sql import INGEST_ORDERS
from smeltery.queries.star_sql import (
    FACT_COLUMNS,
    PRIOR_CUSTOMERS,
    PRIOR_PRODUCTS,
    PRODUCT_COLUMNS,
    filter_resolved_orders,
    upsert_sql,
)


def _latest_eligible_facts_sql(customers_sql: str, products_sql: str) -> str:
    eligible_sql = filter_resolved_orders(
        valid(validate_sql("orders")), customers_sql, products_sql
    )
    return f"SELECT {FACT_COLUMNS} FROM ({deduplicate_sql('orders', eligible_sql, 'order_id')})"


_LATEST_VALID_PRODUCTS = deduplicate_sql(
    "products", valid(validate_sql("products")), "product_id"
)

STREAM_INGEST_ORDERS = f"SELECT * EXCLUDE (run_id, ingestion_ts) FROM ({INGEST_ORDERS})"
STREAM_SILVER_ORDERS = (
    f"SELECT * FROM ({validate_latest_sql('orders')}) WHERE order_id IS NOT NULL"
)
STREAM_CUSTOMER_HISTORY = CUSTOMER_HISTORY_REBUILD
STREAM_DIM_PRODUCT = upsert_sql(
    "prior_dim_product",
    f"SELECT {PRODUCT_COLUMNS} FROM ({_LATEST_VALID_PRODUCTS})",
    "product_id",
)
STREAM_FACT_ORDERS = upsert_sql(
    "prior_fact_orders",
    _latest_eligible_facts_sql(PRIOR_CUSTOMERS, PRIOR_PRODUCTS),
    "order_id",
)
STREAM_FACT_LATE_DIMENSIONS = _latest_eligible_facts_sql(
    valid(validate_sql("customers")), valid(validate_sql("products"))
)

_ORDER_VERSIONS = validate_sql(
    "orders", deduplicate_sql("orders", INGEST_ORDERS, "order_id, source_file")
)
_LATEST_LOADED_ORDERS = deduplicate_sql(
    "orders", "FROM versions WHERE state = 'loaded'", "order_id"
)

STREAM_ORDERS_TO_FACTS = f"""
WITH versions AS (
    SELECT *, CASE WHEN quarantine_reason IS NOT NULL THEN 'rejected'
                   WHEN customer_id IN ({PRIOR_CUSTOMERS}) AND product_id IN ({PRIOR_PRODUCTS})
                   THEN 'loaded' ELSE 'orphan' END AS state
    FROM ({_ORDER_VERSIONS}) WHERE order_id IS NOT NULL
)
SELECT * EXCLUDE (run_id)
FROM (SELECT order_id, count(*) AS raw_rows FROM ({INGEST_ORDERS}) GROUP BY order_id)
JOIN (SELECT order_id, max(source_file) AS source_file, arg_max(state, source_file) AS state
      FROM versions GROUP BY order_id) USING (order_id)
FULL JOIN (
    {upsert_sql("prior_fact_orders", f"SELECT {FACT_COLUMNS} FROM ({_LATEST_LOADED_ORDERS})", "order_id")}
) USING (order_id)
"""

STREAM_ORDER_QUALITY = f"""
SELECT window_start, outcome, count(*) AS row_count, count(*) / any_value(hour_rows) AS share
FROM (SELECT *, unnest(string_split(coalesce(quarantine_reason, 'valid'), '; ')) AS outcome
      FROM (SELECT date_trunc('hour', ingestion_ts) AS window_start, quarantine_reason,
                   count(*) OVER (PARTITION BY window_start) AS hour_rows
            FROM ({validate_sql("orders")})))
GROUP BY window_start, outcome
"""

STREAM_DAILY_REVENUE = f"""
SELECT order_date, status, count(*) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount), 0) AS amount
FROM ({SILVER_ORDERS})
GROUP BY order_date, status
"""

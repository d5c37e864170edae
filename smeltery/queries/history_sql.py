"""DuckDB SQL equivalents of the `history` queries. These replays evaluate each load explicitly."""

from smeltery.queries.cleaning_sql import (
    AS_OF,
    CUSTOMER_CONTENT,
    EMAIL,
    PRODUCT_CONTENT,
    RANKING,
    BRONZE_SQL,
    SILVER_CUSTOMERS,
    SILVER_PRODUCTS,
    deduplicate_sql,
    validate_sql,
    validate_per_load_sql,
    valid,
)
from smeltery.queries.star_sql import (
    TRACKED_COLUMNS_CHANGED,
    FACT_COLUMNS,
    FACT_DATE,
    TRACKED_COLUMNS,
    CUSTOMER_VERSION_COLUMNS,
)


def effective_at_sql(timestamp: str) -> str:
    """Build a predicate that checks whether a customer version is effective at `timestamp`."""
    return f"effective_from <= {timestamp} AND (effective_to IS NULL OR effective_to > {timestamp})"


def _contiguous_history_sql(query: str, ts_column: str) -> str:
    window = f"OVER (PARTITION BY customer_id ORDER BY r.{ts_column})"
    return f"""
        SELECT {CUSTOMER_VERSION_COLUMNS}, r.{ts_column} AS effective_from, lead(r.{ts_column}) {window} AS effective_to,
               lead(r.{ts_column}) {window} IS NULL AS is_current
        FROM (FROM ({query}) r QUALIFY ({TRACKED_COLUMNS}) IS DISTINCT FROM lag(({TRACKED_COLUMNS})) {window}) r"""


def _silver_snapshots_sql(source: str) -> str:
    key = RANKING[source][0]
    cumulative_sql = (
        f"FROM ({BRONZE_SQL[source]}) JOIN moments ON ingestion_ts <= moment"
    )
    return valid(
        validate_sql(source, deduplicate_sql(source, cumulative_sql, f"moment, {key}"))
    )


_CHANGED_COLUMN_NAMES = ", ".join(
    f"if(bool_or(s.{name} IS DISTINCT FROM v.{name}), '{name}', NULL)"
    for name in TRACKED_COLUMNS.split(", ")
)

DIM_CUSTOMER_PENDING_CHANGES = f"""
SELECT id AS customer_id, change_kind,
       if(change_kind IN ('changed', 'null_only'), names, NULL) AS changed_columns
FROM (SELECT coalesce(s.customer_id, v.customer_id) AS id,
             concat_ws(',', {_CHANGED_COLUMN_NAMES}) AS names,
             CASE WHEN count(v.customer_id) = 0 THEN 'new'
                  WHEN count(s.customer_id) = 0 THEN 'absent'
                  WHEN bool_or({TRACKED_COLUMNS_CHANGED}) THEN 'changed'
                  WHEN names != '' THEN 'null_only'
                  ELSE 'unchanged' END AS change_kind
      FROM ({SILVER_CUSTOMERS}) s
      FULL JOIN (FROM prior_dim_customer WHERE is_current) v ON s.customer_id = v.customer_id
      GROUP BY id)
"""

_OVERWRITTEN_COLUMN_NAMES = ", ".join(
    f"if(s.{name} IS DISTINCT FROM d.{name}, '{name}', NULL)"
    for name in f"{PRODUCT_CONTENT}, updated_at".split(", ")
)

DIM_PRODUCT_PENDING_CHANGES = f"""
SELECT product_id, 'overwrite' AS action, concat_ws(',', {_OVERWRITTEN_COLUMN_NAMES}) AS changed_columns,
       d.unit_cost AS old_unit_cost, s.unit_cost AS new_unit_cost,
       s.updated_at < d.updated_at AS goes_back
FROM ({SILVER_PRODUCTS}) s JOIN prior_dim_product d USING (product_id)
WHERE changed_columns != ''
UNION ALL
SELECT product_id, 'insert', NULL, NULL, unit_cost, false
FROM ({SILVER_PRODUCTS}) ANTI JOIN prior_dim_product USING (product_id)
"""

DIM_CUSTOMER_REPLAY = f"""
WITH RECURSIVE moments AS (
    SELECT DISTINCT ingestion_ts AS moment, dense_rank() OVER (ORDER BY ingestion_ts) AS load_no
    FROM bronze_customers
), silver AS MATERIALIZED ({_silver_snapshots_sql("customers")}),
states AS (
    SELECT 0::BIGINT AS merged, {CUSTOMER_VERSION_COLUMNS}, effective_from, effective_to, is_current
    FROM prior_dim_customer FULL JOIN (SELECT 'keeps an empty dimension going') ON false
    UNION ALL (
        WITH opening AS (
            FROM silver s
            WHERE load_no = (SELECT max(merged) + 1 FROM states)
              AND (NOT EXISTS (FROM states v WHERE v.customer_id = s.customer_id AND is_current)
                   OR EXISTS (FROM states v
                              WHERE v.customer_id = s.customer_id AND is_current AND {TRACKED_COLUMNS_CHANGED}))
        )
        SELECT merged + 1, {CUSTOMER_VERSION_COLUMNS}, effective_from,
               coalesce(if(is_current, moment, NULL), effective_to), is_current AND moment IS NULL
        FROM states LEFT JOIN (SELECT customer_id, moment FROM opening) USING (customer_id)
        WHERE merged < (SELECT count(*) FROM moments)
        UNION ALL
        SELECT load_no, {CUSTOMER_VERSION_COLUMNS}, moment, NULL, true FROM opening
    )
)
SELECT * EXCLUDE (merged) FROM states
WHERE merged = (SELECT count(*) FROM moments) AND customer_id IS NOT NULL
"""

FACT_ORDERS_REPLAY = f"""
WITH moments AS (
    SELECT ingestion_ts AS moment FROM bronze_orders
    UNION SELECT ingestion_ts FROM bronze_customers
    UNION SELECT ingestion_ts FROM bronze_products
), customers AS ({_silver_snapshots_sql("customers")}),
products AS ({_silver_snapshots_sql("products")})
SELECT {FACT_COLUMNS}, min(moment) OVER (PARTITION BY order_id) AS first_loaded_at
FROM ({_silver_snapshots_sql("orders")}) o
WHERE EXISTS (FROM customers c WHERE c.customer_id = o.customer_id AND c.moment <= o.moment)
  AND EXISTS (FROM products p WHERE p.product_id = o.product_id AND p.moment <= o.moment)
QUALIFY moment = max(moment) OVER (PARTITION BY order_id)
"""

CUSTOMER_HISTORY_REBUILD = _contiguous_history_sql(
    valid(validate_per_load_sql("customers")), "ingestion_ts"
)
DIM_CUSTOMER_REPAIR = _contiguous_history_sql(
    "FROM prior_dim_customer", "effective_from"
)

DIM_CUSTOMER_INTEGRITY = f"""
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
       count(next_from) FILTER (effective_to IS NULL OR effective_to > next_from) AS overlap_count,
       count(*) FILTER (effective_to + INTERVAL 1 HOUR < next_from) AS gap_count,
       count(*) FILTER (({TRACKED_COLUMNS}) IS NOT DISTINCT FROM next_values) AS repeat_count
FROM (SELECT *, lead(effective_from) OVER later AS next_from,
             lead(({TRACKED_COLUMNS})) OVER later AS next_values
      FROM prior_dim_customer
      WINDOW later AS (PARTITION BY customer_id ORDER BY effective_from))
GROUP BY customer_id
HAVING current_rows != 1 OR overlap_count > 0 OR gap_count > 0 OR repeat_count > 0
"""

_ATTRIBUTE_CHANGES_SQL = " UNION ALL ".join(
    f"""(SELECT customer_id, ingestion_ts AS changed_at, '{name}' AS attribute,
                lag({name}) OVER earlier AS old_value, {name} AS new_value,
                lag(ingestion_ts) OVER earlier AS previous_at
         FROM records WINDOW earlier AS (PARTITION BY customer_id ORDER BY ingestion_ts))"""
    for name in CUSTOMER_CONTENT.split(", ")
)

CUSTOMER_ATTRIBUTE_CHANGES = f"""
WITH records AS ({validate_per_load_sql("customers")})
SELECT * FROM ({_ATTRIBUTE_CHANGES_SQL})
WHERE previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

CUSTOMER_SNAPSHOT_TURNOVER = """
WITH numbered AS (
    SELECT DISTINCT customer_id, ingestion_ts, dense_rank() OVER (ORDER BY ingestion_ts) AS n
    FROM bronze_customers
), seen AS (FROM numbered WHERE customer_id IS NOT NULL),
moves AS (
    SELECT n, CASE WHEN n = min(n) OVER (PARTITION BY customer_id) THEN 'joined'
                   WHEN (customer_id, n - 1) IN (SELECT (customer_id, n) FROM seen) THEN 'stayed'
                   ELSE 'returned' END AS kind
    FROM seen
    UNION ALL
    SELECT n + 1, 'vanished' FROM seen
    WHERE (customer_id, n + 1) NOT IN (SELECT (customer_id, n) FROM seen)
)
SELECT ingestion_ts, count(*) FILTER (kind != 'vanished') AS customers,
       count(*) FILTER (kind = 'joined') AS joined, count(*) FILTER (kind = 'stayed') AS stayed,
       count(*) FILTER (kind = 'returned') AS returned,
       count(*) FILTER (kind = 'vanished') AS vanished
FROM (SELECT DISTINCT ingestion_ts, n FROM numbered) LEFT JOIN moves USING (n)
GROUP BY ingestion_ts
"""

FACT_CUSTOMER_AT_ORDER_DATE = f"""
SELECT order_id, f.customer_id, date_sk, total_amount, effective_from AS version_from, country, tier
FROM (SELECT *, {FACT_DATE}::TIMESTAMP AS moment FROM prior_fact_orders) f
LEFT JOIN prior_dim_customer v ON f.customer_id = v.customer_id AND {effective_at_sql("moment")}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY effective_from DESC) = 1
"""

PRODUCT_COST_HISTORY = f"""
WITH updates AS (
    FROM bronze_products
    WHERE product_id IS NOT NULL AND unit_cost >= 0 AND updated_at <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at
                               ORDER BY ingestion_ts DESC, unit_cost DESC) = 1
), openings AS (
    SELECT *, row_number() OVER in_time AS n, count(*) OVER (PARTITION BY product_id) AS last_n
    FROM updates
    WINDOW in_time AS (PARTITION BY product_id ORDER BY updated_at)
    QUALIFY unit_cost IS DISTINCT FROM lag(unit_cost) OVER in_time
)
SELECT product_id, updated_at AS valid_from, lead(updated_at) OVER later AS valid_to, unit_cost,
       lag(unit_cost) OVER later AS previous_cost,
       coalesce(lead(n) OVER later, last_n + 1) - n AS updates
FROM openings
WINDOW later AS (PARTITION BY product_id ORDER BY updated_at)
"""

LINKED_CUSTOMER_ACCOUNTS = f"""
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT customer_id, lower(email) AS address FROM bronze_customers
    WHERE customer_id IS NOT NULL AND regexp_full_match(email, {EMAIL})
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM bronze_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached JOIN uses a ON a.customer_id = other JOIN uses b ON a.address = b.address
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""

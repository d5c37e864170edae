"""DuckDB reference SQL for `cleaning`. The helpers apply the same rules to any relation."""

AS_OF = "TIMESTAMP '2025-03-01 06:00:00'"
TODAY = "DATE '2025-03-01'"
EMAIL = r"'[\w.-]+@[\w.-]+\.\w+'"

ORDER_CONTENT = (
    "customer_id, product_id, order_date, quantity, unit_price, status, discount_code"
)
CUSTOMER_CONTENT = "first_name, last_name, email, city, country, signup_date, tier"
PRODUCT_CONTENT = "name, category, unit_cost, supplier_id"

# For each source: its key column and the tiebreaker columns that rank rows within a load.
RANKING = {
    "orders": ("order_id", f"source_file, {ORDER_CONTENT}"),
    "customers": ("customer_id", CUSTOMER_CONTENT),
    "products": ("product_id", f"updated_at, {PRODUCT_CONTENT}"),
}


def order_by_desc(columns: str) -> str:
    """Build an ORDER BY list that sorts each column descending with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a yyyy-MM-dd string as a date, or returns null if it is invalid."""
    has_valid_format = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"CASE WHEN {has_valid_format} THEN try_cast({expr} AS DATE) END"


def _quarantine_reason_sql(**conditions: str) -> str:
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{reason}' END"
        for reason, condition in conditions.items()
    )
    return f"nullif(concat_ws('; ', {cases}), '') AS quarantine_reason"


_EXACT_AMOUNT = (
    "round(quantity * try_cast(unit_price::VARCHAR AS DECIMAL(27, 16)), 2)::DOUBLE"
)

_VALIDATION_SQL = {
    "orders": f"coalesce({_EXACT_AMOUNT}, round(quantity * unit_price, 2)) AS total_amount, "
    + _quarantine_reason_sql(
        missing_order_id="order_id IS NULL",
        missing_customer_id="customer_id IS NULL",
        missing_product_id="product_id IS NULL",
        missing_order_date="order_date IS NULL",
        future_order_date=f"order_date > {TODAY}",
        invalid_quantity="quantity <= 0",
        negative_unit_price="unit_price < 0",
        invalid_status="status NOT IN ('pending', 'shipped', 'delivered', 'refunded')",
    ),
    "customers": _quarantine_reason_sql(
        missing_customer_id="customer_id IS NULL",
        missing_first_name="first_name IS NULL",
        missing_last_name="last_name IS NULL",
        missing_city="city IS NULL",
        missing_country="country IS NULL",
        invalid_tier="tier NOT IN ('standard', 'silver', 'gold')",
        missing_signup_date="signup_date IS NULL",
        malformed_signup_date=f"signup_date IS NOT NULL AND {parse_date_sql('signup_date')} IS NULL",
        future_signup_date=f"{parse_date_sql('signup_date')} > {TODAY}",
        invalid_email=f"NOT regexp_full_match(email, {EMAIL})",
    ),
    "products": _quarantine_reason_sql(
        missing_product_id="product_id IS NULL",
        missing_name="name IS NULL",
        missing_category="category IS NULL",
        missing_supplier_id="supplier_id IS NULL",
        negative_unit_cost="unit_cost < 0",
        future_updated_at=f"updated_at > {AS_OF}",
    ),
}

BRONZE_SQL = {
    "orders": "FROM bronze_orders",
    "customers": """
        SELECT customer_id, first_name, last_name, email, address.city AS city,
               address.country AS country, signup_date, tier, run_id, ingestion_ts
        FROM bronze_customers""",
    "products": "FROM bronze_products",
}


def deduplicate_sql(
    source: str, query: str, partition_by: str, tiebreakers: str = ""
) -> str:
    """Build SQL for the latest row per `partition_by` group; `tiebreakers` resolve remaining ties."""
    order_by = order_by_desc(f"ingestion_ts, {RANKING[source][1]}, run_id{tiebreakers}")
    return f"FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def validate_sql(source: str, query: str | None = None) -> str:
    """Build SQL that adds `quarantine_reason` to `query`, by default the source's bronze rows."""
    return f"SELECT *, {_VALIDATION_SQL[source]} FROM ({query or BRONZE_SQL[source]})"


def validate_latest_sql(
    source: str, query: str | None = None, extra_columns: str = ""
) -> str:
    """Build SQL that validates the latest row per key and the distinct rows with a null key."""
    key, content_columns = RANKING[source]
    query = query or BRONZE_SQL[source]
    keyed_query = deduplicate_sql(
        source, f"FROM ({query}) WHERE {key} IS NOT NULL", key, extra_columns
    )
    null_key_query = deduplicate_sql(
        source, f"FROM ({query}) WHERE {key} IS NULL", content_columns + extra_columns
    )
    return validate_sql(source, f"({keyed_query}) UNION ALL ({null_key_query})")


def validate_per_load_sql(source: str) -> str:
    """Build SQL that deduplicates bronze rows by key and load, then validates them."""
    key = RANKING[source][0]
    query = f"FROM ({BRONZE_SQL[source]}) WHERE {key} IS NOT NULL"
    return validate_sql(source, deduplicate_sql(source, query, f"{key}, ingestion_ts"))


def valid(validated_query: str) -> str:
    """Build SQL that selects the rows that pass every validation rule."""
    return f"""SELECT * EXCLUDE (quarantine_reason) FROM ({validated_query})
               WHERE quarantine_reason IS NULL"""


def rejected(validated_query: str) -> str:
    """Build SQL that selects the rows that fail at least one validation rule."""
    return f"SELECT * FROM ({validated_query}) WHERE quarantine_reason IS NOT NULL"


SILVER_ORDERS = valid(validate_latest_sql("orders"))
SILVER_CUSTOMERS = valid(validate_latest_sql("customers"))
SILVER_PRODUCTS = valid(validate_latest_sql("products"))
QUARANTINE_ORDERS = rejected(validate_latest_sql("orders"))
QUARANTINE_CUSTOMERS = rejected(validate_latest_sql("customers"))
QUARANTINE_PRODUCTS = rejected(validate_latest_sql("products"))

_LATEST_LOAD_FILTER = "ingestion_ts = (SELECT max(ingestion_ts) FROM bronze_orders)"

SILVER_ORDERS_INCREMENTAL = f"""
SELECT a.order_id,
       CASE WHEN b.order_id IS NULL THEN 'absent'
            WHEN b.quarantine_reason IS NULL THEN 'valid'
            ELSE 'rejected' END AS state_before,
       if(a.quarantine_reason IS NULL, 'valid', 'rejected') AS state_after,
       b.status AS status_before, a.status AS status_after,
       b.total_amount AS amount_before, a.total_amount AS amount_after, a.source_file
FROM ({validate_latest_sql("orders")}) a
LEFT JOIN ({validate_latest_sql("orders", f"FROM bronze_orders WHERE NOT {_LATEST_LOAD_FILTER}")}) b
    ON a.order_id = b.order_id
WHERE a.order_id IN (SELECT order_id FROM bronze_orders WHERE {_LATEST_LOAD_FILTER})
"""

SILVER_STEP_COUNTS = " UNION ALL ".join(f"""
    SELECT 'silver_{source}' AS step_name,
           (SELECT count(*) FROM bronze_{source}) AS row_count_in,
           count(*) - count(quarantine_reason) AS row_count_out,
           count(quarantine_reason) AS quarantined_count,
           (SELECT count(*) - count({key}) FROM bronze_{source}) AS null_id_rows,
           (SELECT count(*) FROM bronze_{source}) - count(*) AS duplicates_removed
    FROM ({validate_latest_sql(source)})""" for source, (key, _) in RANKING.items())

QUARANTINE_REASON_COUNTS = " UNION ALL ".join(f"""
    SELECT '{source}' AS entity, reason, count(*) AS failed_rows,
           count(*) FILTER (reason = quarantine_reason) AS sole_reason_rows,
           count(*) / any_value(checked) AS failed_share
    FROM (SELECT unnest(string_split(quarantine_reason, '; ')) AS reason, *
          FROM (SELECT quarantine_reason, count(*) OVER () AS checked
                FROM ({validate_latest_sql(source)})))
    GROUP BY reason""" for source in RANKING)

QUARANTINE_ORDER_HISTORY = f"""
SELECT order_id, count(*) AS loads, count(quarantine_reason) AS rejected_loads,
       min(ingestion_ts) FILTER (quarantine_reason IS NOT NULL) AS first_rejected_at,
       arg_min(quarantine_reason, ingestion_ts) FILTER (quarantine_reason IS NOT NULL)
           AS first_reason,
       min(ingestion_ts) FILTER (ingestion_ts > last_rejected_at) AS recovered_at
FROM (SELECT *, max(ingestion_ts) FILTER (quarantine_reason IS NOT NULL)
                    OVER (PARTITION BY order_id) AS last_rejected_at
      FROM ({validate_per_load_sql("orders")}))
WHERE last_rejected_at IS NOT NULL
GROUP BY order_id
"""

DUPLICATE_ORDER_REPORT = f"""
SELECT order_id, count(*) AS bronze_rows, count(DISTINCT ingestion_ts) AS loads,
       count(DISTINCT source_file) AS files, count(DISTINCT ({ORDER_CONTENT})) AS versions,
       count(DISTINCT ({ORDER_CONTENT})) FILTER (ingestion_ts = newest) AS newest_versions,
       (order_id IN (SELECT order_id FROM ({SILVER_ORDERS})))::BIGINT AS silver_rows
FROM (SELECT *, max(ingestion_ts) OVER (PARTITION BY order_id) AS newest FROM bronze_orders)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
"""

LATE_ORDER_ARRIVALS = """
WITH arrivals AS (
    SELECT ingestion_ts, order_date, ingestion_ts::DATE - order_date AS delay
    FROM bronze_orders
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_ts, order_date) = 1
)
SELECT ingestion_ts, count(*) AS new_orders, count(*) FILTER (delay < 0) AS dated_ahead,
       count(*) FILTER (delay BETWEEN 0 AND 7) AS within_week,
       count(*) FILTER (delay BETWEEN 8 AND 30) AS within_month,
       count(*) FILTER (delay > 30) AS older,
       max(delay)::INTEGER AS max_delay_days, count(DISTINCT order_date) AS days_touched
FROM arrivals
GROUP BY ingestion_ts
"""

ORDER_STATUS_TRANSITIONS = f"""
WITH moves AS (
    SELECT lag(status) OVER earlier AS from_status, status AS to_status,
           ['pending', 'shipped', 'delivered', 'refunded'] AS stages
    FROM ({validate_per_load_sql("orders")})
    WINDOW earlier AS (PARTITION BY order_id ORDER BY ingestion_ts)
    QUALIFY row_number() OVER earlier > 1 AND from_status IS DISTINCT FROM to_status
)
SELECT from_status, to_status, count(*) AS moves,
       CASE list_position(stages, from_status) < list_position(stages, to_status)
            WHEN true THEN 'forward' WHEN false THEN 'backward' ELSE 'unknown' END AS direction
FROM moves
GROUP BY ALL
"""

ORDER_FILE_REVISIONS = f"""
WITH deliveries AS (
    SELECT source_file, ingestion_ts, count(*) AS row_count,
           list_sort(list((order_id, {ORDER_CONTENT}))) AS content
    FROM bronze_orders GROUP BY ALL
)
SELECT source_file, ingestion_ts, row_count, lag(row_count) OVER earlier AS previous_row_count,
       CASE WHEN previous_row_count IS NULL THEN 'first'
            WHEN content IS DISTINCT FROM lag(content) OVER earlier THEN 'revised'
            ELSE 'same' END AS verdict
FROM deliveries
WINDOW earlier AS (PARTITION BY source_file ORDER BY ingestion_ts)
"""

BRONZE_ORDERS_COMPACTION = f"""
SELECT order_id, {ORDER_CONTENT}, source_file,
       first(b.run_id ORDER BY b.ingestion_ts DESC, b.run_id DESC) AS run_id,
       max(b.ingestion_ts) AS ingestion_ts, min(b.ingestion_ts) AS first_ingestion_ts,
       count(*) AS copies
FROM bronze_orders b
GROUP BY order_id, {ORDER_CONTENT}, source_file
"""

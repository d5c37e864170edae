"""DuckDB SQL equivalents of the queries in `star`."""

from smeltery.queries.cleaning_sql import (
    AS_OF,
    QUARANTINE_ORDERS,
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
    SILVER_PRODUCTS,
    validate_latest_sql,
    valid,
)
from smeltery.queries.ingestion_sql import INGEST_ORDERS

TRACKED_COLUMNS = "first_name, last_name, email, city, country, tier"
CUSTOMER_VERSION_COLUMNS = f"customer_id, {TRACKED_COLUMNS}, signup_date"
PRODUCT_COLUMNS = "product_id, name, category, unit_cost, supplier_id, updated_at"
DATE_SK = "strftime(order_date, '%Y%m%d')::INTEGER"
FACT_COLUMNS = f"""order_id, customer_id, product_id, {DATE_SK} AS date_sk, quantity, unit_price,
                   total_amount, status, run_id"""
FACT_DATE = "if(date_sk BETWEEN 1e7 AND 1e8, try_strptime(date_sk::VARCHAR, '%Y%m%d')::DATE, NULL)"

# True if a tracked column differs between source row `s` and version `v` and is non-null in both.
TRACKED_COLUMNS_CHANGED = (
    "("
    + " OR ".join(f"s.{name} != v.{name}" for name in TRACKED_COLUMNS.split(", "))
    + ")"
)

PRIOR_CUSTOMERS = "SELECT customer_id FROM prior_dim_customer WHERE is_current"
PRIOR_PRODUCTS = "SELECT product_id FROM prior_dim_product"
KNOWN_CUSTOMERS = (
    f"{PRIOR_CUSTOMERS} UNION SELECT customer_id FROM ({SILVER_CUSTOMERS})"
)
KNOWN_PRODUCTS = f"{PRIOR_PRODUCTS} UNION SELECT product_id FROM ({SILVER_PRODUCTS})"


def filter_resolved_orders(orders: str, customers: str, products: str) -> str:
    """Return SQL for orders with both a matching customer and a matching product."""
    return f"""FROM ({orders})
               WHERE customer_id IN (SELECT customer_id FROM ({customers}))
                 AND product_id IN (SELECT product_id FROM ({products}))"""


def facts(orders: str, customers: str, products: str) -> str:
    """Return SQL for the fact rows of orders with a matching customer and product."""
    return (
        f"SELECT {FACT_COLUMNS} {filter_resolved_orders(orders, customers, products)}"
    )


def orphans(orders: str, customers: str, products: str) -> str:
    """Return SQL for orphaned orders, with one row per unmatched foreign key."""
    return f"""
        SELECT *, 'customer_not_found_in_dimension' AS quarantine_reason
        FROM ({orders}) ANTI JOIN ({customers}) USING (customer_id)
        UNION ALL
        SELECT *, 'product_not_found_in_dimension'
        FROM ({orders}) ANTI JOIN ({products}) USING (product_id)"""


def upsert_sql(target: str, source: str, key: str) -> str:
    """Return SQL for the result of upserting `source` into `target` on `key`."""
    return f"""SELECT * FROM ({source})
               UNION ALL SELECT * FROM {target} ANTI JOIN ({source}) USING ({key})"""


def calendar_days_sql(orders: str) -> str:
    """Return SQL for every date from the earliest to the latest order date."""
    return f"""
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
                   AS full_date
        FROM ({orders})"""


def _initial_versions_sql(customers: str) -> str:
    return f"""
        SELECT {CUSTOMER_VERSION_COLUMNS}, {AS_OF} AS effective_from, NULL::TIMESTAMP AS effective_to,
               true AS is_current
        FROM ({customers})"""


def merge_customers_sql(
    customers: str, change_condition: str = TRACKED_COLUMNS_CHANGED
) -> str:
    """Return SQL for the exported customer dimension after an SCD Type 2 merge of `customers`."""
    return f"""
        WITH opening AS (
            FROM ({customers}) s
            WHERE customer_id NOT IN ({PRIOR_CUSTOMERS})
               OR EXISTS (FROM prior_dim_customer v
                          WHERE v.customer_id = s.customer_id AND is_current AND {change_condition})
        )
        SELECT {CUSTOMER_VERSION_COLUMNS}, effective_from, if(closes, {AS_OF}, effective_to) AS effective_to,
               is_current AND NOT closes AS is_current
        FROM (SELECT *, is_current AND customer_id IN (SELECT customer_id FROM opening) AS closes
              FROM prior_dim_customer)
        UNION ALL {_initial_versions_sql("FROM opening")}"""


GOLD_DIM_DATE = f"""
SELECT full_date, strftime(full_date, '%Y%m%d')::INTEGER AS date_sk,
       year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month,
       day(full_date)::INTEGER AS day, week(full_date)::INTEGER AS week,
       quarter(full_date)::INTEGER AS quarter, dayofweek(full_date)::INTEGER + 1 AS day_of_week
FROM ({calendar_days_sql(SILVER_ORDERS)})
"""

GOLD_DIM_CUSTOMER_CREATE = _initial_versions_sql(SILVER_CUSTOMERS)
GOLD_DIM_CUSTOMER_MERGE = merge_customers_sql(SILVER_CUSTOMERS)
GOLD_DIM_CUSTOMER_MERGE_NULL_SAFE = merge_customers_sql(
    SILVER_CUSTOMERS, TRACKED_COLUMNS_CHANGED.replace("!=", "IS DISTINCT FROM")
)
GOLD_DIM_PRODUCT_MERGE = upsert_sql(
    "prior_dim_product",
    f"SELECT {PRODUCT_COLUMNS} FROM ({SILVER_PRODUCTS})",
    "product_id",
)
GOLD_FACT_ORDERS_CREATE = facts(SILVER_ORDERS, SILVER_CUSTOMERS, SILVER_PRODUCTS)
GOLD_FACT_ORDERS_MERGE = upsert_sql(
    "prior_fact_orders",
    facts(SILVER_ORDERS, KNOWN_CUSTOMERS, KNOWN_PRODUCTS),
    "order_id",
)
QUARANTINE_FACT_ORDERS = orphans(SILVER_ORDERS, KNOWN_CUSTOMERS, KNOWN_PRODUCTS)


def _classify_missing_dimensions(customers: str, products: str) -> str:
    return f"""['none', 'customer', 'product', 'both'][
        1 + if(customer_id IN ({customers}), 0, 1) + if(product_id IN ({products}), 0, 2)]"""


FACT_ORPHAN_RETRY = f"""
SELECT *, missing_after = 'none' AS released
FROM (SELECT order_id, customer_id, product_id, {DATE_SK} AS date_sk, total_amount,
             {_classify_missing_dimensions(PRIOR_CUSTOMERS, PRIOR_PRODUCTS)} AS missing_before,
             {_classify_missing_dimensions(KNOWN_CUSTOMERS, KNOWN_PRODUCTS)} AS missing_after
      FROM ({SILVER_ORDERS}))
WHERE missing_before != 'none'
"""

ORPHAN_KEY_SUGGESTIONS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS column_name, o.*,
           (SELECT any_value({key}) FROM ({known_keys})
            WHERE upper(trim({key}, ' ')) = upper(trim(key_value, ' ')) HAVING count(*) = 1)
               AS suggestion
    FROM (SELECT {key} AS key_value, count(*) AS orders, coalesce(sum(total_amount), 0) AS amount
          FROM ({SILVER_ORDERS}) WHERE {key} NOT IN ({known_keys}) GROUP BY ALL) o"""
    for key, known_keys in (
        ("customer_id", KNOWN_CUSTOMERS),
        ("product_id", KNOWN_PRODUCTS),
    )
)

_BACKFILL_ORDERS = (
    f"FROM ({INGEST_ORDERS}) WHERE starts_with(source_file, 'orders_2024-10-')"
)

ORDERS_BACKFILL = f"""
WITH loaded AS (
    {facts(valid(validate_latest_sql("orders", _BACKFILL_ORDERS)), PRIOR_CUSTOMERS, PRIOR_PRODUCTS)}
)
SELECT date_sk, count(*) FILTER (side = 'before') AS orders_before,
       count(*) FILTER (side = 'after') AS orders_after,
       count(*) FILTER (side = 'loaded') AS orders_loaded,
       coalesce(sum(total_amount) FILTER (side = 'after'), 0) AS amount_after
FROM (SELECT 'before' AS side, * FROM prior_fact_orders
      UNION ALL SELECT 'loaded', * FROM loaded
      UNION ALL SELECT 'after', * FROM ({upsert_sql("prior_fact_orders", "FROM loaded", "order_id")}))
GROUP BY date_sk
"""

FACT_CHANGE_FEED = f"""
SELECT n.order_id, if(o.order_id IS NULL, 'insert', 'update') AS action,
       o.date_sk AS old_date_sk, n.date_sk AS new_date_sk, o.status AS old_status,
       n.status AS new_status, o.total_amount AS old_amount, n.total_amount AS new_amount
FROM ({GOLD_FACT_ORDERS_MERGE}) n LEFT JOIN prior_fact_orders o ON n.order_id = o.order_id
WHERE (n.customer_id, n.product_id, n.date_sk, n.quantity, n.unit_price, n.status)
      IS DISTINCT FROM (o.customer_id, o.product_id, o.date_sk, o.quantity, o.unit_price, o.status)
"""

ORDER_RECONCILIATION = f"""
WITH outcomes AS (
    SELECT source_file, 'raw' AS outcome, NULL::DOUBLE AS total_amount FROM bronze_orders
    UNION ALL SELECT source_file, 'rejected', total_amount FROM ({QUARANTINE_ORDERS})
    UNION ALL
    SELECT source_file,
           if(order_id IN (SELECT order_id FROM ({QUARANTINE_FACT_ORDERS})), 'orphaned', 'loaded'),
           total_amount
    FROM ({SILVER_ORDERS})
)
SELECT source_file, count(*) FILTER (outcome = 'raw') AS bronze_rows,
       count(*) FILTER (outcome = 'raw') - count(*) FILTER (outcome != 'raw') AS superseded,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'orphaned') AS orphaned,
       count(*) FILTER (outcome = 'loaded') AS loaded,
       coalesce(sum(total_amount) FILTER (outcome = 'orphaned'), 0) AS orphaned_amount,
       coalesce(sum(total_amount) FILTER (outcome = 'loaded'), 0) AS loaded_amount
FROM outcomes
GROUP BY source_file
"""

STALE_FACT_ROWS = f"""
WITH held_back AS (
    SELECT order_id, 'rejected' AS cause, quarantine_reason AS reason, status, total_amount,
           source_file
    FROM ({QUARANTINE_ORDERS})
    UNION ALL
    SELECT order_id, 'orphan', string_agg(quarantine_reason, '; ' ORDER BY quarantine_reason),
           status, total_amount, source_file
    FROM ({QUARANTINE_FACT_ORDERS})
    GROUP BY ALL
)
SELECT order_id, cause, reason, f.status AS fact_status, f.total_amount AS fact_amount,
       h.status AS newest_status, h.total_amount AS newest_amount, source_file
FROM prior_fact_orders f JOIN held_back h USING (order_id)
"""

FACT_REFERENCE_CHECK = f"""
WITH problems AS (
    SELECT CASE WHEN customer_id NOT IN (SELECT customer_id FROM prior_dim_customer)
                    THEN 'customer_absent'
                WHEN customer_id NOT IN ({PRIOR_CUSTOMERS}) THEN 'customer_not_current'
                WHEN customer_id IN ({PRIOR_CUSTOMERS} GROUP BY 1 HAVING count(*) > 1)
                    THEN 'customer_ambiguous' END AS problem,
           customer_id AS key_value, total_amount, date_sk
    FROM prior_fact_orders
    UNION ALL
    SELECT 'product_absent', product_id, total_amount, date_sk
    FROM prior_fact_orders WHERE product_id NOT IN ({PRIOR_PRODUCTS})
)
SELECT problem, key_value, count(*) AS orders, coalesce(sum(total_amount), 0) AS amount,
       min(date_sk) AS first_date_sk, max(date_sk) AS last_date_sk
FROM problems
WHERE problem IS NOT NULL
GROUP BY problem, key_value
"""

FACT_DATE_COVERAGE = f"""
WITH dated AS (SELECT {FACT_DATE} AS order_date, customer_id FROM prior_fact_orders),
days AS (
    SELECT full_date, count(order_date) AS orders, count(DISTINCT customer_id) AS customers
    FROM ({calendar_days_sql("FROM dated")}) LEFT JOIN dated ON full_date = order_date
    GROUP BY full_date
)
SELECT full_date, orders, customers,
       if(orders = 0, min(full_date) OVER stretch, NULL) AS gap_start,
       if(orders = 0, count(*) OVER stretch, 0) AS gap_days
FROM (SELECT *, sum(orders) OVER (ORDER BY full_date) AS orders_so_far FROM days)
WINDOW stretch AS (PARTITION BY orders_so_far, orders = 0)
"""

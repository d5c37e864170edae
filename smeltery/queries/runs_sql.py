"""DuckDB SQL equivalents of the queries in `runs`."""

from smeltery.queries.cleaning_sql import (
    AS_OF,
    BRONZE_SQL,
    validate_latest_sql,
    rejected,
    valid,
)
from smeltery.queries.ingestion_sql import (
    LANDING_ORDERS,
    LANDING_PRODUCTS,
    INGEST_CUSTOMERS,
    INGEST_ORDERS,
    INGEST_PRODUCTS,
    IS_ORDER_FILE,
    MISSING_ORDER_COLUMNS,
    PRODUCT_WATERMARK,
    headers,
)
from smeltery.queries.star_sql import (
    GOLD_DIM_CUSTOMER_MERGE,
    GOLD_DIM_DATE,
    GOLD_DIM_PRODUCT_MERGE,
    GOLD_FACT_ORDERS_MERGE,
    KNOWN_CUSTOMERS,
    KNOWN_PRODUCTS,
    PRODUCT_COLUMNS,
    QUARANTINE_FACT_ORDERS,
    calendar_days_sql,
    facts,
    merge_customers_sql,
    orphans,
    upsert_sql,
)
from smeltery.tables import DATA_TABLES, ID_COLUMNS, MERGED_TABLES


def _build_downstream_ctes(run: str, prior_products: str) -> str:
    """Build a CTE named `<run>_<table>` for each table downstream of bronze."""
    ctes = []
    for source, extras in (
        ("orders", ", extras"),
        ("customers", ""),
        ("products", ", extras"),
    ):
        validated = f"FROM {run}_judged_{source}"
        validation_sql = validate_latest_sql(
            source, f"FROM {run}_bronze_{source}", extras
        )
        ctes += [
            f"{run}_judged_{source} AS ({validation_sql})",
            f"{run}_silver_{source} AS ({valid(validated)})",
            f"{run}_quarantine_{source} AS ({rejected(validated)})",
        ]
    fact_inputs = (
        f"FROM {run}_silver_orders",
        f"FROM {run}_dim_customer",
        f"FROM {run}_dim_product",
    )
    products = f"SELECT {PRODUCT_COLUMNS} FROM {run}_silver_products"
    ctes += [
        f"{run}_dim_date AS ({calendar_days_sql(fact_inputs[0])})",
        f"{run}_dim_customer AS (FROM {run}_silver_customers)",
        f"{run}_dim_product AS ({upsert_sql(prior_products, products, 'product_id')})",
        f"{run}_fact_orders AS ({facts(*fact_inputs)})",
        f"{run}_quarantine_fact_orders AS ({orphans(*fact_inputs)})",
    ]
    return ",\n".join(ctes)


_EMPTY_PRODUCTS = f"(SELECT {PRODUCT_COLUMNS} FROM first_bronze_products WHERE false)"

_FIRST_RUN_CTES = f"""
first_bronze_orders AS ({LANDING_ORDERS}),
first_bronze_customers AS ({INGEST_CUSTOMERS}),
first_bronze_products AS (
    SELECT * EXCLUDE (file_name, line_no) FROM ({LANDING_PRODUCTS})
    WHERE updated_at > TIMESTAMP '1900-01-01'
),
{_build_downstream_ctes("first", _EMPTY_PRODUCTS)}
"""

_SECOND_RUN_CTES = f"""
second_bronze_orders AS (FROM first_bronze_orders UNION ALL FROM first_bronze_orders),
second_bronze_customers AS (FROM first_bronze_customers UNION ALL FROM first_bronze_customers),
second_bronze_products AS (FROM first_bronze_products),
{_build_downstream_ctes("second", "first_dim_product").replace(AS_OF, f"{AS_OF} + INTERVAL 1 HOUR")}
"""

# Maps each step to the tables used for its logged input, output and quarantined row counts.
_TABLES_BY_STEP = {
    **{
        f"bronze_{source}": (f"bronze_{source}", f"bronze_{source}", None)
        for source in BRONZE_SQL
    },
    **{
        f"silver_{source}": (
            f"bronze_{source}",
            f"silver_{source}",
            f"quarantine_{source}",
        )
        for source in BRONZE_SQL
    },
    "gold_dim_date": ("dim_date", "dim_date", None),
    "gold_dim_customer": ("silver_customers", "dim_customer", None),
    "gold_dim_product": ("silver_products", "dim_product", None),
    "gold_fact_orders": ("silver_orders", "fact_orders", "quarantine_fact_orders"),
}


def _count_rows(table: str | None, run: str = "first") -> str:
    return f"(SELECT count(*) FROM {run}_{table})" if table else "0::BIGINT"


def _count_changed_rows(table: str) -> str:
    projection = "SELECT COLUMNS(lambda name: name NOT IN ('run_id', 'ingestion_ts'))"
    first = f"{projection} FROM first_{table}"
    second = f"{projection} FROM second_{table}"
    return f"(SELECT count(*) FROM (({first} EXCEPT {second}) UNION ALL ({second} EXCEPT {first})))"


FULL_RUN_FIRST_LOAD = f"WITH {_FIRST_RUN_CTES}" + " UNION ALL ".join(
    f"""SELECT '{step}' AS step_name, 'run-1' AS run_id, {_count_rows(input_table)} AS row_count_in,
               {_count_rows(output_table)} AS row_count_out, {_count_rows(quarantine_table)} AS quarantined_count,
               'SUCCESS' AS status"""
    for step, (input_table, output_table, quarantine_table) in _TABLES_BY_STEP.items()
)

FULL_RUN_RESTART = f"WITH {_FIRST_RUN_CTES}" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {_count_rows(table)} AS row_count, 'SUCCESS' AS run_status,
               10::BIGINT AS steps_done"""
    for table in DATA_TABLES
)

FULL_RUN_REPEATED = f"WITH {_FIRST_RUN_CTES}, {_SECOND_RUN_CTES}" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {_count_rows(table)} AS rows_first,
               {_count_rows(table, "second")} AS rows_second, {_count_changed_rows(table)} AS rows_changed"""
    for table in DATA_TABLES
)


def _silver_after_load_sql(source: str, ingest_sql: str) -> str:
    return valid(
        validate_latest_sql(
            source, f"({BRONZE_SQL[source]}) UNION ALL BY NAME ({ingest_sql})"
        )
    )


_NEW_ORDERS = _silver_after_load_sql("orders", INGEST_ORDERS)
_NEW_CUSTOMERS = _silver_after_load_sql("customers", INGEST_CUSTOMERS)
_NEW_PRODUCTS = f"""
SELECT {PRODUCT_COLUMNS} FROM ({_silver_after_load_sql("products", INGEST_PRODUCTS)})
"""

_MERGED_STAR_CTES = f"""
customers AS ({merge_customers_sql(_NEW_CUSTOMERS)}),
products AS ({upsert_sql("prior_dim_product", _NEW_PRODUCTS, "product_id")}),
clean_orders AS ({_NEW_ORDERS}),
new_facts AS ({facts("FROM clean_orders", "FROM customers WHERE is_current", "FROM products")}),
all_facts AS ({upsert_sql("prior_fact_orders", "FROM new_facts", "order_id")})
"""

FULL_RUN_INCREMENTAL = f"""
WITH {_MERGED_STAR_CTES}
SELECT *, (SELECT category FROM products p WHERE p.product_id = f.product_id) AS category,
       (SELECT count(*) FROM customers c WHERE c.customer_id = f.customer_id) AS customer_versions
FROM all_facts f
"""

_LANDING_SQL_BY_SOURCE = {
    "orders": LANDING_ORDERS,
    "customers": f"SELECT *, [] AS extras FROM ({INGEST_CUSTOMERS})",
    "products": f"FROM ({LANDING_PRODUCTS}) WHERE updated_at > {PRODUCT_WATERMARK}",
}
_RAW_AND_VALIDATED_CTES = ", ".join(
    f"""raw_{source} AS (SELECT *, [] AS extras FROM ({BRONZE_SQL[source]}) UNION ALL BY NAME ({query})),
        judged_{source} AS ({validate_latest_sql(source, f"FROM raw_{source}", ", extras")})"""
    for source, query in _LANDING_SQL_BY_SOURCE.items()
)
_POST_RUN_SQL_BY_TABLE = {
    **{f"bronze_{source}": f"FROM raw_{source}" for source in BRONZE_SQL},
    **{f"silver_{source}": valid(f"FROM judged_{source}") for source in BRONZE_SQL},
    **{
        f"quarantine_{source}": rejected(f"FROM judged_{source}")
        for source in BRONZE_SQL
    },
    "quarantine_fact_orders": orphans(
        "FROM clean_orders", "FROM customers WHERE is_current", "FROM products"
    ),
    "dim_date": f"SELECT full_date AS date_sk FROM ({calendar_days_sql('FROM clean_orders')})",
    "dim_customer": "FROM customers",
    "dim_product": "FROM products",
    "fact_orders": "FROM all_facts",
    "run_log": "SELECT 'run-1' AS run_id",
    "step_log": "SELECT 'run-1' AS run_id, range AS step_name FROM range(10)",
    "watermark_log": f"""SELECT source_name FROM watermark_log
                         UNION ALL SELECT DISTINCT 'products' FROM ({INGEST_PRODUCTS})""",
}


def _external_read_stats_sql(table: str, query: str) -> str:
    has_run_id = not table.startswith(("dim_", "watermark_"))
    return f"""
        SELECT '{table}' AS table_name, count(*) AS rows_by_name, count(*) AS rows_by_location,
               {"count(*) FILTER (run_id = 'run-1')" if has_run_id else "NULL"} AS run_rows,
               count(DISTINCT {ID_COLUMNS[table]}) AS ids
        FROM ({query})"""


WAREHOUSE_OPEN_TABLES = (
    f"WITH {_MERGED_STAR_CTES}, {_RAW_AND_VALIDATED_CTES}"
    + " UNION ALL ".join(
        _external_read_stats_sql(table, query)
        for table, query in _POST_RUN_SQL_BY_TABLE.items()
    )
)


def _merge_rerun_sql(table: str, merged: str) -> str:
    before = (
        f"FROM prior_{table}" if table in MERGED_TABLES else "FROM merged WHERE false"
    )
    current_rows = (
        "count(*) FILTER (is_current)" if table == "dim_customer" else "NULL::BIGINT"
    )
    return f"""(
        WITH merged AS ({merged})
        SELECT run_id, '{table}' AS table_name, sizes.*,
               if(is_first, (SELECT count(*) FROM (FROM merged EXCEPT {before})), 0) AS rows_added,
               if(is_first, (SELECT count(*) FROM ({before} EXCEPT FROM merged)), 0) AS rows_removed
        FROM (VALUES ('run-1', true), ('run-2', false)) AS runs(run_id, is_first),
             (SELECT count(*) AS row_count, {current_rows} AS current_rows FROM merged) AS sizes)"""


GOLD_RERUN = " UNION ALL ".join(
    [
        _merge_rerun_sql("dim_date", GOLD_DIM_DATE),
        _merge_rerun_sql("dim_product", GOLD_DIM_PRODUCT_MERGE),
        _merge_rerun_sql("dim_customer", GOLD_DIM_CUSTOMER_MERGE),
        _merge_rerun_sql("fact_orders", GOLD_FACT_ORDERS_MERGE),
        _merge_rerun_sql("quarantine_fact_orders", QUARANTINE_FACT_ORDERS),
    ]
)


def _shift_as_of_back_one_hour(sql: str) -> str:
    return sql.replace(AS_OF, f"{AS_OF} - INTERVAL 1 HOUR")


FULL_RUN_CHANGES_ONLY = f"""
WITH earlier_facts AS ({_shift_as_of_back_one_hour(GOLD_FACT_ORDERS_MERGE)}),
customers AS ({KNOWN_CUSTOMERS} UNION SELECT customer_id FROM ({_NEW_CUSTOMERS})),
products AS ({_shift_as_of_back_one_hour(KNOWN_PRODUCTS)} UNION SELECT product_id FROM ({_NEW_PRODUCTS})),
new_facts AS ({facts(_NEW_ORDERS, "FROM customers", "FROM products")})
{upsert_sql("earlier_facts", "FROM new_facts", "order_id")}
"""


def _audit_check_sql(
    name: str, key: str, source_table: str, target_table: str, count_condition: str
) -> str:
    return f"""
        SELECT '{name}' AS promise, count(*) AS checked,
               count(*) FILTER (NOT n {count_condition}) AS violations,
               min({key}::VARCHAR) FILTER (NOT n {count_condition}) AS example
        FROM (SELECT {key}, (SELECT count(*) FROM {target_table} a WHERE a.{key} = g.{key}) AS n
              FROM (SELECT DISTINCT {key} FROM {source_table} WHERE {key} IS NOT NULL) g)"""


# Check name -> (key column, source table, target table, expected target matches per source key).
_AUDIT_CHECKS = {
    "raw_order_judged_once": ("order_id", "bronze_orders", "judged_orders", "= 1"),
    "clean_order_is_fact_or_orphan": (
        "order_id",
        "clean_orders",
        "placed_orders",
        "> 0",
    ),
    "fact_is_unique": ("order_id", "facts", "facts", "= 1"),
    "raw_customer_judged_once": (
        "customer_id",
        "bronze_customers",
        "judged_customers",
        "= 1",
    ),
    "clean_customer_is_current": (
        "customer_id",
        "clean_customers",
        "current_versions",
        "> 0",
    ),
    "customer_has_one_current_version": (
        "customer_id",
        "versions",
        "current_versions",
        "= 1",
    ),
    "fact_customer_is_current": ("customer_id", "facts", "current_versions", "> 0"),
    "raw_product_judged_once": (
        "product_id",
        "bronze_products",
        "judged_products",
        "= 1",
    ),
    "clean_product_is_in_dimension": (
        "product_id",
        "clean_products",
        "products",
        "> 0",
    ),
    "product_is_unique": ("product_id", "products", "products", "= 1"),
    "fact_product_is_in_dimension": ("product_id", "facts", "products", "> 0"),
    "fact_day_is_in_calendar": ("date_sk", "facts", "calendar", "= 1"),
}

_VALIDATED_AND_CLEAN_CTES = ", ".join(
    f"""judged_{source} AS ({validate_latest_sql(source)}),
        clean_{source} AS ({valid(f"FROM judged_{source}")})""" for source in BRONZE_SQL
)

WAREHOUSE_AUDIT = f"""
WITH {_VALIDATED_AND_CLEAN_CTES}, calendar AS ({GOLD_DIM_DATE}), versions AS ({GOLD_DIM_CUSTOMER_MERGE}),
current_versions AS (FROM versions WHERE is_current), products AS ({GOLD_DIM_PRODUCT_MERGE}),
facts AS ({GOLD_FACT_ORDERS_MERGE}),
placed_orders AS (
    SELECT order_id FROM facts UNION ALL SELECT order_id FROM ({QUARANTINE_FACT_ORDERS})
)
""" + " UNION ALL ".join(
    _audit_check_sql(name, *spec) for name, spec in _AUDIT_CHECKS.items()
)

FULL_RUN_STOPPED_BY_DRIFT = f"""
SELECT file_name, unnest({MISSING_ORDER_COLUMNS}) AS missing_column,
       (SELECT count(*) FROM ({INGEST_CUSTOMERS})) AS customer_rows, 0::BIGINT AS order_rows,
       false AS run_succeeded
FROM ({headers("landing_orders")})
WHERE {IS_ORDER_FILE}
"""

"""DuckDB reference SQL for `corrections`."""

import string

from smeltery.queries.cleaning_sql import (
    BRONZE_SQL,
    validate_sql,
    validate_latest_sql,
    rejected,
    valid,
)
from smeltery.queries.star_sql import (
    GOLD_FACT_ORDERS_MERGE,
    KNOWN_CUSTOMERS,
    KNOWN_PRODUCTS,
    PRODUCT_COLUMNS,
    QUARANTINE_FACT_ORDERS,
    facts,
    merge_customers_sql,
    orphans,
    upsert_sql,
)


def _table_ctes(prefix: str, predicate: str) -> str:
    """Build `<prefix>_<table>` CTEs for silver and gold from bronze rows matching `predicate`."""
    ctes = [
        f"{prefix}_silver_{source} AS ({valid(validate_latest_sql(source, f'FROM ({bronze_query}) WHERE {predicate}'))})"
        for source, bronze_query in BRONZE_SQL.items()
    ]
    products = f"SELECT {PRODUCT_COLUMNS} FROM {prefix}_silver_products"
    current_customers = f"FROM {prefix}_dim_customer WHERE is_current"
    new_facts = facts(
        f"FROM {prefix}_silver_orders", current_customers, f"FROM {prefix}_dim_product"
    )
    ctes += [
        f"{prefix}_dim_customer AS ({merge_customers_sql(f'FROM {prefix}_silver_customers')})",
        f"{prefix}_dim_product AS ({upsert_sql('prior_dim_product', products, 'product_id')})",
        f"{prefix}_fact_orders AS ({upsert_sql('prior_fact_orders', new_facts, 'order_id')})",
    ]
    return ",\n".join(ctes)


def _changed_records_sql(table: str, key: str) -> str:
    old = f"FROM old_{table}"
    new = f"FROM new_{table}"
    run_id_expr = (
        "NULL"
        if table.startswith("dim")
        else f"(SELECT run_id {new} WHERE {key} = record_id)"
    )
    return f"""
        SELECT '{table}' AS table_name, record_id,
               CASE WHEN record_id NOT IN (SELECT {key} {new}) THEN 'removed'
                    WHEN record_id NOT IN (SELECT {key} {old}) THEN 'added'
                    ELSE 'changed' END AS action,
               {run_id_expr} AS run_id_after
        FROM (SELECT DISTINCT {key} AS record_id
              FROM (({old} EXCEPT ALL {new}) UNION ALL ({new} EXCEPT ALL {old})))"""


_ROLLED_BACK_RUN_ID = (
    "(SELECT run_id FROM bronze_orders ORDER BY ingestion_ts DESC, run_id DESC LIMIT 1)"
)
_COMPARED_TABLE_KEYS = {
    "silver_orders": "order_id",
    "silver_customers": "customer_id",
    "silver_products": "product_id",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "fact_orders": "order_id",
}

RUN_ROLLBACK = f"""
WITH {_table_ctes("old", "true")}, {_table_ctes("new", f"run_id IS DISTINCT FROM {_ROLLED_BACK_RUN_ID}")}
{" UNION ALL ".join(_changed_records_sql(table, key) for table, key in _COMPARED_TABLE_KEYS.items())}
"""


def _trim_lower_sql(column: str) -> str:
    translate_args = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
    return f"translate(trim({column}, ' '), {translate_args}) AS {column}"


_CORRECTED_ORDERS = f"""
SELECT * EXCLUDE (total_amount, quarantine_reason) REPLACE ({_trim_lower_sql("status")}) FROM bad_orders
"""
_CORRECTED_CUSTOMERS = f"""
SELECT * EXCLUDE (quarantine_reason) REPLACE ({_trim_lower_sql("tier")}, trim(email, ' ') AS email)
FROM bad_customers
"""
_STAR_INPUTS_AFTER_RESUBMIT = ("FROM clean_orders", "FROM customers", KNOWN_PRODUCTS)

QUARANTINE_RESUBMIT = f"""
WITH bad_orders AS ({rejected(validate_latest_sql("orders"))}),
bad_customers AS ({rejected(validate_latest_sql("customers"))}),
fixed_orders AS ({valid(validate_sql("orders", _CORRECTED_ORDERS))}),
fixed_customers AS ({valid(validate_sql("customers", _CORRECTED_CUSTOMERS))}),
clean_orders AS (({valid(validate_latest_sql("orders"))}) UNION ALL FROM fixed_orders),
customers AS ({KNOWN_CUSTOMERS} UNION SELECT customer_id FROM fixed_customers),
old_facts AS ({GOLD_FACT_ORDERS_MERGE}),
new_facts AS ({upsert_sql("old_facts", facts(*_STAR_INPUTS_AFTER_RESUBMIT), "order_id")})
SELECT 'orders' AS entity, order_id AS record_id,
       order_id IN (SELECT order_id FROM fixed_orders) AS resubmitted, state_before,
       CASE WHEN order_id IN (SELECT order_id FROM ({orphans(*_STAR_INPUTS_AFTER_RESUBMIT)})) THEN 'orphan'
            WHEN order_id IN (SELECT order_id FROM clean_orders) THEN 'loaded'
            ELSE 'rejected' END AS state_after,
       total_amount AS fact_amount
FROM (SELECT order_id, 'rejected' AS state_before FROM bad_orders WHERE order_id IS NOT NULL
      UNION SELECT order_id, 'orphan' FROM ({QUARANTINE_FACT_ORDERS}))
LEFT JOIN new_facts USING (order_id)
UNION ALL
SELECT 'customers', customer_id, is_fixed, 'rejected', if(is_fixed, 'loaded', 'rejected'), NULL
FROM (SELECT customer_id, customer_id IN (SELECT customer_id FROM fixed_customers) AS is_fixed
      FROM bad_customers WHERE customer_id IS NOT NULL)
"""

_ERASED_PII_COLUMNS = ", ".join(
    f"if(is_erased, 'erased', {name}) AS {name}"
    for name in ("first_name", "last_name", "email", "city")
)

CUSTOMER_ERASURE = f"""
WITH recent AS (SELECT DISTINCT ingestion_ts FROM bronze_customers ORDER BY 1 DESC LIMIT 3),
active AS (
    SELECT customer_id, count(*) AS raw_rows
    FROM bronze_customers GROUP BY customer_id HAVING max(ingestion_ts) IN (FROM recent)
)
SELECT * REPLACE ({_ERASED_PII_COLUMNS})
FROM (SELECT d.*, a.raw_rows IS NULL AND (SELECT count(*) = 3 FROM recent) AS is_erased,
             coalesce(a.raw_rows, 0) AS raw_rows
      FROM prior_dim_customer d LEFT JOIN active a ON a.customer_id = d.customer_id)
"""

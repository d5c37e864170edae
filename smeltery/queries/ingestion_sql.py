"""DuckDB SQL equivalents of the `ingestion` queries, computed directly from the archived files."""

from smeltery.queries.cleaning_sql import (
    AS_OF,
    ORDER_CONTENT,
    PRODUCT_CONTENT,
    deduplicate_sql,
    parse_date_sql,
)

LINEAGE_COLUMNS_SQL = f"'run-1' AS run_id, {AS_OF} AS ingestion_ts"

# Required fields in each source's files.
ORDER_FIELD_NAMES = (
    "order_id customer_id product_id order_date quantity unit_price status".split()
)
PRODUCT_FIELD_NAMES = (
    "product_id name category unit_cost supplier_id updated_at".split()
)
CUSTOMER_FIELD_NAMES = (
    """customer_id first_name last_name email address address.city address.country
                    signup_date tier""".split()
)

IS_ORDER_FILE = "starts_with(file_name, 'orders_') AND ends_with(file_name, '.csv')"
_IS_DATA_LINE = r"line_no > 1 AND regexp_matches(line, '[^\x00-\x20]')"
_CSV_FIELDS = """list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), ''))"""


def _parse_integer(expr: str, type_name: str) -> str:
    return rf"if(regexp_full_match({expr}, '[+-]?\d+'), try_cast({expr} AS {type_name}), NULL)"


def _parse_double(expr: str) -> str:
    pattern = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
    return f"if(regexp_full_match({expr}, {pattern}), try_cast({expr} AS DOUBLE), NULL)"


def parse_iso_timestamp_sql(expr: str) -> str:
    """Build an expression that parses an ISO timestamp string, yielding NULL if it is invalid."""
    pattern = r"'\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?'"
    return (
        f"if(regexp_full_match({expr}, {pattern}), try_cast({expr} AS TIMESTAMP), NULL)"
    )


def _get_field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _list_difference(names: object, excluded: object) -> str:
    difference = f"list_filter({names}, lambda n: NOT list_contains({excluded}, n))"
    return f"list_sort(list_distinct({difference}))"


def _join_names(names: str) -> str:
    return f"coalesce(array_to_string({names}, ','), '')"


def headers(table: str) -> str:
    """Build a query that lists each archived file with its header column names."""
    return f"""
        SELECT file_name, coalesce({_CSV_FIELDS}, []) AS header
        FROM (SELECT DISTINCT file_name FROM {table})
        LEFT JOIN (FROM {table} WHERE line_no = 1) USING (file_name)"""


def _lines(table: str, condition: str) -> str:
    return f"""
        SELECT file_name, line_no, line, header, {_CSV_FIELDS} AS fields
        FROM {table} JOIN ({headers(table)}) USING (file_name)
        WHERE {_IS_DATA_LINE} AND {condition}"""


def _select_extra_fields(known_fields: list[str]) -> str:
    pairs = f"""list_transform({_list_difference("header", known_fields)},
                               lambda n: [n, fields[list_position(header, n)]])"""
    return f"list_filter({pairs}, lambda pair: pair[2] IS NOT NULL) AS extras"


_ORDER_LINES = _lines(
    "landing_orders", f"{IS_ORDER_FILE} AND list_has_all(header, {ORDER_FIELD_NAMES})"
)

LANDING_ORDERS = f"""
SELECT {_get_field("order_id")} AS order_id, {_get_field("customer_id")} AS customer_id,
       {_get_field("product_id")} AS product_id, {parse_date_sql(_get_field("order_date"))} AS order_date,
       {_parse_integer(_get_field("quantity"), "INTEGER")} AS quantity,
       {_parse_double(_get_field("unit_price"))} AS unit_price, {_get_field("status")} AS status,
       {_get_field("discount_code")} AS discount_code, file_name AS source_file, {LINEAGE_COLUMNS_SQL},
       {_select_extra_fields([*ORDER_FIELD_NAMES, "discount_code"])}
FROM ({_ORDER_LINES})
"""

LANDING_PRODUCTS = f"""
SELECT {_get_field("product_id")} AS product_id, {_get_field("name")} AS name,
       {_get_field("category")} AS category, {_parse_double(_get_field("unit_cost"))} AS unit_cost,
       {_get_field("supplier_id")} AS supplier_id, {parse_iso_timestamp_sql(_get_field("updated_at"))} AS updated_at,
       {LINEAGE_COLUMNS_SQL}, {_select_extra_fields(PRODUCT_FIELD_NAMES)}, file_name, line_no
FROM ({_lines("landing_products", f"list_has_all(header, {PRODUCT_FIELD_NAMES})")})
"""

PRODUCT_WATERMARK = f"""coalesce(
    (SELECT {parse_iso_timestamp_sql("last_watermark")} FROM watermark_log WHERE source_name = 'products'
     ORDER BY updated_at DESC, last_watermark DESC LIMIT 1),
    TIMESTAMP '1900-01-01')"""

_CUSTOMER_FILES = """
SELECT file_name,
       if(len(list_filter(records, lambda r: coalesce(json_type(r), '') != 'OBJECT')) = 0,
          records, NULL) AS records
FROM (SELECT file_name, if(json_type(document) = 'ARRAY', document -> '$[*]', NULL) AS records
      FROM (SELECT file_name, try_cast(content AS JSON) AS document FROM landing_customers))
"""

_PRODUCT_COLUMNS = ", ".join(PRODUCT_FIELD_NAMES)

INGEST_ORDERS = f"SELECT * EXCLUDE (extras) FROM ({LANDING_ORDERS})"

INGEST_CUSTOMERS = f"""
SELECT r ->> 'customer_id' AS customer_id, r ->> 'first_name' AS first_name,
       r ->> 'last_name' AS last_name, r ->> 'email' AS email, r ->> '$.address.city' AS city,
       r ->> '$.address.country' AS country, r ->> 'signup_date' AS signup_date,
       r ->> 'tier' AS tier, {LINEAGE_COLUMNS_SQL}
FROM (SELECT unnest(records) AS r FROM ({_CUSTOMER_FILES}))
"""

INGEST_PRODUCTS = f"""
SELECT {_PRODUCT_COLUMNS}, run_id, ingestion_ts, max(updated_at) OVER () AS new_watermark
FROM ({LANDING_PRODUCTS})
WHERE updated_at > {PRODUCT_WATERMARK}
"""

INGEST_PRODUCTS_RESTART = f"""
WITH batch AS ({INGEST_PRODUCTS}),
totals AS (SELECT count(*) AS n, max(updated_at) AS top FROM batch)
SELECT run_id, appends * (SELECT n FROM totals) AS rows_appended,
       (SELECT count(*) FROM bronze_products) + appended * (SELECT n FROM totals) AS bronze_rows,
       (SELECT count(product_id)
        FROM (SELECT product_id FROM bronze_products UNION SELECT product_id FROM batch))
           AS products,
       (SELECT count(*) FROM watermark_log WHERE source_name = 'products')
           + if(marked, (SELECT count(top) FROM totals), 0) AS mark_rows,
       coalesce(if(marked, (SELECT top FROM totals), NULL), {PRODUCT_WATERMARK}) AS watermark
FROM (VALUES ('run-1', 1, 1, false), ('run-2', 1, 2, true), ('run-3', 0, 2, true))
    AS runs(run_id, appends, appended, marked)
"""


def _guarded_load_sql(run_id: str, as_of: str, watermark: str) -> str:
    return f"""
        SELECT {_PRODUCT_COLUMNS}, '{run_id}' AS run_id,
               CASE WHEN updated_at IS NULL THEN 'missing_updated_at'
                    WHEN updated_at > {as_of} THEN 'future_updated_at' END AS time_fault,
               coalesce(max(updated_at) FILTER (updated_at <= {as_of}) OVER (), {watermark}) AS watermark
        FROM ({LANDING_PRODUCTS})
        WHERE updated_at IS NULL OR updated_at > {watermark}"""


_SECOND_WATERMARK = (
    f"coalesce((SELECT max(watermark) FROM first_load), {PRODUCT_WATERMARK})"
)

INGEST_PRODUCTS_GUARDED = f"""
WITH first_load AS ({_guarded_load_sql("run-1", AS_OF, PRODUCT_WATERMARK)})
SELECT * FROM first_load
UNION ALL {_guarded_load_sql("run-2", f"{AS_OF} + INTERVAL 1 HOUR", _SECOND_WATERMARK)}
"""

_STORED_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}', false, (SELECT count({name}) FROM bronze_orders), count({name})
        FROM delivered"""
    for name in f"order_id, {ORDER_CONTENT}, source_file, run_id, ingestion_ts".split(
        ", "
    )
)

INGEST_ORDERS_NEW_COLUMNS = f"""
WITH delivered AS ({LANDING_ORDERS})
SELECT column_name, true AS is_new, 0::BIGINT AS old_filled,
       count(fields[list_position(header, column_name)]) AS new_filled
FROM (SELECT unnest({_list_difference("header", [*ORDER_FIELD_NAMES, "discount_code"])}) AS column_name, *
      FROM ({_ORDER_LINES}))
GROUP BY column_name
UNION ALL {_STORED_COLUMN_COUNTS}
"""

MISSING_ORDER_COLUMNS = _list_difference(ORDER_FIELD_NAMES, "header")


def _header_check_sql(table: str, required_columns: list[str], file_filter: str) -> str:
    return f"""
        SELECT file_name, {_join_names(_list_difference(required_columns, "header"))} AS missing_columns,
               {_join_names(_list_difference("header", required_columns))} AS extra_columns, data_lines,
               CASE WHEN NOT ({file_filter}) THEN 'ignored'
                    WHEN missing_columns != '' THEN 'stop'
                    WHEN extra_columns != '' THEN 'warn'
                    ELSE 'ok' END AS verdict
        FROM ({headers(table)})
        JOIN (SELECT file_name, count(*) FILTER ({_IS_DATA_LINE}) AS data_lines FROM {table} GROUP BY 1)
            USING (file_name)"""


ORDER_FILE_CHECK = _header_check_sql("landing_orders", ORDER_FIELD_NAMES, IS_ORDER_FILE)
PRODUCT_FILE_CHECK = _header_check_sql("landing_products", PRODUCT_FIELD_NAMES, "true")

CUSTOMER_FIELD_CHECK = f"""
WITH files AS (
    SELECT file_name, len(records) AS n,
           flatten(list_transform(records, lambda r: list_concat(
               json_keys(r), list_transform(json_keys(r, '$.address'), lambda k: 'address.' || k)
           ))) AS found
    FROM ({_CUSTOMER_FILES})
)
SELECT file_name, coalesce(n, 0) AS records,
       if(n > 0, {_join_names(_list_difference(CUSTOMER_FIELD_NAMES, "found"))}, NULL) AS missing_fields,
       if(n > 0, {_join_names(_list_difference("found", CUSTOMER_FIELD_NAMES))}, NULL) AS extra_fields,
       CASE WHEN n IS NULL THEN 'unreadable'
            WHEN n = 0 THEN 'empty'
            WHEN missing_fields != '' THEN 'missing'
            WHEN extra_fields != '' THEN 'extra'
            ELSE 'ok' END AS verdict
FROM files
"""

ORDER_COLUMN_TYPES = f"""
WITH names AS (
    SELECT file_name, unnest(list_distinct(header)) AS column_name
    FROM ({headers("landing_orders")}) WHERE {IS_ORDER_FILE}
), cells AS (
    SELECT file_name, column_name, fields[list_position(header, column_name)] AS v
    FROM names LEFT JOIN ({_lines("landing_orders", IS_ORDER_FILE)}) USING (file_name)
), typed AS (
    SELECT file_name, column_name, count(v) AS filled,
           CASE count(v) WHEN 0 THEN 'string'
                         WHEN count({_parse_integer("v", "INTEGER")}) THEN 'int'
                         WHEN count({_parse_integer("v", "BIGINT")}) THEN 'bigint'
                         WHEN count({_parse_double("v")}) THEN 'double'
                         WHEN count({parse_date_sql("v")}) THEN 'date'
                         ELSE 'string' END AS inferred_type
    FROM cells GROUP BY file_name, column_name
)
SELECT *, count(DISTINCT inferred_type) FILTER (filled > 0) OVER (PARTITION BY column_name) > 1
              AS drifts
FROM typed
"""


def _parse_error_reason(name: str, parsed_expr: str) -> str:
    return f"CASE WHEN {_get_field(name)} IS NOT NULL AND {parsed_expr} IS NULL THEN 'bad_{name}' END"


ORDER_LINE_DEFECTS = f"""
SELECT file_name, line_no, line,
       concat_ws('; ',
           CASE WHEN len(fields) < len(header) THEN 'too_few_fields'
                WHEN len(fields) > len(header) THEN 'too_many_fields' END,
           {_parse_error_reason("order_date", parse_date_sql(_get_field("order_date")))},
           {_parse_error_reason("quantity", _parse_integer(_get_field("quantity"), "INTEGER"))},
           {_parse_error_reason("unit_price", _parse_double(_get_field("unit_price")))}) AS defects
FROM ({_ORDER_LINES})
WHERE defects != ''
"""

WATERMARK_SKIPPED_PRODUCTS = f"""
WITH held AS (
    SELECT product_id, ({PRODUCT_CONTENT}) AS held_values, unit_cost AS held_unit_cost
    FROM (({deduplicate_sql("products", "FROM bronze_products", "product_id")})
          UNION ALL BY NAME
          (FROM prior_dim_product ANTI JOIN bronze_products USING (product_id)))
)
SELECT file_name, line_no, product_id, if(held_values IS NULL, 'unknown', 'differs') AS finding,
       CASE WHEN updated_at IS NULL THEN 'no_time'
            WHEN updated_at = {PRODUCT_WATERMARK} THEN 'at_mark'
            ELSE 'before_mark' END AS skipped_because,
       unit_cost, held_unit_cost, updated_at
FROM ({LANDING_PRODUCTS}) LEFT JOIN held USING (product_id)
WHERE product_id IS NOT NULL AND (updated_at > {PRODUCT_WATERMARK}) IS NOT TRUE
  AND held_values IS DISTINCT FROM ({PRODUCT_CONTENT})
"""

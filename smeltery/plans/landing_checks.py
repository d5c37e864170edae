"""Landing file validation: preview the outcome of a load and report issues to fix upstream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    left,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from smeltery.functions.aggregates import array_union_agg
from smeltery.functions.csv import parse_field, split_fields
from smeltery.functions.dates import timestamp_literal
from smeltery.functions.parsing import parse_as, parse_bigint, parse_date, parse_double
from smeltery.operators.joins import lookup
from smeltery.operators.merge import union_all
from smeltery.operators.rules import reason_text
from smeltery.plans.cleaning import get_latest_records
from smeltery.plans.entities import PRODUCTS
from smeltery.plans.watermarks import get_current_watermark
from smeltery.scratch import materialize
from smeltery.sources.csv_files import CsvFiles, extra_columns, missing_columns
from smeltery.sources.json_files import describe_documents
from smeltery.sources.landing import is_order_file
from smeltery.tables import (
    ADDRESS_FIELDS,
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    TEXT,
)

# Bit flags for the types a string can be parsed as. Every integer is also a valid double.
_INT, _BIGINT, _DOUBLE, _DATE = 1, 2, 4, 8
_TYPE_BITS = {"int": _INT, "bigint": _BIGINT, "double": _DOUBLE, "date": _DATE}


def validate_order_files(landing_orders: DataFrame) -> DataFrame:
    """Report whether the load would ignore, fail on, warn about or accept each order file."""
    return _validate_headers(
        landing_orders, ORDER_FIELDS.names, is_order_file(col("file_name"))
    )


def validate_product_files(landing_products: DataFrame) -> DataFrame:
    """Report whether the load would fail on, warn about or accept each product file."""
    return _validate_headers(
        landing_products, PRODUCT_FIELDS.names, is_picked_up=lit(True)
    )


def _validate_headers(
    archive: DataFrame, required: list[str], is_picked_up: Column
) -> DataFrame:
    headers = CsvFiles.from_archive(archive).headers.withColumns(
        {"missing": missing_columns(required), "extra": extra_columns(required)}
    )
    status = (
        when(~is_picked_up, "ignored")
        .when(size("missing") > 0, "stop")
        .when(size("extra") > 0, "warn")
        .otherwise("ok")
    )
    return headers.select(
        "file_name",
        array_join("missing", ",").alias("missing_columns"),
        array_join("extra", ",").alias("extra_columns"),
        "data_lines",
        status.alias("verdict"),
    )


def validate_customer_files(landing_customers: DataFrame) -> DataFrame:
    """Report whether each JSON file can be parsed, and list its missing and extra fields.

    A JSON Lines file has one input row per line and is marked unreadable if any line is malformed.
    Its remaining lines still count as records, since the load ingests them.
    """
    required = lit(
        CUSTOMER_FIELDS.names + [f"address.{name}" for name in ADDRESS_FIELDS.names]
    )
    actual = expr(
        "concat(fields, transform(nested_fields, name -> 'address.' || name))"
    )
    actual_if_nonempty = when(col("record_count") > 0, actual)
    documents_by_file = describe_documents(landing_customers, "address").groupBy(
        "file_name"
    )
    files = documents_by_file.agg(
        F.sum("record_count").alias("record_count"),
        bool_or(isnull("record_count")).alias("is_broken"),
        *(array_union_agg(name).alias(name) for name in ("fields", "nested_fields")),
    ).withColumns(
        {
            "missing": array_except(required, actual_if_nonempty),
            "extra": array_except(actual_if_nonempty, required),
        }
    )
    return files.selectExpr(
        "file_name",
        "coalesce(record_count, 0) AS records",
        "array_join(sort_array(missing), ',') AS missing_fields",
        "array_join(sort_array(extra), ',') AS extra_fields",
        """CASE WHEN is_broken THEN 'unreadable'
                WHEN record_count = 0 THEN 'empty'
                WHEN size(missing) > 0 THEN 'missing'
                WHEN size(extra) > 0 THEN 'extra'
                ELSE 'ok' END AS verdict""",
    )


def infer_order_column_types(landing_orders: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each order file.

    `drifts` flags schema drift: the type differs across files where the column has non-null values.
    """
    files = _get_order_files(landing_orders)
    fields = files.lines.select("file", posexplode(split_fields(col("line"))))
    values = fields.select("file", "pos", parse_field(col("col")).alias("value"))
    stats_by_position = values.groupBy("file", "pos").agg(
        count("value").alias("filled"),
        bit_and(_compatible_type_mask(col("value"))).alias("fits"),
    )
    columns = files.headers.selectExpr(
        "file",
        "columns",
        "explode(array_distinct(array_compact(columns))) AS column_name",
    ).withColumn("pos", expr("int(array_position(columns, column_name)) - 1"))
    when_sql = " ".join(
        f"WHEN fits & {bit} > 0 THEN '{name}'" for name, bit in _TYPE_BITS.items()
    )
    column_types = columns.join(stats_by_position, ["file", "pos"], "left").selectExpr(
        "file AS file_name",
        "column_name",
        "coalesce(filled, 0) AS filled",
        f"CASE {when_sql} ELSE 'string' END AS inferred_type",
    )
    type_if_populated = expr("IF(filled > 0, inferred_type, NULL)")
    has_drift = (size(collect_set(type_if_populated)) > 1).alias("drifts")
    column_types = materialize(column_types)
    return lookup(
        column_types, column_types.groupBy("column_name").agg(has_drift), "column_name"
    )


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types a string parses as. Most fail fast on the first character."""
    integer = parse_bigint(value)
    return (
        when(value.isNull(), lit(None))
        .when(~left(value, lit(1)).isin(*"+-.0123456789"), 0)
        .when(integer.between(-(2**31), 2**31 - 1), _INT | _BIGINT | _DOUBLE)
        .when(integer.isNotNull(), _BIGINT | _DOUBLE)
        .when(parse_double(value).isNotNull(), _DOUBLE)
        .when(parse_date(value).isNotNull(), _DATE)
        .otherwise(0)
    )


def find_malformed_order_lines(landing_orders: DataFrame) -> DataFrame:
    """Find lines in loadable order files with too few, too many or unparseable fields."""
    non_string_fields = [field for field in ORDER_FIELDS if field.dataType != TEXT]
    files = _get_order_files(landing_orders).having(ORDER_FIELDS.names)
    defect_rules = {
        "too_few_fields": col("field_count") < col("column_count"),
        "too_many_fields": col("field_count") > col("column_count"),
    }
    for index, field in enumerate(non_string_fields):
        raw = col(f"_{index}")
        defect_rules[f"bad_{field.name}"] = (
            raw.isNotNull() & parse_as(raw, field.dataType).isNull()
        )
    return (
        files.texts([field.name for field in non_string_fields])
        .select(
            "file_name", "line_no", "line", reason_text(defect_rules).alias("defects")
        )
        .filter("defects IS NOT NULL")
    )


def find_skipped_products(
    landing_products: DataFrame,
    watermark_log: DataFrame,
    bronze_products: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Find new or changed product records that the incremental load's watermark filter skips.

    Each record is compared with the product's latest bronze row, falling back to its dimension row.
    """
    watermark = timestamp_literal(
        get_current_watermark(watermark_log, PRODUCTS.name).value
    )
    files = CsvFiles.from_archive(landing_products).having(PRODUCT_FIELDS.names)
    lines = files.records(PRODUCT_FIELDS, keep=["file_name", "line_no"])
    updated_at = col("updated_at")
    skip_reason = (
        when(updated_at.isNull(), "no_time")
        .when(updated_at == watermark, "at_mark")
        .otherwise("before_mark")
    )
    skipped = lines.filter(
        isnotnull("product_id") & coalesce(updated_at <= watermark, lit(True))
    )

    # Dimension rows have no ingestion timestamp, so they rank below all bronze rows.
    existing = union_all([bronze_products, dim_product]).filter(
        "product_id IS NOT NULL"
    )
    attributes = struct("name", "category", "unit_cost", "supplier_id")
    latest = get_latest_records(existing, PRODUCTS).select(
        "product_id", attributes.alias("held")
    )
    return (
        lookup(skipped, latest, "product_id")
        .filter(~attributes.eqNullSafe(col("held")))
        .select(
            "file_name",
            "line_no",
            "product_id",
            expr("IF(held IS NULL, 'unknown', 'differs') AS finding"),
            skip_reason.alias("skipped_because"),
            "unit_cost",
            col("held.unit_cost").alias("held_unit_cost"),
            "updated_at",
        )
    )


def _get_order_files(landing_orders: DataFrame) -> CsvFiles:
    return CsvFiles.from_archive(landing_orders.filter(is_order_file(col("file_name"))))

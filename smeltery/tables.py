"""Names and declared schemas of the warehouse tables.

All timestamps are TIMESTAMP_NTZ values in UTC, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BRONZE_TABLES = ("bronze_orders", "bronze_customers", "bronze_products")
SILVER_TABLES = ("silver_orders", "silver_customers", "silver_products")
QUARANTINE_TABLES = (
    "quarantine_orders",
    "quarantine_customers",
    "quarantine_products",
    "quarantine_fact_orders",
)
MERGED_TABLES = ("dim_customer", "dim_product", "fact_orders")
GOLD_TABLES = ("dim_date", *MERGED_TABLES)
DATA_TABLES = BRONZE_TABLES + SILVER_TABLES + QUARANTINE_TABLES + GOLD_TABLES

# Required columns for each source, with their storage types.
ORDER_FIELDS = build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    order_date=DateType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    status=TEXT,
)
ADDRESS_FIELDS = build_schema(city=TEXT, country=TEXT)
CUSTOMER_FIELDS = build_schema(
    customer_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    address=ADDRESS_FIELDS,
    signup_date=TEXT,
    tier=TEXT,
)
PRODUCT_FIELDS = build_schema(
    product_id=TEXT,
    name=TEXT,
    category=TEXT,
    unit_cost=DoubleType(),
    supplier_id=TEXT,
    updated_at=TIMESTAMP,
)

# Lineage columns added by every load.
LINEAGE_FIELDS = build_schema(run_id=TEXT, ingestion_ts=TIMESTAMP)
LINEAGE = tuple(LINEAGE_FIELDS.names)

BRONZE_ORDERS = StructType(
    [
        *ORDER_FIELDS,
        *build_schema(discount_code=TEXT, source_file=TEXT),
        *LINEAGE_FIELDS,
    ]
)
BRONZE_PRODUCTS = StructType([*PRODUCT_FIELDS, *LINEAGE_FIELDS])
REJECTED_FILE = StructType(
    [
        *build_schema(source_name=TEXT, file_name=TEXT, missing_column=TEXT),
        *LINEAGE_FIELDS,
    ]
)
DIM_CUSTOMER = build_schema(
    customer_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    city=TEXT,
    country=TEXT,
    tier=TEXT,
    signup_date=TEXT,
    effective_from=TIMESTAMP,
    effective_to=TIMESTAMP,
    is_current=BooleanType(),
)
DIM_PRODUCT = PRODUCT_FIELDS
FACT_ORDERS = build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    date_sk=IntegerType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    total_amount=DoubleType(),
    status=TEXT,
    run_id=TEXT,
)

RUN_LOG = build_schema(
    run_id=TEXT,
    started_at=TIMESTAMP,
    completed_at=TIMESTAMP,
    status=TEXT,
    error_message=TEXT,
)
STEP_LOG = build_schema(
    run_id=TEXT,
    step_name=TEXT,
    row_count_in=LongType(),
    row_count_out=LongType(),
    quarantined_count=LongType(),
    started_at=TIMESTAMP,
    completed_at=TIMESTAMP,
    status=TEXT,
    error_message=TEXT,
)
WATERMARK_LOG = build_schema(
    source_name=TEXT, last_watermark=TEXT, updated_at=TIMESTAMP
)
LOG_TABLES = {"run_log": RUN_LOG, "step_log": STEP_LOG, "watermark_log": WATERMARK_LOG}

# The entity identifier column of each table.
ID_COLUMNS = {
    **{
        table: f"{entity}_id"
        for table in DATA_TABLES
        for entity in ("order", "customer", "product")
        if entity in table
    },
    "dim_date": "date_sk",
    "run_log": "run_id",
    "step_log": "step_name",
    "watermark_log": "source_name",
}

# Status values used in the run and step logs.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Step names as recorded in the step log, in execution order.
BRONZE_STEPS = ("bronze_customers", "bronze_orders", "bronze_products")
SILVER_STEPS = ("silver_orders", "silver_customers", "silver_products")
GOLD_STEPS = (
    "gold_dim_date",
    "gold_dim_customer",
    "gold_dim_product",
    "gold_fact_orders",
)
STEP_NAMES = BRONZE_STEPS + SILVER_STEPS + GOLD_STEPS

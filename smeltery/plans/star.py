"""Build the star schema from silver: the date dimension, foreign key checks and fact rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    day,
    dayofweek,
    explode,
    explode_outer,
    isnull,
    month,
    quarter,
    sequence,
    struct,
    weekofyear,
    when,
    year,
)

from smeltery.functions.conditions import any_of
from smeltery.functions.dates import date_key
from smeltery.operators.joins import flag_unmatched_keys
from smeltery.operators.rules import REASON_COLUMN, Rules, reason_list
from smeltery.operators.scd2 import Scd2Spec
from smeltery.tables import FACT_ORDERS

# A change to any tracked column creates a new customer version; a corrected signup date does not.
CUSTOMER_SCD2_SPEC = Scd2Spec(
    key="customer_id",
    tracked=("first_name", "last_name", "email", "city", "country", "tier"),
    carried=("signup_date",),
)

# Quarantine reasons for valid orders that have no matching dimension row yet.
UNKNOWN_CUSTOMER = "customer_not_found_in_dimension"
UNKNOWN_PRODUCT = "product_not_found_in_dimension"

# Columns added to orders while preparing them for the fact table.
ORDER_CHECK_COLUMNS = ("lacks_customer", "lacks_product", "date_sk")


@dataclass(frozen=True)
class KnownKeys:
    """Dimension keys that facts may reference, as DataFrames with `customer_id` and `product_id`."""

    customers: DataFrame
    products: DataFrame

    @classmethod
    def in_dimensions(
        cls, dim_customer: DataFrame, dim_product: DataFrame
    ) -> KnownKeys:
        """Return the keys of all products and of customers with a current version."""
        return cls(dim_customer.filter("is_current"), dim_product)

    def after_merging(
        self, silver_customers: DataFrame, silver_products: DataFrame
    ) -> KnownKeys:
        """Return the keys known once these silver rows are merged, without running the merges."""
        return KnownKeys(
            self.customers.select("customer_id").union(
                silver_customers.select("customer_id")
            ),
            self.products.select("product_id").union(
                silver_products.select("product_id")
            ),
        )


def build_date_dimension(df: DataFrame, date_column: str) -> DataFrame:
    """Build one row per day from the minimum to the maximum `date_column` in `df`.

    The result is empty if `df` has no dates. `week` is the ISO week. `day_of_week` runs from 1 for
    Sunday to 7 for Saturday.
    """
    date_range = df.agg(sequence(F.min(date_column), F.max(date_column)).alias("days"))
    return date_range.select(explode("days").alias("full_date")).select(
        "full_date",
        date_key("full_date").alias("date_sk"),
        year("full_date").alias("year"),
        month("full_date").alias("month"),
        day("full_date").alias("day"),
        weekofyear("full_date").alias("week"),
        quarter("full_date").alias("quarter"),
        dayofweek("full_date").alias("day_of_week"),
    )


def check_foreign_keys(
    orders: DataFrame, known_keys: KnownKeys, key_source: DataFrame | None = None
) -> DataFrame:
    """Add the `lacks_customer` and `lacks_product` flags without dropping or duplicating orders.

    Only the dimension keys are read, and one pass covers both facts and orphans. If `orders` is
    expensive to compute, pass its raw rows as `key_source`; see `flag_unmatched_keys`.
    """
    if key_source is None:
        key_source = orders
    flagged_orders = flag_unmatched_keys(
        orders, known_keys.customers, "customer_id", "lacks_customer", key_source
    )
    return flag_unmatched_keys(
        flagged_orders, known_keys.products, "product_id", "lacks_product", key_source
    )


def foreign_key_rules() -> Rules:
    """Map each quarantine reason to its flag from `check_foreign_keys`."""
    return {
        UNKNOWN_CUSTOMER: col("lacks_customer"),
        UNKNOWN_PRODUCT: col("lacks_product"),
    }


def with_date_key(orders: DataFrame) -> DataFrame:
    """Add `date_sk`, the date dimension key for the order date."""
    return orders.withColumn("date_sk", date_key("order_date"))


def classify_facts_and_orphans(flagged_orders: DataFrame) -> DataFrame:
    """Add `date_sk` and `quarantine_reason`: one row per reason for orphans, null for facts.

    An order that already failed a validation rule keeps only its existing reason.
    """
    reasons = reason_list(foreign_key_rules())
    if REASON_COLUMN in flagged_orders.columns:
        reasons = when(isnull(REASON_COLUMN), reasons).otherwise(array(REASON_COLUMN))
    return with_date_key(flagged_orders).withColumn(
        REASON_COLUMN, explode_outer(reasons)
    )


def recheck_orphans(
    orphans: DataFrame, known_keys: KnownKeys
) -> tuple[DataFrame, DataFrame]:
    """Return the orphans whose keys all match now, and those whose own reason still applies."""
    flagged_orders = check_foreign_keys(orphans, known_keys)
    reason_applies = any_of(
        (col(REASON_COLUMN) == reason) & is_unmatched
        for reason, is_unmatched in foreign_key_rules().items()
    )
    return _filter_matched(flagged_orders), flagged_orders.filter(reason_applies).drop(
        *ORDER_CHECK_COLUMNS
    )


def build_fact_rows(flagged_orders: DataFrame) -> DataFrame:
    """Build a fact row for each order with a matching customer and product."""
    return _filter_matched(flagged_orders).select(FACT_ORDERS.names)


def get_current_customers(dim_customer: DataFrame, *columns: str) -> DataFrame:
    """Return `customer_id` and `columns` from the latest current row of each customer."""
    latest = F.max(struct("effective_from", *columns)).alias("latest")
    current = dim_customer.filter("is_current").groupBy("customer_id").agg(latest)
    return current.select("customer_id", *(f"latest.{name}" for name in columns))


def _filter_matched(flagged_orders: DataFrame) -> DataFrame:
    return with_date_key(
        flagged_orders.filter("NOT lacks_customer AND NOT lacks_product")
    )

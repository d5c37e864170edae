"""Sales reports over the exported star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.dates import date_from_key
from smeltery.plans import sales
from smeltery.plans.entities import ORDERS
from smeltery.plans.star import build_date_dimension
from smeltery.queries.export import AS_OF, Export


def weekly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, revenue, refunds and prior-week revenue by week and category."""
    return sales.compute_weekly_revenue(
        *Export(spark, data_dir).tables("fact_orders", "dim_product")
    )


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue by quarter and weekday over the fact table's full date range."""
    facts = Export(spark, data_dir).read("fact_orders")
    order_dates = facts.select(date_from_key("date_sk").alias("day"))
    return sales.compute_weekday_profile(
        facts, build_date_dimension(order_dates, "day")
    )


def revenue_by_country_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by country, tier and category, with subtotals and a grand total."""
    tables = Export(spark, data_dir).tables(
        "fact_orders", "dim_customer", "dim_product"
    )
    return sales.compute_revenue_rollup(*tables)


def supplier_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost of goods and margin per supplier and quarter."""
    return sales.compute_supplier_margins(
        *Export(spark, data_dir).tables("fact_orders", "dim_product")
    )


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per month and category."""
    return sales.get_top_products(
        *Export(spark, data_dir).tables("fact_orders", "dim_product")
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order history with one row per current customer."""
    return sales.summarize_customers(
        *Export(spark, data_dir).tables("fact_orders", "dim_customer")
    )


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who placed orders, by monthly signup cohort and months since signup."""
    return sales.compute_cohort_activity(
        *Export(spark, data_dir).tables("fact_orders", "dim_customer")
    )


def monthly_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer tier transitions for the last full year."""
    return sales.compute_tier_migration(
        Export(spark, data_dir).read("dim_customer"), AS_OF
    )


def discount_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, buyers, amount and refunds per discount code."""
    return sales.summarize_discount_usage(Export(spark, data_dir).silver(ORDERS))

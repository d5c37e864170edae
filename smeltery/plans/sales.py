"""Sales reports over the star schema.

Where possible, facts are pre-aggregated by customer or product before joining a dimension, so a
skewed key contributes only a few rows to the join. The remaining joins use `lookup`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    isnotnull,
    lit,
    quarter,
    row_number,
    trunc,
    unix_date,
    when,
    year,
)

from smeltery.functions.aggregates import total
from smeltery.functions.dates import date_from_key, timestamp_literal
from smeltery.functions.parsing import parse_date
from smeltery.operators.joins import lookup
from smeltery.operators.point_in_time import is_effective_at
from smeltery.plans.star import get_current_customers

TOP_N = 5
MONTHS_PER_YEAR = 12


def is_refunded() -> Column:
    """Return whether an order was refunded. A null status counts as not refunded."""
    return expr("status <=> 'refunded'")


def with_category(
    fact_orders: DataFrame, dim_product: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the product `category` to each fact row, or null if the product is unmatched."""
    return lookup(
        fact_orders, dim_product.select("product_id", "category"), "product_id", how
    )


def compute_weekly_revenue(fact_orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Aggregate sales and refunds by week and category, and add the previous week's revenue."""
    weekly_sales = (
        with_category(fact_orders, dim_product)
        .groupBy(
            trunc(date_from_key("date_sk"), "week").alias("week_start"), "category"
        )
        .agg(
            count("*").alias("orders"),
            total("quantity").alias("units"),
            count_distinct("customer_id").alias("buyers"),
            total("total_amount", ~is_refunded()).alias("revenue"),
            total("total_amount", is_refunded()).alias("refunded_amount"),
        )
    )
    week_window = Window.partitionBy("category").orderBy(unix_date("week_start"))
    previous_revenue = F.max("revenue").over(week_window.rangeBetween(-7, -7))
    return weekly_sales.withColumn("previous_revenue", previous_revenue).filter(
        "week_start IS NOT NULL"
    )


def compute_weekday_profile(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate orders and non-refunded revenue by quarter and weekday over all of `dim_date`."""
    daily_sales = fact_orders.groupBy("date_sk").agg(
        count("*").alias("orders"),
        total("total_amount", ~is_refunded()).alias("revenue"),
    )
    return (
        dim_date.join(daily_sales, "date_sk", "left")
        .groupBy("year", "quarter", "day_of_week")
        .agg(
            count("*").alias("days"),
            count("orders").alias("days_with_orders"),
            total("orders").alias("orders"),
            total("revenue").alias("revenue"),
        )
    )


def compute_revenue_rollup(
    fact_orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Roll up non-refunded revenue by current country, tier and category, up to a grand total."""
    purchases = (
        with_category(fact_orders.filter(~is_refunded()), dim_product)
        .groupBy("customer_id", "category")
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
        .join(
            get_current_customers(dim_customer, "country", "tier"),
            "customer_id",
            "left",
        )
    )
    levels = ("country", "tier", "category")
    rolled_up = purchases.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("orders").alias("orders"),
        count_distinct("customer_id").alias("buyers"),
        total("revenue").alias("revenue"),
    )
    return rolled_up.select("depth", *levels, "orders", "buyers", "revenue")


def compute_supplier_margins(
    fact_orders: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Compute non-refunded revenue, cost and margin by supplier and quarter at current unit costs.

    Orders with a null amount, quantity or unit cost count as unpriced and are excluded from
    revenue and cost.
    """
    is_priced = isnotnull("total_amount") & isnotnull("quantity")
    quarter_start = trunc(date_from_key("date_sk"), "quarter").alias("quarter_start")
    quarterly_sales = (
        fact_orders.filter(~is_refunded())
        .groupBy("product_id", quarter_start)
        .agg(
            count("*").alias("orders"),
            count_if(is_priced).alias("priced_orders"),
            F.sum(when(is_priced, col("total_amount"))).alias("amount"),
            F.sum(when(is_priced, col("quantity"))).alias("units"),
        )
        .filter("quarter_start IS NOT NULL")
        .join(dim_product, "product_id")
    )
    has_unit_cost = isnotnull("unit_cost")
    supplier_totals = quarterly_sales.groupBy(
        "supplier_id",
        year("quarter_start").alias("year"),
        quarter("quarter_start").alias("quarter"),
    ).agg(
        F.sum("orders").alias("orders"),
        (F.sum("orders") - total("priced_orders", has_unit_cost)).alias(
            "unpriced_orders"
        ),
        total("amount", has_unit_cost).alias("revenue"),
        total(col("units") * col("unit_cost")).alias("cost"),
    )
    return supplier_totals.withColumn(
        "margin_rate", expr("try_divide(revenue - cost, revenue)")
    )


def get_top_products(
    fact_orders: DataFrame, dim_product: DataFrame, places: int = TOP_N
) -> DataFrame:
    """Return the top `places` products per month and category by non-refunded units sold."""
    monthly_sales = (
        fact_orders.filter(~is_refunded())
        .groupBy(expr("int(date_sk div 100) AS month_key"), "product_id")
        .agg(
            count("*").alias("orders"),
            total("quantity").alias("units"),
            total("total_amount").alias("revenue"),
        )
        .join(dim_product, "product_id")
    )
    rank_window = Window.partitionBy("month_key", "category").orderBy(
        desc("units"), desc("orders"), "product_id"
    )
    ranked = monthly_sales.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= places).select(
        "month_key",
        "category",
        "place",
        "product_id",
        "name",
        "orders",
        "units",
        "revenue",
    )


def summarize_customers(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Summarize orders, distinct products, date range, refunds and spend per current customer."""
    order_stats = fact_orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        count_distinct("product_id").alias("products"),
        F.min("date_sk").alias("first_date_sk"),
        F.max("date_sk").alias("last_date_sk"),
        count_if(is_refunded()).alias("refunded_orders"),
        total("total_amount", ~is_refunded()).alias("spend"),
    )
    customers = get_current_customers(dim_customer, "country", "tier")
    zero_fill_columns = ("orders", "products", "refunded_orders", "spend")
    return customers.join(order_stats, "customer_id", "left").withColumns(
        {name: coalesce(name, lit(0)) for name in zero_fill_columns}
    )


def compute_cohort_activity(
    fact_orders: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Count the customers who ordered, by monthly signup cohort and months since signup."""
    signup_month = trunc(parse_date(col("signup_date")), "month")
    customer_cohorts = get_current_customers(dim_customer, "signup_date").select(
        "customer_id", signup_month.alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    order_month = trunc(date_from_key("date_sk"), "month").alias("order_month")
    months_since = expr(f"""(year(order_month) - year(cohort_month)) * {MONTHS_PER_YEAR}
            + month(order_month) - month(cohort_month)""")
    activity = (
        fact_orders.groupBy("customer_id", order_month)
        .count()
        .join(customer_cohorts, "customer_id")
        .withColumn("months_since", months_since)
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"), F.sum("count").alias("orders"))
    )
    return activity.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "orders",
        "active_customers / cohort_size AS active_share",
    )


def compute_tier_migration(dim_customer: DataFrame, as_of: datetime) -> DataFrame:
    """Count customers by tier at each month start of the last full year and one month later.

    A customer with no effective version is `absent`; one whose version has no tier is `unknown`.
    All thirteen point-in-time tiers of a customer are computed in a single aggregation.
    """
    month_starts = [
        datetime(as_of.year - 1, month + 1, 1) for month in range(MONTHS_PER_YEAR)
    ]
    month_starts.append(datetime(as_of.year, 1, 1))
    version = expr("struct(effective_from, coalesce(tier, 'unknown') AS tier)")
    tier_snapshots = dim_customer.groupBy("customer_id").agg(
        *(
            F.max(when(is_effective_at(timestamp_literal(start)), version))[
                "tier"
            ].alias(f"at_{index}")
            for index, start in enumerate(month_starts)
        )
    )
    stack_args = ", ".join(
        f"DATE '{start.date()}', at_{index}, at_{index + 1}"
        for index, start in enumerate(month_starts[:-1])
    )
    return (
        tier_snapshots.selectExpr(f"stack({MONTHS_PER_YEAR}, {stack_args})")
        .toDF("month_start", "from_tier", "to_tier")
        .fillna("absent")
        .filter("from_tier != 'absent' OR to_tier != 'absent'")
        .groupBy("month_start", "from_tier", "to_tier")
        .agg(count("*").alias("customers"))
    )


def summarize_discount_usage(silver_orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, refunds and amount by trimmed, uppercased discount code."""
    return silver_orders.groupBy(
        expr("nullif(upper(trim(discount_code)), '') AS code")
    ).agg(
        count("*").alias("orders"),
        count_distinct("customer_id").alias("buyers"),
        count_if(is_refunded()).alias("refunded_orders"),
        total("total_amount").alias("amount"),
        F.min("order_date").alias("first_used"),
        F.max("order_date").alias("last_used"),
    )

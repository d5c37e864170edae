"""Approximate queries and models over the export, with error bounds instead of reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.jobs.maintenance import DAILY_BUYERS, summarize_buyers
from smeltery.models import order_volume, refund_risk
from smeltery.plans import estimates
from smeltery.queries.export import Export
from smeltery.tables import BRONZE_TABLES

FIRST_SCORED_DATE_SK = 20240901
FIRST_FORECAST_DAY = date(2024, 11, 25)


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for each bronze column and load."""
    return estimates.profile_bronze(*Export(spark, data_dir).tables(*BRONZE_TABLES))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, month, year and overall from stored daily sketches."""
    run = Export(spark, data_dir).run("fact_orders")
    summarize_buyers(run)
    return estimates.estimate_buyers_by_period(run.warehouse.read(DAILY_BUYERS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount quantiles per category."""
    return estimates.estimate_amount_quantiles(
        *Export(spark, data_dir).tables("fact_orders", "dim_product")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for at least 1% of bronze orders."""
    return estimates.find_frequent_keys(Export(spark, data_dir).read("bronze_orders"))


def refund_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on earlier orders, then predict refund probability for later ones."""
    export = Export(spark, data_dir)
    facts, products = export.tables("fact_orders", "dim_product")
    in_scoring_period = col("date_sk") >= FIRST_SCORED_DATE_SK
    trained_model = refund_risk.train(facts.filter(~in_scoring_period), products)
    warehouse = export.warehouse()
    warehouse.replace(refund_risk.REFUND_MODEL, trained_model)
    model = warehouse.read(refund_risk.REFUND_MODEL)
    return refund_risk.score(model, facts.filter(in_scoring_period), products)


def daily_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily order counts per category over a 14-day horizon."""
    facts, products = Export(spark, data_dir).tables("fact_orders", "dim_product")
    return order_volume.forecast_orders(facts, products, FIRST_FORECAST_DAY)

"""Predict an order's refund probability from its category, unit price and quantity.

The model is a logistic regression. The fact table is scanned once and aggregated into counts by
category, price bin, quantity bin and label. The regression is fitted on those weighted rows, so
its cost does not depend on the number of orders.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    rint,
    try_divide,
    when,
)

from smeltery.functions.aggregates import total
from smeltery.operators.joins import lookup
from smeltery.operators.merge import union_all
from smeltery.plans.sales import with_category
from smeltery.scratch import materialize

REFUND_MODEL = "refund_model"

# Pseudo-count used to smooth each category's refund rate towards the overall rate.
PRIOR_ORDERS = 20
BINS_PER_LOG_UNIT = 4
REGULARIZATION = 1e-4
TOLERANCE = 1e-4

_NUMERIC_FEATURES = ("unit_price", "quantity")


def train(fact_orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Train on orders with a non-null status and return the model as a small, persistable table.

    The table has one `base_logit` row per category. An additional null-category row is the fallback
    for unknown products and holds the weight and imputation mean of each numeric feature.
    """
    bins = materialize(
        _count_by_bin(
            with_category(fact_orders.filter("status IS NOT NULL"), dim_product)
        )
    )
    stats = bins.agg(*_outcome_counts(), *map(_mean_bin, _NUMERIC_FEATURES)).first()
    means = {name: stats[name] or 0.0 for name in _NUMERIC_FEATURES}
    overall_rate = (stats.refunds + 1) / (stats.orders + 2)
    overall_logit = math.log(overall_rate / (1 - overall_rate))
    logits = _category_logits(bins, overall_rate)

    # The regression needs both classes; with only one, fall back to the category refund rates.
    weights = {"intercept": 0.0, "logit": 1.0, **dict.fromkeys(_NUMERIC_FEATURES, 0.0)}
    if 0 < stats.refunds < stats.orders:
        training_data = lookup(bins, logits, "category").fillna(
            {"logit": overall_logit, **means}
        )
        weights = _fit_coefficients(training_data, ["logit", *_NUMERIC_FEATURES])

    global_params = fact_orders.sparkSession.range(1, numPartitions=1).select(
        lit(overall_logit).alias("logit"),
        *(lit(weights[name]).alias(f"{name}_weight") for name in _NUMERIC_FEATURES),
        *(lit(means[name]).alias(f"usual_{name}") for name in _NUMERIC_FEATURES),
    )
    base_logit = weights["intercept"] + weights["logit"] * col("logit")
    return (
        union_all([logits, global_params])
        .withColumn("base_logit", base_logit)
        .drop("logit")
    )


def score(
    refund_model: DataFrame, fact_orders: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return each order's `refund_probability` and actual label, which is not used in scoring."""
    global_params = refund_model.filter("category IS NULL").first()
    logit = coalesce("base_logit", lit(global_params.base_logit))
    for name in _NUMERIC_FEATURES:
        value = coalesce(_log_scale(name), lit(global_params[f"usual_{name}"]))
        logit += global_params[f"{name}_weight"] * value
    orders = with_category(fact_orders, dim_product)
    return lookup(
        orders, refund_model.select("category", "base_logit"), "category"
    ).select(
        "order_id",
        _is_refunded().alias("is_refunded"),
        (1 / (1 + exp(-logit))).alias("refund_probability"),
    )


def _count_by_bin(labelled_orders: DataFrame) -> DataFrame:
    bin_cols = [
        (rint(_log_scale(name) * BINS_PER_LOG_UNIT) / BINS_PER_LOG_UNIT).alias(name)
        for name in _NUMERIC_FEATURES
    ]
    label = _is_refunded().cast("double").alias("label")
    return labelled_orders.groupBy("category", *bin_cols, label).count()


def _outcome_counts() -> list[Column]:
    return [
        total("count").alias("orders"),
        total("count", col("label") == 1).alias("refunds"),
    ]


def _mean_bin(name: str) -> Column:
    weighted_sum = F.sum(col(name) * col("count"))
    return try_divide(weighted_sum, total("count", isnotnull(name))).alias(name)


def _category_logits(bins: DataFrame, overall_rate: float) -> DataFrame:
    categories = (
        bins.filter("category IS NOT NULL").groupBy("category").agg(*_outcome_counts())
    )
    rate = (col("refunds") + PRIOR_ORDERS * overall_rate) / (
        col("orders") + PRIOR_ORDERS
    )
    return categories.select("category", log(rate / (1 - rate)).alias("logit"))


def _fit_coefficients(bins: DataFrame, feature_cols: list[str]) -> dict[str, float]:
    """Fit the logistic regression and return its intercept and feature coefficients."""
    regression = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, tol=TOLERANCE
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    model = regression.fit(assembler.transform(bins))
    return {
        "intercept": model.intercept,
        **dict(zip(feature_cols, map(float, model.coefficients))),
    }


def _log_scale(name: str) -> Column:
    """Apply log1p to a feature, returning null for negative or non-finite values."""
    value = col(name)
    return when((value >= 0) & (value < math.inf), log1p(value))


def _is_refunded() -> Column:
    return col("status") == "refunded"

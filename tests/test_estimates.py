"""Test approximate aggregates against exact results, and models against held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest

from smeltery.models.order_volume import forecast_orders
from smeltery.queries import estimates
from smeltery.tables import BRONZE_TABLES, LINEAGE
from tests.odd_export import write_export, write_edge_case_export


@pytest.fixture(scope="module", params=["usual", "odd", "empty"])
def export(request, data_root, tmp_path_factory) -> str:
    if request.param == "usual":
        return str(data_root / "sf0.01")
    write = write_edge_case_export if request.param == "odd" else write_export
    return write(tmp_path_factory.mktemp(request.param))


def rows(export: str, table: str) -> list[dict]:
    return pq.read_table(f"{export}/{table}.parquet").flatten().to_pylist()


def read_facts_with_categories(export: str) -> pd.DataFrame:
    products = pd.read_parquet(f"{export}/prior_dim_product.parquet")
    return pd.read_parquet(f"{export}/prior_fact_orders.parquet").merge(
        products, how="left"
    )


def approx_distinct_count(values: list) -> object:
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_profile_has_exact_totals_and_approximate_distinct_counts(spark, export):
    column_values = defaultdict(list)
    for table in BRONZE_TABLES:
        for row in rows(export, table):
            for column in row.keys() - LINEAGE:
                column_values[table, row["ingestion_ts"], column].append(row[column])
    profile = estimates.approx_bronze_profile(spark, export).collect()
    assert sorted(profile) == [
        (*key, len(values), values.count(None), approx_distinct_count(values))
        for key, values in sorted(column_values.items())
    ]


def test_distinct_buyers_roll_up_from_daily_sketches(spark, export):
    buyers = defaultdict(list)
    for fact in rows(export, "prior_fact_orders"):
        for grain, divisor in {
            "day": 1,
            "month": 100,
            "year": 10_000,
            "all": 10**9,
        }.items():
            buyers[grain, fact["date_sk"] // divisor].append(fact["customer_id"])
    assert sorted(estimates.approx_distinct_buyers(spark, export).collect()) == [
        (*period, len(ids), approx_distinct_count(ids))
        for period, ids in sorted(buyers.items())
    ]


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, export):
    categories = {
        row["product_id"]: row["category"] for row in rows(export, "prior_dim_product")
    }
    amounts = defaultdict(list)
    for fact in rows(export, "prior_fact_orders"):
        if fact["total_amount"] is not None:
            amounts[categories.get(fact["product_id"])].append(fact["total_amount"])
    for category, order_count, *quantiles in estimates.approx_amount_quantiles(
        spark, export
    ).collect():
        sorted_amounts = sorted(amounts.pop(category))
        assert order_count == len(sorted_amounts)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_amounts, amount) + 1
            max_rank = bisect_right(sorted_amounts, amount)
            tolerance = 0.002 * order_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * order_count
                <= max_rank + tolerance
            )
    assert not amounts


def test_hot_keys_match_exact_counts_at_one_percent_threshold(spark, export):
    orders = rows(export, "bronze_orders")
    counts = Counter(
        (column, row[column])
        for row in orders
        for column in ("customer_id", "product_id")
    )
    assert sorted(estimates.approx_hot_keys(spark, export).collect()) == sorted(
        (column, value, count, len(orders))
        for (column, value), count in counts.items()
        if value is not None and count * 100 >= len(orders)
    )


def test_every_holdout_order_gets_refund_probability(spark, export):
    holdout_facts = [
        fact
        for fact in rows(export, "prior_fact_orders")
        if fact["date_sk"] >= 20240901
    ]
    scored = sorted(estimates.refund_risk_scores(spark, export).collect())
    assert all(0 <= row.refund_probability <= 1 for row in scored)
    assert [row[:2] for row in scored] == sorted(
        (
            fact["order_id"],
            None if fact["status"] is None else fact["status"] == "refunded",
        )
        for fact in holdout_facts
    )


def test_refund_model_holdout_auc_is_comparable_to_category_baseline(spark, data_root):
    export = str(data_root / "sf0.1")
    facts = (
        read_facts_with_categories(export)
        .dropna(subset="status")
        .eval("label = status == 'refunded'")
    )
    train = facts[facts.date_sk < estimates.FIRST_SCORED_DATE_SK]
    holdout = facts.merge(estimates.refund_risk_scores(spark, export).toPandas())
    refund_rates = holdout.category.map(train.groupby("category").label.mean())
    baseline_auc = compute_auc(refund_rates.fillna(train.label.mean()), holdout.label)
    assert (
        compute_auc(holdout.refund_probability, holdout.label)
        >= baseline_auc - 0.02
        > 0.5
    )


def test_holdout_data_does_not_leak_into_scores_or_forecasts(spark, tmp_path):
    def collect_predictions() -> list[float]:
        scores = (
            estimates.refund_risk_scores(spark, export).drop("is_refunded").collect()
        )
        forecasts = (
            estimates.daily_order_forecast(spark, export)
            .drop("actual_orders")
            .collect()
        )
        return [row[-1] for row in sorted(scores) + sorted(forecasts)]

    export = write_edge_case_export(tmp_path)
    path = tmp_path / "prior_fact_orders.parquet"
    original_predictions = collect_predictions()
    facts = pq.read_table(path)
    modified_facts = [
        (
            fact | {"status": "refunded", "date_sk": 20241201}
            if fact["date_sk"] >= 20241125
            else fact
        )
        for fact in facts.to_pylist()
    ]
    assert modified_facts != facts.to_pylist()
    pq.write_table(facts.from_pylist(modified_facts, facts.schema), path)
    assert collect_predictions() == pytest.approx(original_predictions)


def test_forecast_covers_each_known_category_on_each_day(spark, export):
    facts = read_facts_with_categories(export).dropna(subset="category")
    facts["day"] = pd.to_datetime(
        facts.date_sk.astype(str), format="%Y%m%d", errors="coerce"
    )
    days = pd.date_range(estimates.FIRST_FORECAST_DAY, periods=14)
    actual_counts = Counter(zip(facts.category, facts.day))
    forecast = sorted(estimates.daily_order_forecast(spark, export).collect())
    assert all(0 <= row.forecast_orders < float("inf") for row in forecast)
    assert [row[:3] for row in forecast] == [
        (category, day.date(), actual_counts[category, day])
        for category in sorted(set(facts.category[facts.day < days[0]]))
        for day in days
    ]


def test_forecast_beats_four_week_mean_baseline(spark, data_root):
    export = str(data_root / "sf0.1")
    recent_facts = read_facts_with_categories(export).query(
        "20241028 <= date_sk < 20241125"
    )
    forecast = estimates.daily_order_forecast(spark, export).toPandas()
    baseline = forecast.category.map(recent_facts.category.value_counts() / 28).fillna(
        0
    )
    mae = (forecast.forecast_orders - forecast.actual_orders).abs().mean()
    assert mae <= 0.95 * (baseline - forecast.actual_orders).abs().mean()


def test_missing_days_do_not_count_as_zero_demand(spark):
    first_day = date(2024, 6, 3)
    days = [
        first_day - timedelta(offset)
        for offset in range(1, 120)
        if not 3 <= offset <= 12
    ]
    facts = [
        (int(f"{day:%Y%m%d}"), "P1")
        for day in days
        for _ in range(10 + 2 * day.weekday())
    ]
    forecast_df = forecast_orders(
        spark.createDataFrame(facts, "date_sk int, product_id string"),
        spark.createDataFrame([("P1", "Toys")], "product_id string, category string"),
        first_day,
        days=7,
    )
    expected = [10 + 2 * weekday for weekday in range(7)]
    assert [row[-1] for row in sorted(forecast_df.collect())] == pytest.approx(
        expected, rel=0.05
    )

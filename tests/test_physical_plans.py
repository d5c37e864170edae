"""Tests for the physical plan properties needed to scale to very large tables."""

from __future__ import annotations

import re

import pytest

from smeltery.plans import sales
from smeltery.plans.cleaning import validate_latest
from smeltery.plans.entities import ENTITIES
from smeltery.plans.star import KnownKeys, check_foreign_keys
from smeltery.queries.export import AS_OF, Export
from tests.comparison import get_physical_plan


@pytest.fixture
def export(spark, data_root) -> Export:
    return Export(spark, str(data_root / "sf0.001"))


def get_operator_names(plan: str) -> list[str]:
    """Return the operator names in a physical plan, bottom-up from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_cleaning_deduplicates_before_single_shuffle(export, entity):
    operators = get_operator_names(
        get_physical_plan(validate_latest(export.read(entity.bronze), entity, AS_OF))
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_foreign_key_check_reads_only_ids_of_current_dimension_rows(export):
    known_keys = KnownKeys.in_dimensions(*export.tables("dim_customer", "dim_product"))
    plan = get_physical_plan(
        check_foreign_keys(export.read("bronze_orders"), known_keys)
    )
    assert get_scanned_columns(plan)[1:] == [
        ["customer_id", "is_current"],
        ["product_id"],
    ]
    assert "EqualTo(is_current,true)" in plan


def test_facts_are_aggregated_before_product_join(export):
    plan = get_physical_plan(
        sales.get_top_products(*export.tables("fact_orders", "dim_product"))
    )
    operators = get_operator_names(plan)
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("BroadcastHashJoin")
    )
    assert "order_id" not in get_scanned_columns(plan)[0]

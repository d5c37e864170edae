"""Data integrity checks on the stored tables.

Each ID column is counted across all tables at once. This needs one shuffle of narrow rows and no
joins, and partial aggregation reduces a hot key to a single row of counts before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, inline, lit

from smeltery.operators.merge import union_all
from smeltery.plans.entities import CUSTOMERS, ORDERS, PRODUCTS, Entity


class Invariant(NamedTuple):
    """IDs matching `given` must satisfy `holds`. Both are SQL predicates on per-ID row counts."""

    given: str
    holds: str


ORDER_INVARIANTS = {
    "raw_order_judged_once": Invariant("raw > 0", "clean + rejected = 1"),
    "clean_order_is_fact_or_orphan": Invariant("clean > 0", "facts + orphans > 0"),
    "fact_is_unique": Invariant("facts > 0", "facts = 1"),
}
CUSTOMER_INVARIANTS = {
    "raw_customer_judged_once": Invariant("raw > 0", "clean + rejected = 1"),
    "clean_customer_is_current": Invariant("clean > 0", "current > 0"),
    "customer_has_one_current_version": Invariant("versions > 0", "current = 1"),
    "fact_customer_is_current": Invariant("facts > 0", "current > 0"),
}
PRODUCT_INVARIANTS = {
    "raw_product_judged_once": Invariant("raw > 0", "clean + rejected = 1"),
    "clean_product_is_in_dimension": Invariant("clean > 0", "dimension > 0"),
    "product_is_unique": Invariant("dimension > 0", "dimension = 1"),
    "fact_product_is_in_dimension": Invariant("facts > 0", "dimension > 0"),
}
DATE_INVARIANTS = {"fact_day_is_in_calendar": Invariant("facts > 0", "calendar = 1")}


def audit_tables(read: Callable[[str], DataFrame]) -> DataFrame:
    """Report each invariant's checked ID count, violation count and minimum violating ID."""

    def read_layers(entity: Entity) -> dict[str, DataFrame]:
        tables = {
            "raw": entity.bronze,
            "clean": entity.silver,
            "rejected": entity.quarantine,
        }
        return {name: read(table) for name, table in tables.items()} | {"facts": facts}

    facts = read("fact_orders")
    versions = read("dim_customer")
    orders = read_layers(ORDERS) | {"orphans": read("quarantine_fact_orders")}
    customers = read_layers(CUSTOMERS) | {
        "versions": versions,
        "current": versions.filter("is_current"),
    }
    products = read_layers(PRODUCTS) | {"dimension": read("dim_product")}
    dates = {"facts": facts, "calendar": read("dim_date")}
    return union_all(
        [
            _check_invariants(_count_rows_per_id("order_id", orders), ORDER_INVARIANTS),
            _check_invariants(
                _count_rows_per_id("customer_id", customers), CUSTOMER_INVARIANTS
            ),
            _check_invariants(
                _count_rows_per_id("product_id", products), PRODUCT_INVARIANTS
            ),
            _check_invariants(_count_rows_per_id("date_sk", dates), DATE_INVARIANTS),
        ]
    )


def _count_rows_per_id(key: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_ids = union_all(
        rows.select(col(key).alias("id"), lit(i).alias("frame"))
        for i, rows in enumerate(tables.values())
    )
    counts = (count_if(col("frame") == i).alias(name) for i, name in enumerate(tables))
    return tagged_ids.filter("id IS NOT NULL").groupBy("id").agg(*counts)


def _check_invariants(
    counts: DataFrame, invariants: Mapping[str, Invariant]
) -> DataFrame:
    checks_sql = ", ".join(
        f"""struct('{name}' AS promise,
                   count_if({given}) AS checked,
                   count_if({given} AND NOT ({holds})) AS violations,
                   min(string(id)) FILTER (WHERE {given} AND NOT ({holds})) AS example)"""
        for name, (given, holds) in invariants.items()
    )
    return counts.selectExpr(f"array({checks_sql}) AS findings").select(
        inline("findings")
    )

"""Test data factories for a small shop's rows and landing files. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources.literals import rows_to_dataframe
from tests.odd_export import SCHEMAS

NOW = datetime(2025, 3, 1, 6)
ORDER_HEADER = "order_id,customer_id,product_id,order_date,quantity,unit_price,status"
PRODUCT_HEADER = "product_id,name,category,unit_cost,supplier_id,updated_at"


def load_time(load: int) -> datetime:
    """Return the ingestion timestamp for the given load number."""
    return datetime(2025, 1, load)


def _make_lineage(load: int) -> dict:
    return {"run_id": f"load-{load}", "ingestion_ts": load_time(load)}


def make_order(order_id: str | None, load: int = 1, **changes: object) -> dict:
    """Build a valid bronze order, overriding fields with `changes`."""
    defaults = dict(
        order_id=order_id,
        customer_id="C1",
        product_id="P1",
        order_date=date(2024, 12, 5),
        quantity=2,
        unit_price=5.0,
        status="pending",
        source_file="orders_a.csv",
    )
    return defaults | _make_lineage(load) | changes


def make_customer_record(customer_id: str | None, **changes: object) -> dict:
    """Build a valid record for a customer landing file, overriding fields with `changes`."""
    defaults = dict(
        customer_id=customer_id,
        first_name="Ada",
        last_name="Lind",
        email="ada@shop.test",
        address={"city": "Ulm", "country": "XA"},
        signup_date="2024-01-15",
        tier="gold",
    )
    return defaults | changes


def make_customer(customer_id: str | None, load: int = 1, **changes: object) -> dict:
    """Build a valid bronze customer, overriding fields with `changes`."""
    return make_customer_record(customer_id) | _make_lineage(load) | changes


def make_product(product_id: str | None, load: int = 1, **changes: object) -> dict:
    """Build a valid bronze product, overriding fields with `changes`."""
    defaults = dict(
        product_id=product_id,
        name="Tray",
        category="Kitchen",
        unit_cost=2.0,
        supplier_id="S1",
        updated_at=datetime(2024, 12, 1),
    )
    return defaults | _make_lineage(load) | changes


def make_bronze_df(spark: SparkSession, source: str, *rows: dict) -> DataFrame:
    """Build a bronze DataFrame from order, customer or product rows."""
    return rows_to_dataframe(spark, SCHEMAS[f"bronze_{source}"], *rows)


class LandingFolder:
    """Helper for writing source files to an initially empty landing folder."""

    def __init__(self, folder: Path) -> None:
        self.folder, self.path = folder, str(folder)
        for source in ("orders", "customers", "products"):
            (folder / source).mkdir(parents=True)

    def put(self, relative_path: str, text: str) -> None:
        (self.folder / relative_path).write_bytes(text.encode())

    def orders(self, day: str, *lines: str, header: str = ORDER_HEADER) -> None:
        self.put(f"orders/orders_{day}.csv", "\n".join([header, *lines, ""]))

    def products(self, *lines: str, header: str = PRODUCT_HEADER) -> None:
        self.put("products/products.csv", "\n".join([header, *lines, ""]))

    def customers(self, *records: dict) -> None:
        self.put("customers/customers.json", json.dumps(records, indent=2))

    def deliver_first_week(self) -> None:
        """Write three days of data with a duplicate, an invalid order and customer, and a new column."""
        self.customers(
            *map(make_customer_record, ("C1", "C2")),
            make_customer_record("C3", email="none"),
        )
        self.products(
            "P1,Tray,Kitchen,2.0,S1,2025-01-05T08:00:00",
            'P2,"Cups, set of 4",Kitchen,3.5,S2,2025-01-06T09:30:00',
        )
        self.orders(
            "2024-12-28",
            "O1,C1,P1,2024-12-28,2,4.99,shipped,WINTER",
            "O2,C2,P2,2024-12-28,0,8.00,pending,",
            "O1,C1,P1,2024-12-28,2,4.99,shipped,WINTER",
            header=f"{ORDER_HEADER},coupon",
        )
        self.orders(
            "2024-12-29",
            "O3,C3,P1,2024-12-29,1,4.99,pending",
            "O4,C2,P2,2024-12-29,3,8,delivered",
        )
        self.orders(
            "2024-12-31",
            "O5,C1,P2,2024-12-31,1,8.00,refunded",
            "O6,C9,P9,2024-12-31,1,1,pending",
        )

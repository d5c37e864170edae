"""Generate a small synthetic export with ties, nulls, duplicates and malformed files.

Values are sampled from short lists so that keys collide often. Sampling is weighted toward the
first value of each list so that every column is skewed.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from smeltery import tables
from smeltery.queries.export import AS_OF
from smeltery.tables import LINEAGE_FIELDS, TEXT, build_schema

_LINES_SCHEMA = build_schema(file_name=TEXT, line_no=LongType(), line=TEXT)
SCHEMAS = {
    "landing_orders": _LINES_SCHEMA,
    "landing_products": _LINES_SCHEMA,
    "landing_customers": build_schema(file_name=TEXT, content=TEXT),
    "bronze_orders": tables.BRONZE_ORDERS,
    "bronze_customers": StructType([*tables.CUSTOMER_FIELDS, *LINEAGE_FIELDS]),
    "bronze_products": StructType([*tables.PRODUCT_FIELDS, *LINEAGE_FIELDS]),
    "prior_dim_customer": tables.DIM_CUSTOMER,
    "prior_dim_product": tables.DIM_PRODUCT,
    "prior_fact_orders": tables.FACT_ORDERS,
    **tables.LOG_TABLES,
}

WATERMARK = datetime(2025, 2, 20, 12)
LOAD_TIMESTAMPS = [
    datetime(2025, 1, 4, 6) + timedelta(minutes=m) for m in (0, 10, 100, 10_000, 20_000)
]
# Covers midnights, timestamps within the same hour, and DST gaps in some time zones.
SAMPLE_TIMESTAMPS = [
    day + timedelta(minutes=minutes)
    for day in map(
        datetime.fromisoformat, ("2023-12-01", "2024-03-10", "2024-03-31", "2024-09-01")
    )
    for minutes in (0, 130, 140, 150, 160, 221, 3_000)
]

SAMPLE_VALUES = {
    "order_id": [*(f"O{n}" for n in range(60)), "o1", "O1 ", "", None, None, None],
    "customer_id": [*(f"C{n}" for n in range(16)), "c1", " C2", "", None],
    "product_id": [*(f"P{n}" for n in range(10)), "p1", "", None],
    "order_date": [
        date(2024, 10, 5),
        date(2024, 12, 30),
        date(2025, 3, 1),
        date(2025, 3, 2),
        None,
    ],
    "quantity": [2, 1, 3, 7, 2**31 - 1, 0, -1, None],
    "unit_price": [9.95, 0.125, 1.2345, 0.0, -0.0, 100.0, -0.375, None],
    "status": [
        "shipped",
        "pending",
        "delivered",
        "refunded",
        "refunded",
        "Shipped",
        "",
        None,
    ],
    "discount_code": [None, "SAVE5", " save5 ", "", "  ", "été", 'A,"B"', "x" * 5_000],
    "source_file": [
        "orders_2025-01-01.csv",
        "orders_2025-01-02.csv",
        "orders_2025-01-03.csv",
    ],
    "first_name": ["Ada", "Ada", "Zoë", "Ａ", "\U0001f600", "", None],
    "last_name": ["Lind", "Lind", "Lind", 'O"Neil\\', None],
    "email": [
        None,
        *(f"u{n}@x.test" for n in range(9)),
        "U1@X.test",
        "é@x.test",
        "a@x.test\n",
        "",
    ],
    "city": ["Ulm", "Ulm", "Pau", "", None],
    "country": ["XA", "XA", "XB", "xa", None],
    "signup_date": [
        "2024-02-29",
        "2023-12-31",
        "2025-03-01",
        "2025-03-02",
        "2023-02-29",
        None,
    ],
    "tier": ["gold", "silver", "standard", None, None, "Gold"],
    "name": ["Tray", 'Trowel 12"', "Cups, set of 4", "", None],
    "category": ["Tools", "Toys", "tools", "", None],
    "unit_cost": [2.5, 4.0, 0.0, None, -1.0],
    "supplier_id": ["S1", "S2", "S2", None],
    "updated_at": [
        *SAMPLE_TIMESTAMPS[:7],
        WATERMARK,
        *(AS_OF + timedelta(minutes=m) for m in (-90, -30, 0, 30)),
    ],
    "date_sk": [
        20241005,
        20231201,
        20240310,
        20240311,
        20240402,
        20240901,
        20241126,
        20240230,
        0,
    ],
    "total_amount": [19.9, 0.0, 5.25, -5.25, None],
    "run_id": ["a", "b", "c"],
    "ingestion_ts": LOAD_TIMESTAMPS,
    "effective_from": SAMPLE_TIMESTAMPS,
    "effective_to": [None, *SAMPLE_TIMESTAMPS],
    "is_current": [False, True],
    "started_at": [
        *SAMPLE_TIMESTAMPS,
        AS_OF - timedelta(hours=24),
        AS_OF - timedelta(hours=1),
    ],
    "completed_at": [*SAMPLE_TIMESTAMPS, None],
    "error_message": [None, 'can\'t\n"read"'],
    "step_name": [*tables.STEP_NAMES, "other"],
    "row_count_in": [100, 0, 49, 50, 200, 201, 2**40],
    "row_count_out": [90, 0, 7],
    "quarantined_count": [0, 3],
    "source_name": ["orders", "Products", "events"],
    "last_watermark": [
        "2025-01-01 00:00:00",
        "2024-05-01T10:00:00.25",
        "2031-01-01T00:00:00",
        "?",
    ],
    "channel": ["web", None],
}
MALFORMED_VALUES = {
    "order_date": [
        "2024-02-30",
        "2024-1-5",
        "05/10/2024",
        " 2024-10-05",
        "2024-10-05T00:00",
    ],
    "quantity": ["+4", "2.0", "2147483648", " 2", "two", "٣"],
    "unit_price": ["1e2", ".5", "5.", "NaN", "1d", "1,5", "Infinity"],
    "unit_cost": ["n/a", "+3"],
    "updated_at": [
        "2025-02-25",
        "2025-02-25 10:00:00",
        "2025-02-30T10:00:00",
        "yesterday",
    ],
}


class _ExportGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def value(self, column: str, filled: bool = False) -> object:
        if column == "address":
            return (
                self.row(["city", "country"]) if self.random.random() < 0.95 else None
            )
        values = [
            value for value in SAMPLE_VALUES[column] if value is not None or not filled
        ]
        return values[0] if self.random.random() < 0.4 else self.random.choice(values)

    def row(self, columns: list[str], filled: str = "") -> dict:
        return {
            column: self.value(column, column in filled.split()) for column in columns
        }

    def rows(
        self, table: str, count: int, filled: str = "", unique: str = ""
    ) -> list[dict]:
        """Generate rows deduplicated on the `unique` columns, or add duplicates if none are given."""
        rows = [
            self.row(SCHEMAS[table].names, f"{filled} {unique}") for _ in range(count)
        ]
        if unique:
            return list(
                {tuple(map(row.get, unique.split())): row for row in rows}.values()
            )
        return rows + self.random.choices(rows, k=count // 5)

    def field(self, column: str) -> str:
        value = self.value(column if column in SAMPLE_VALUES else "channel")
        if column in MALFORMED_VALUES and self.random.random() < 0.1:
            value = self.random.choice(MALFORMED_VALUES[column])
        text = (
            value.isoformat()
            if isinstance(value, date)
            else "" if value is None else str(value)
        )
        needs_quotes = "," in text or '"' in text or self.random.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def csv_file(self, file_name: str, header: list[str], count: int) -> list[dict]:
        lines = [",".join(header)]
        for _ in range(count):
            fields = [self.field(column) for column in header]
            row_variants = [
                fields,
                fields[:3],
                [*fields, "surplus", ""],
                [""],
                [" "],
                header,
            ]
            lines.append(
                ",".join(self.random.choices(row_variants, [30, 1, 1, 1, 1, 1])[0])
            )
        return [
            dict(file_name=file_name, line_no=n, line=line)
            for n, line in enumerate(lines, 1)
        ]

    def order_files(self) -> list[dict]:
        columns = tables.ORDER_FIELDS.names
        return [
            *self.csv_file("orders_2024-10-01.csv", columns, 60),
            *self.csv_file(
                "orders_2024-10-31_b.csv", [*reversed(columns), "discount_code"], 40
            ),
            *self.csv_file(
                "orders_2025-02-28 [a]+%20é:1.csv", ["gift.note", *columns, ""], 30
            ),
            *self.csv_file("orders_2025-02-27.csv", [*columns, "only_in_header"], 0),
            *self.csv_file("orders_2024-10-02.csv", ["Order_id", *columns[1:-1]], 5),
            *self.csv_file("orders_headless.csv", columns, 5)[1:],
            *self.csv_file("ORDERS_2024-10-03.CSV", columns, 5),
        ]

    def product_files(self) -> list[dict]:
        columns = tables.PRODUCT_FIELDS.names
        return [
            *self.csv_file("products.csv", columns, 50),
            *self.csv_file("_more products", [*reversed(columns), "shelf"], 20),
            *self.csv_file("short.csv", columns[:-1], 5),
        ]

    def customer_files(self) -> list[dict]:
        def make_records(count: int) -> list[dict]:
            rows = (self.row(tables.CUSTOMER_FIELDS.names) for _ in range(count))
            return [
                {k: v for k, v in row.items() if self.random.random() < 0.98}
                for row in rows
            ]

        drifted_record = {
            "customer_id": 7,
            "Tier": "x",
            "tier": True,
            "address": {"city": 1, "zip": None},
        }
        contents = {
            "a.json": json.dumps(make_records(40), indent=2),
            "b c.json": json.dumps(
                [*make_records(20), drifted_record, {}], ensure_ascii=False
            ),
            "sparse": json.dumps([{"customer_id": "C3", "address": "Ulm"}]),
            "empty.json": " [ ] ",
            "cut.json": json.dumps(make_records(3))[:-9],
            "trailing.json": json.dumps(make_records(2)) + " []",
            "object.json": json.dumps(make_records(1)[0]),
            "mixed.json": json.dumps([*make_records(1), 1]),
            "null.json": json.dumps([*make_records(1), None]),
            "nothing.json": "",
        }
        return [
            dict(file_name=name, content=content) for name, content in contents.items()
        ]

    def logs(self) -> dict[str, list[dict]]:
        def make_log_entry(row: dict, run_number: int) -> dict:
            status = self.random.choice(
                ["SUCCESS", "SUCCESS", "FAILED", "RUNNING", "success"]
            )
            return {**row, "run_id": f"past-{run_number}", "status": status}

        steps = self.rows("step_log", 300, filled="completed_at")
        product_watermark = dict(
            source_name="products", last_watermark=str(WATERMARK), updated_at=AS_OF
        )
        return {
            "run_log": [
                make_log_entry(row, n) for n, row in enumerate(self.rows("run_log", 25))
            ],
            "step_log": [
                make_log_entry(row, self.random.randrange(5, 35)) for row in steps
            ],
            "watermark_log": [*self.rows("watermark_log", 30), product_watermark],
        }

    def export(self) -> dict[str, list[dict]]:
        customer_required = "first_name last_name city country signup_date"
        product_required = "name category supplier_id"
        fact_required = "customer_id product_id"
        return {
            "landing_orders": self.order_files(),
            "landing_products": self.product_files(),
            "landing_customers": self.customer_files(),
            "bronze_orders": self.rows("bronze_orders", 600),
            "bronze_customers": self.rows("bronze_customers", 120),
            "bronze_products": self.rows("bronze_products", 80),
            "prior_dim_customer": self.rows(
                "prior_dim_customer",
                50,
                customer_required,
                unique="customer_id effective_from",
            ),
            "prior_dim_product": self.rows(
                "prior_dim_product", 14, product_required, unique="product_id"
            ),
            "prior_fact_orders": self.rows(
                "prior_fact_orders", 150, fact_required, unique="order_id"
            ),
            **self.logs(),
        }


def write_edge_case_export(folder: Path, seed: int = 1) -> str:
    """Write the synthetic edge-case export to `folder`."""
    return write_export(folder, **_ExportGenerator(seed).export())


def write_export(folder: Path, **rows: list[dict]) -> str:
    """Write one Parquet file per table to `folder`. Tables omitted from `rows` are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)

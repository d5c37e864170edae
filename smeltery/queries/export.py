"""Access to a pre-run warehouse export: one `<table>.parquet` per table in a single directory.

The export contains the bronze tables, the log tables, the gold tables as `prior_<table>`, and the
pending input files as archive tables `landing_orders`, `landing_customers` and `landing_products`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from smeltery.concurrency import run_concurrently
from smeltery.filesystem import FileSystem
from smeltery.jobs.run import RunPolicy, Run
from smeltery.operators.merge import union_all
from smeltery.operators.sizes import (
    scale_shuffle_partitions,
    limit_scan_partition_bytes,
)
from smeltery.plans.cleaning import build_silver
from smeltery.plans.entities import CUSTOMERS, PRODUCTS, Entity
from smeltery.plans.star import KnownKeys
from smeltery.scratch import create_scratch_dir
from smeltery.sources import archive
from smeltery.sources.warehouse import Warehouse
from smeltery.tables import GOLD_TABLES, LOG_TABLES

# ID and as-of timestamp of the run that follows the export.
RUN_ID = "run-1"
AS_OF = datetime(2025, 3, 1, 6)

WITHHOLD_INCOMPLETE_POLICY = RunPolicy(withhold_incomplete_files=True)


@dataclass(frozen=True)
class Export:
    """Reader for the tables in an export directory."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        limit_scan_partition_bytes(self.spark)

    def path(self, table: str) -> str:
        """Return the path of a warehouse table in the export."""
        prefix = "prior_" if table in GOLD_TABLES else ""
        return f"{self.folder}/{prefix}{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read an exported table."""
        return scale_shuffle_partitions(self.spark.read.parquet(self.path(table)))

    def tables(self, *tables: str) -> list[DataFrame]:
        """Read exported tables concurrently and return them in the order given."""
        return run_concurrently(
            self.spark, [partial(self.read, table) for table in tables]
        )

    def silver(self, entity: Entity) -> DataFrame:
        """Build an entity's silver rows from its exported bronze table."""
        return build_silver(self.read(entity.bronze), entity, AS_OF)

    def known_keys(self) -> KnownKeys:
        """Return the customer and product keys facts may reference after the dimension merges."""
        tables = ("dim_customer", "dim_product", CUSTOMERS.bronze, PRODUCTS.bronze)
        *dimensions, customers, products = self.tables(*tables)
        return KnownKeys.in_dimensions(*dimensions).after_merging(
            build_silver(customers, CUSTOMERS, AS_OF),
            build_silver(products, PRODUCTS, AS_OF),
        )

    def warehouse(self, *tables: str) -> Warehouse:
        """Create a scratch warehouse seeded with only the given tables."""
        warehouse = Warehouse(self.spark, create_scratch_dir(self.spark))
        attach_tasks = [
            partial(warehouse.attach, table, self.path(table)) for table in tables
        ]
        run_concurrently(self.spark, attach_tasks)
        return warehouse

    def file_chunks(self, entity: Entity) -> DataFrame:
        """Return a source's landing files as chunks for `write_files`."""
        build_chunks = (
            archive.build_document_chunks
            if entity is CUSTOMERS
            else archive.build_csv_chunks
        )
        return build_chunks(self.read(f"landing_{entity.name}"))

    def landing(self, *entities: Entity) -> str:
        """Write the given sources' landing files to a scratch directory and return its path."""
        landing_dir = f"{create_scratch_dir(self.spark)}/landing"
        chunks = union_all(
            self.file_chunks(entity).withColumn(
                "path", concat(lit(f"{entity.name}/"), "path")
            )
            for entity in entities
        )
        archive.write_files(chunks, landing_dir)
        for entity in entities:
            FileSystem(self.spark, landing_dir).make_folder(
                f"{landing_dir}/{entity.name}"
            )
        return landing_dir

    def run(self, *tables: str, delivering: Entity | None = None) -> Run:
        """Set up the next run on a scratch warehouse with the given tables and all log tables.

        If `delivering` is set, stage that source's landing files. Incomplete files are withheld.
        """
        warehouse = self.warehouse()
        setup_tasks = [
            partial(warehouse.attach, table, self.path(table)) for table in tables
        ]
        for log_table in LOG_TABLES.keys() - tables:
            setup_tasks.append(
                partial(warehouse.create, log_table, LOG_TABLES[log_table])
            )
        setup_tasks.append(lambda: delivering and self.landing(delivering))
        *_, landing_dir = run_concurrently(self.spark, setup_tasks)
        return Run(warehouse, RUN_ID, AS_OF, landing_dir, WITHHOLD_INCOMPLETE_POLICY)

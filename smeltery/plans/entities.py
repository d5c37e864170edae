"""Keys, deduplication ordering and validation rules for orders, customers and products."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, struct, xxhash64

from smeltery.functions.parsing import is_full_match, parse_date
from smeltery.operators.rules import Rules, not_null_rules
from smeltery.operators.schemas import require_nested_fields
from smeltery.tables import (
    ADDRESS_FIELDS,
    CUSTOMER_FIELDS,
    LINEAGE,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
)

# Accepted order statuses, customer tiers and email format.
ORDER_STATUSES = ("pending", "shipped", "delivered", "refunded")
CUSTOMER_TIERS = ("standard", "silver", "gold")
EMAIL_PATTERN = r"[\w.-]+@[\w.-]+\.\w+"

# Multiply as decimals: with doubles, 3 * 1.005 falls just below 3.015 and rounds down. Prices that
# do not fit the decimal, such as infinity, fall back to doubles and have no cent precision to lose.
_TOTAL_AMOUNT_SQL = """coalesce(double(round(quantity * try_cast(unit_price AS decimal(27, 16)), 2)),
                            round(quantity * unit_price, 2))"""


@dataclass(frozen=True)
class Entity:
    """Configuration for cleaning the raw rows of one source.

    `columns` lists the business columns after `flatten`, key first. `nest` reverses `flatten`.
    `rules` returns the validation rules as of a given time. The `recency` columns determine which
    row is latest. `derived` maps the columns added in silver to their SQL expressions.
    """

    name: str
    columns: tuple[str, ...]
    rules: Callable[[Column], Rules]
    recency: tuple[str, ...] = ("ingestion_ts",)
    derived: Mapping[str, str] = field(default_factory=dict)
    flatten: Callable[[DataFrame], DataFrame] = lambda bronze: bronze
    nest: Callable[[DataFrame], DataFrame] = lambda rows: rows

    @property
    def key(self) -> str:
        """The business key column."""
        return self.columns[0]

    @property
    def bronze(self) -> str:
        """The table name for raw rows."""
        return f"bronze_{self.name}"

    @property
    def silver(self) -> str:
        """The table name for cleaned rows."""
        return f"silver_{self.name}"

    @property
    def quarantine(self) -> str:
        """The table name for rejected rows."""
        return f"quarantine_{self.name}"

    @property
    def pending(self) -> str:
        """The table name for changed silver rows not yet merged into gold."""
        return f"pending_{self.name}"

    @property
    def withdrawn(self) -> str:
        """The table name for raw rows from rolled-back loads."""
        return f"withdrawn_{self.name}"

    def ranking(self, available: Sequence[str]) -> list[str]:
        """Return the non-key `available` columns in sort priority for selecting the latest row.

        `recency` comes first. All other columns, including those added by schema drift, act as
        tiebreakers, so the result never depends on input order.
        """
        priority = [*self.recency, *self.columns, "run_id", *sorted(available)]
        return [
            name
            for name in dict.fromkeys(priority)
            if name in available and name != self.key
        ]

    def match_key(self) -> Column:
        """Return the string merge key: the ID, or a hash of the business columns if it is null."""
        return coalesce(self.key, xxhash64(*self.columns).cast("string"))


def order_rules(now: Column) -> Rules:
    """Return the validation rules for orders. A null quantity, price or status is allowed."""
    return {
        **not_null_rules("order_id", "customer_id", "product_id", "order_date"),
        "future_order_date": col("order_date") > now.cast("date"),
        "invalid_quantity": col("quantity") <= 0,
        "negative_unit_price": col("unit_price") < 0,
        "invalid_status": ~col("status").isin(*ORDER_STATUSES),
    }


def customer_rules(now: Column) -> Rules:
    """Return the validation rules for customers. A null tier or email is allowed."""
    parsed_signup_date = parse_date(col("signup_date"))
    return {
        **not_null_rules("customer_id", "first_name", "last_name", "city", "country"),
        "invalid_tier": ~col("tier").isin(*CUSTOMER_TIERS),
        **not_null_rules("signup_date"),
        "malformed_signup_date": isnotnull("signup_date") & parsed_signup_date.isNull(),
        "future_signup_date": parsed_signup_date > now.cast("date"),
        "invalid_email": ~is_full_match("email", EMAIL_PATTERN),
    }


def product_rules(now: Column) -> Rules:
    """Return the validation rules for products. A null cost is allowed."""
    return {
        **not_null_rules("product_id", "name", "category", "supplier_id"),
        "negative_unit_cost": col("unit_cost") < 0,
        **update_time_rules(now),
    }


def update_time_rules(now: Column) -> Rules:
    """Return the validation rules for a product's `updated_at`, which incremental loads rely on."""
    return {
        **not_null_rules("updated_at"),
        "future_updated_at": col("updated_at") > now,
    }


def _flatten_address(bronze: DataFrame) -> DataFrame:
    """Flatten `address` into city and country. Fields added by schema drift stay in bronze."""
    require_nested_fields(bronze, "address", ADDRESS_FIELDS.names)
    address_fields = ADDRESS_FIELDS.names
    columns = (
        f"address.{name}" if name in address_fields else name
        for name in CUSTOMERS.columns
    )
    return bronze.select(*columns, *LINEAGE)


def _nest_address(rows: DataFrame) -> DataFrame:
    nested = rows.withColumn("address", struct(*ADDRESS_FIELDS.names))
    return nested.select(*CUSTOMER_FIELDS.names, *LINEAGE)


ORDERS = Entity(
    name="orders",
    columns=(*ORDER_FIELDS.names, "discount_code", "source_file"),
    rules=order_rules,
    recency=("ingestion_ts", "source_file"),
    derived={"total_amount": _TOTAL_AMOUNT_SQL},
)
CUSTOMERS = Entity(
    name="customers",
    columns=(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "city",
        "country",
        "signup_date",
        "tier",
    ),
    rules=customer_rules,
    flatten=_flatten_address,
    nest=_nest_address,
)
PRODUCTS = Entity(
    name="products",
    columns=tuple(PRODUCT_FIELDS.names),
    rules=product_rules,
    recency=("ingestion_ts", "updated_at"),
)
ENTITIES = (ORDERS, CUSTOMERS, PRODUCTS)

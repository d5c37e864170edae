"""Identity resolution for accounts with different IDs that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lower, when

from smeltery.functions.parsing import is_full_match
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup
from smeltery.plans.entities import EMAIL_PATTERN
from smeltery.scratch import materialize


def find_linked_accounts(bronze_customers: DataFrame) -> DataFrame:
    """Group accounts that have ever shared a valid email, directly or transitively.

    Each account is linked only to the minimum account ID for each of its emails, so the edge count
    is linear rather than quadratic in the accounts sharing an address. Most accounts share no email
    and are excluded from the graph search. `group_id` is the minimum ID in the group.
    """
    raw_emails = bronze_customers.filter("customer_id IS NOT NULL").select(
        "customer_id", "email"
    )
    normalized_email = when(is_full_match("email", EMAIL_PATTERN), lower("email"))
    customer_emails = materialize(
        raw_emails.distinct().withColumn("email", normalized_email)
    )
    valid_emails = customer_emails.filter("email IS NOT NULL")
    shared_emails = (
        valid_emails.groupBy("email")
        .agg(F.min("customer_id").alias("least_id"), count("*").alias("uses"))
        .filter("uses > 1")
    )
    edges = lookup(valid_emails, shared_emails, "email", "inner")
    components = connected_components(edges, "customer_id", "least_id")
    sizes = components.groupBy("component").count()
    groups = lookup(components, sizes, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return (
        customer_emails.select("customer_id")
        .distinct()
        .join(groups, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(component, customer_id) AS group_id",
            "coalesce(count, 1) AS group_size",
        )
    )

"""Entity resolution for duplicate customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when

from tillhouse.functions.text import digits_only, lower_case
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

# Shorter phone numbers are treated as placeholders and excluded from matching.
MIN_PHONE_DIGITS = 7


def duplicate_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers linked by a shared email or phone number, directly or transitively.

    ``customers`` must have one row per id. ``cluster_id`` is the minimum customer id in the
    cluster, and an unmatched customer forms a cluster of size 1.
    """
    email = lower_case("email")
    phone = digits_only("phone")
    accounts = materialize(
        customers.select(
            "customer_id",
            when(email != "", email).alias("email"),
            when(length(phone) >= MIN_PHONE_DIGITS, phone).alias("phone"),
        )
    )
    members = materialize(
        connected_components(_build_contact_edges(accounts)).toDF(
            "customer_id", "component"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return accounts.join(
        lookup(members, clusters, "component"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_contact_edges(accounts: DataFrame) -> DataFrame:
    """Link the n accounts sharing a contact to their minimum id, using only n - 1 edges."""
    contacts = accounts.unpivot(
        "customer_id", ["email", "phone"], "kind", "contact"
    ).dropna()
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("a"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    matches = lookup(contacts, shared_contacts, ["kind", "contact"], "inner")
    return matches.select("a", col("customer_id").alias("b")).filter(
        col("a") != col("b")
    )

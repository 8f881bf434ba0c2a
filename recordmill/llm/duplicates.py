"""Shared helpers for both kinds of near-duplicate detection.

Exact duplicates are grouped first, then connected components determine which record to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    first,
    monotonically_increasing_id,
    struct,
)

from recordmill.operators.components import connected_components
from recordmill.operators.joins import salted_join
from recordmill.scratch import materialize


def group_exact_duplicates(
    df: DataFrame, id_column: str, *payload_columns: str
) -> DataFrame:
    """Deduplicate by `fingerprint`.

    Each output row has a unique `node` id, the row count `copies`, the minimum id `first_id`, and the
    payload columns of an arbitrary row in the group.
    """
    groups = df.groupBy("fingerprint").agg(
        count("*").alias("copies"),
        F.min(id_column).alias("first_id"),
        first(struct(*payload_columns)).alias("payload"),
    )
    node = monotonically_increasing_id().alias("node")
    return materialize(
        groups.select("fingerprint", node, "copies", "first_id", "payload.*")
    )


def component_memberships(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in `edges`, including the root node of each component."""
    memberships = connected_components(edges)
    return memberships.union(memberships.select("component", "component").distinct())


def with_component_ids(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to exact-duplicate groups: the minimum id reachable through `edges`, including their own."""
    members = materialize(
        component_memberships(edges).join(groups.select("node", "first_id"), "node")
    )
    components = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("size")
    )
    labels = salted_join(
        members, materialize(components), "component", "size", "node"
    ).select("node", "component_id")
    return groups.join(labels, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )

"""Connected components of members linked through shared attribute values.

Members and values form a bipartite graph (a member row per value it holds).
Each round, every value takes the smallest label among its members, then
every member the smallest label among its values; labels only decrease, so
the rounds stop when none changes, and each member ends with the smallest
member id of its component. Only (member, value) incidences and one label per
member and per value move; no pair of members sharing a value is ever formed,
so a value shared by a third of all members costs one grouped minimum, not a
quadratic blow-up. Labels are checkpointed every round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def connected_components(members: DataFrame, incidence: DataFrame, member: str,
                         value: str) -> DataFrame:
    """Label each member with the smallest member id of its component.

    ``members`` holds every member once (column ``member``); ``incidence``
    holds (``member``, ``value``) pairs. Returns (member, component).
    """
    checkpoint_root(members.sparkSession)
    links = incidence.select(member, value).distinct().checkpoint(eager=True)
    labels = members.select(member, F.col(member).alias("component")).checkpoint(eager=True)
    while True:
        value_labels = (links.join(labels, member)
                        .groupBy(value).agg(F.min("component").alias("_vl")))
        offered = (links.join(value_labels, value)
                   .groupBy(member).agg(F.min("_vl").alias("_offer")))
        updated = (labels.join(offered, member, "left")
                   .select(member, F.least("component", F.coalesce("_offer", "component"))
                           .alias("component"), (F.col("_offer") < F.col("component"))
                           .alias("_changed"))
                   .checkpoint(eager=True))
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def component_sizes(labels: DataFrame, member: str, component: str = "component") -> DataFrame:
    """Add the number of members of each component."""
    sizes = labels.groupBy(component).agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, component)

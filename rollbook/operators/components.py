"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame

from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.operators.groups import with_group_aggregates
from rollbook.sources.scratch import stage


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label the connected components formed by members that share links.

    ``memberships`` has the columns ``member`` and ``link``. Every member that shares a link with another member gets
    a ``label`` that identifies its component.

    Each iteration draws a new random order, relabels every member with the first among itself and its neighbours,
    and merges members with the same label. This shrinks even a long chain by a constant factor
    (Bögeholz, Brand and Todor, "In-database connected component analysis"). Member pairs are never materialised,
    so even a link shared by a third of all members costs only one more aggregate.
    """
    shared_links = _shared_links(memberships, 0)
    label_mappings = []
    while True:
        labels = shared_links.groupBy("member").agg(
            *named_exprs(label="min(leader).member")
        )
        shared_links = _shared_links(
            shared_links.join(labels, "member").selectExpr("label AS member", "link"),
            len(label_mappings) + 1,
        )
        if shared_links.isEmpty():
            break
        label_mappings.append(labels)

    for mapping in reversed(label_mappings):
        final_labels = labels.selectExpr("member AS label", "label AS final")
        labels = mapping.join(final_labels, "label", "left").selectExpr(
            "member", "coalesce(final, label) AS label"
        )
    return labels


def _shared_links(memberships: DataFrame, seed: int) -> DataFrame:
    """Keep memberships of links with multiple members and add ``leader``, the member with the lowest seeded hash."""
    aggregates = {
        "leader": f"min(struct(xxhash64({seed}, member), member))",
        "members": "count(*)",
    }
    return stage(
        with_group_aggregates(
            memberships.distinct(),
            ["link"],
            "member",
            having="members > 1",
            **aggregates,
        )
    )


def with_component_aggregates(
    members: DataFrame, member_col: str, memberships: DataFrame, **aggregates: str
) -> DataFrame:
    """Add SQL aggregates over each member's connected component. Unlinked members are singleton components."""
    labels = connected_components(memberships).withColumnRenamed("member", member_col)
    labelled = stage(
        with_exprs(
            members.join(labels, member_col, "left"),
            label=f"coalesce(label, {member_col})",
        )
    )
    return with_group_aggregates(labelled, ["label"], member_col, **aggregates).drop(
        "label"
    )

"""Connected components of a graph too large for one machine.

Large-star and small-star steps alternate: each node's neighbours are linked to
the smallest node around, until every component is a star around its smallest
node.  A step moves edges, never whole components, so no task holds one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.common import kept


def _relink(edges: DataFrame) -> DataFrame:
    """Link every ``far`` end to the smallest node that its ``near`` end knows.

    The smallest nodes are kept first: joined as a stored table, a node with very
    many edges is split over tasks by adaptive execution.
    """
    least = kept(
        edges.groupBy("near").agg(F.min("far").alias("least"))
        .select("near", F.least("near", "least").alias("least"))
    )
    return edges.join(least, "near")


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type, an undirected edge a row.
    Returns (node, root) for every node on a link to another node; nodes linked
    only to themselves, and NULL ends, have no row.  Repeated links are fine.
    """
    one, other = (F.col(f"`{name}`") for name in links.columns)
    edges = kept(
        links.where(one != other)
        .select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root"))
        .distinct()
    )
    state = None
    while True:
        both = edges.selectExpr("node near", "root far").union(edges.selectExpr("root", "node"))
        large = (
            _relink(both).where("far > near").selectExpr("far node", "least root")
            .distinct()
        )
        small = _relink(kept(large).selectExpr("node near", "root far"))
        edges = kept(
            small.selectExpr("far node", "least root")
            .union(small.selectExpr("near", "least"))
            .where("node != root")
            .distinct()
        )
        reached = edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
        ).first()
        if reached == state:
            return edges
        state = reached

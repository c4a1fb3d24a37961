"""Connected components of a graph given as links between two ids.

Every round has two steps. In the first, each node points its larger neighbours at the
smallest id it sees; in the second, it points its smaller neighbours (and itself) there.
Chains halve with every round, so the number of rounds grows with the logarithm of the
longest chain; the loop ends when a round changes no link.

A node with a large share of all links is safe: its smallest neighbour comes from a
grouped ``min``, combined on the map side, and the joins can be split by adaptive
execution. Every round ends in a checkpoint in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
    return row["n"], row["x"]


def component_roots(links: DataFrame) -> DataFrame:
    """Components of the undirected links in the first two columns of ``links``.

    Returns (node, component) for every node with a link to another one, except the
    smallest of each component; ``component`` is that smallest id. Links with a NULL end
    and links of a node to itself are left out.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    current = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(a.isNotNull() & b.isNotNull() & (F.col("u") > F.col("v")))
        .distinct()
        .checkpoint(eager=True)
    )
    before = _digest(current)
    while before[0]:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        upward = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        nearest = upward.groupBy("u").agg(F.min("v").alias("low"))
        downward = upward.join(nearest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        current = downward.union(nearest).distinct().checkpoint(eager=True)
        after = _digest(current)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def connected_components(memberships: DataFrame) -> DataFrame:
    """Components of (record, ident) rows, where records sharing an ident are linked.

    Returns (record, component), the component being the smallest record id reachable.
    A record whose ``ident`` is NULL still appears, alone unless linked otherwise. An
    ident links its records through the smallest of them, so that a widely shared ident
    gives one link per record.
    """
    rows = memberships.select("record", "ident").distinct()
    lowest = rows.where(F.col("ident").isNotNull()).groupBy("ident").agg(F.min("record").alias("low"))
    roots = component_roots(rows.join(lowest, "ident").select("record", "low"))
    return (
        memberships.select("record").distinct()
        .join(roots.withColumnRenamed("node", "record"), "record", "left")
        .select("record", F.coalesce("component", "record").alias("component"))
    )

"""Groups of article records that denote the same work.

Two cord_uid are linked when rows carrying them share a DOI, a PMC id or a SHA digest
(a row's ``sha`` may join several digests with ';'). Groups are the connected
components of these links, named by their smallest cord_uid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components


def identity_links(articles: DataFrame) -> DataFrame:
    """(record, ident) pairs: each cord_uid with every identifier its rows carry.

    Identifiers are tagged by kind so a DOI never matches a SHA of equal text.
    """
    sha_pieces = F.filter(
        F.transform(F.split(F.coalesce(F.col("sha"), F.lit("")), ";"), lambda s: F.trim(s)),
        lambda s: s != "",
    )
    idents = F.array_compact(
        F.array_union(
            F.array(
                F.when(F.col("doi").isNotNull(), F.concat(F.lit("doi:"), F.col("doi"))),
                F.when(F.col("pmcid").isNotNull(), F.concat(F.lit("pmc:"), F.col("pmcid"))),
            ),
            F.transform(sha_pieces, lambda s: F.concat(F.lit("sha:"), s)),
        )
    )
    with_ids = articles.select(F.col("cord_uid").alias("record"), idents.alias("_ids"))
    return with_ids.select("record", F.explode_outer("_ids").alias("ident"))


def article_identity_groups(articles: DataFrame) -> DataFrame:
    """One row per cord_uid: group_id (smallest cord_uid of its group) and group_size."""
    comps = connected_components(identity_links(articles))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("record").alias("cord_uid"), F.col("component").alias("group_id"), "group_size"
    )

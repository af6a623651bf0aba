"""Connected components, and the leagues that games between teams form.

Labels start at each node's own id. Every round a node takes the smallest label
among its neighbours, the node it pointed to before hears of that label too, and
each node then takes the label of its label. Rounds go on until nothing changes;
because whole trees of labels join, long chains take few of them. Each round is
a few joins and partial aggregates, checkpointed to keep the lineage short.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import checkpoint_root


def team_edges(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct undirected edges (a < b) between two known, different teams."""
    ids = teams.select(F.col("id"))
    home, away = F.col("home_team_id"), F.col("away_team_id")
    pairs = (games.where(home.isNotNull() & away.isNotNull() & (home != away))
             .select(F.least(home, away).alias("a"), F.greatest(home, away).alias("b"))
             .distinct())
    return (pairs.join(ids.withColumnRenamed("id", "a"), "a", "left_semi")
            .join(ids.withColumnRenamed("id", "b"), "b", "left_semi"))


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node id in its component.

    ``nodes`` has column ``node``; ``edges`` has columns ``a`` and ``b``.
    """
    checkpoint_root(nodes.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"),
                                                            F.col("a").alias("b")))
    both = both.checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    # Labels only ever decrease, so an unchanged sum means no label changed.
    total, before = _label_sum(labels), None
    while total != before:
        offered = (both.join(labels.withColumnRenamed("node", "a"), "a")
                   .select(F.col("b").alias("node"), F.lit(None).cast("long").alias("old"), "label"))
        best = (labels.select("node", F.col("label").alias("old"), "label").unionByName(offered)
                .groupBy("node").agg(F.max("old").alias("old"), F.min("label").alias("label")))
        hooked = (best.select(F.explode(F.array("node", "old")).alias("node"), "label")
                  .groupBy("node").agg(F.min("label").alias("label")))
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        labels = (hooked.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  .checkpoint(eager=True))
        total, before = _label_sum(labels), total
    return labels


def _label_sum(labels: DataFrame) -> Decimal | None:
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)")).alias("s")).first()["s"]


def league_components(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Per team: component_id (smallest team id in its league) and size."""
    nodes = teams.select(F.col("id").alias("node")).distinct()
    labels = components(nodes, team_edges(teams, games))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("team_id"), F.col("label").alias("component_id"),
                    "size"))

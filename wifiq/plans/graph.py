"""Gateways linked by shared client devices, as connected components.

Each MAC seen under several gateways links them through a star around its
smallest gateway (never all pairs of the MAC's gateways), and components are
found by min-label propagation with pointer jumping: each round takes the
smallest label among a gateway's neighbours, then replaces every label by
its own label's label.  Rounds are joins and aggregates; each round's labels
are checkpointed to the shared checkpoint folder so lineage stays short and
a lost executor does not recompute earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiq.sources import tables as tb
from wifiq.sources.workdir import checkpoint_root, materialize


def gateway_links(history: DataFrame) -> DataFrame:
    """Undirected edges (src, dst) between gateways that share a connected-client MAC."""
    pairs = (
        history.where((F.col("client_type") == "connected_client") & F.col("deviceSourceId").isNotNull())
        .select(F.col("deviceSourceId").alias("gw"), "clientMac")
        .distinct()
    )
    hubs = pairs.groupBy("clientMac").agg(
        F.min("gw").alias("hub"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") >= 2)
    star = pairs.join(hubs, "clientMac").where(F.col("gw") != F.col("hub")).select("gw", "hub").distinct()
    return star.select(F.col("gw").alias("src"), F.col("hub").alias("dst")).unionByName(
        star.select(F.col("hub").alias("src"), F.col("gw").alias("dst"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of the node's component.

    The edges are written once, so the rounds never go back to their source;
    rounds end when no label changes any more.
    """
    checkpoint_root(edges.sparkSession)
    edges = materialize(edges, "links")
    labels = edges.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint()
    while True:
        from_neighbours = edges.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "label"
        )
        step = from_neighbours.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def shared_device_components_of(history: DataFrame) -> DataFrame:
    labels = connected_components(gateway_links(history))
    sizes = labels.groupBy(F.col("label").alias("component")).agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, labels["label"] == sizes["component"]).select(
        F.col("node").alias("deviceSourceId"), "component", "size"
    ).where(F.col("size") >= 2)


def shared_device_components(spark: SparkSession, root: str) -> DataFrame:
    """Gateways grouped into components linked by shared client devices."""
    return shared_device_components_of(tb.client_hour_history(spark, root))

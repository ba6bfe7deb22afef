"""Connected components of products linked through shared keys.

Each node belongs to a few link groups (same retailer and name; same
brand-free name and pack).  Labels start as the node itself; each round
takes the smallest label in every group, gives every node the smallest
label among its groups, then lets every node take its label's label
(pointer jumping).  Rounds repeat until no label changes.  Group minima are
partially aggregated before the shuffle, so a huge group costs one row per
map task; labels are persisted each round and checkpointed every few rounds
to keep the plan short.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.cleaning import clean_name
from pricelake.operators.prices import PRODUCT
from pricelake.session import shared_root


def link_groups(nodes: DataFrame, pattern: str) -> DataFrame:
    """(node, group) pairs: one group per retailer+name, one per clean key+pack."""
    node = F.struct(*PRODUCT).alias("node")
    clean_key = F.lower(clean_name(F.col("name"), pattern))
    pack_key = F.lower(F.regexp_replace("pack", r"(?U)\s+", ""))
    by_name = nodes.select(node, F.struct(F.lit("n").alias("kind"), F.col("retailer").alias("a"),
                                          F.col("name").alias("b")).alias("grp"))
    by_clean = (nodes.select(node, clean_key.alias("a"), pack_key.alias("b"))
                .where((F.col("a") != "") & (F.col("b") != ""))
                .select("node", F.struct(F.lit("c").alias("kind"), "a", "b").alias("grp")))
    return by_name.unionByName(by_clean)


def connected_components(edges: DataFrame, max_rounds: int = 100,
                         checkpoint_every: int = 1) -> DataFrame:
    """Smallest node of each node's component, by iterated group minima.

    Every ``checkpoint_every`` rounds (by default each round) the labels are
    checkpointed to the shared checkpoint folder, so lineage stays short and
    a lost executor only recomputes from the last checkpoint; in between
    they are persisted and fully materialised by the convergence check.
    """
    shared_root(edges.sparkSession)
    edges = edges.checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    for round_no in range(1, max_rounds + 1):
        group_min = (edges.join(labels, "node")
                     .groupBy("grp").agg(F.min("label").alias("gmin")))
        proposed = (edges.join(group_min, "grp")
                    .groupBy("node").agg(F.min("gmin").alias("new")))
        stepped = (labels.join(proposed, "node", "left")
                   .select("node", "label",
                           F.least("label", F.coalesce("new", "label")).alias("step")))
        # Pointer jumping: a node also takes the label of its label, which
        # shortens long chains to about log(length) rounds.  Labels only
        # ever name nodes of the same component, so this never crosses one.
        jumps = stepped.select(F.col("node").alias("step"), F.col("step").alias("jump"))
        updated = (stepped.join(jumps, "step", "left")
                   .select("node", F.least("step", F.coalesce("jump", "step")).alias("new"),
                           "label")
                   .select("node", F.col("new").alias("label"),
                           (F.col("new") < F.col("label")).alias("moved")))
        if round_no % checkpoint_every == 0:
            updated = updated.checkpoint()
        else:
            updated = updated.persist(StorageLevel.MEMORY_AND_DISK)
        settled = updated.agg(F.count_if("moved")).first()[0] == 0
        labels.unpersist()
        labels = updated.drop("moved")
        if settled:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def product_identity_components(daily: DataFrame, pattern: str) -> DataFrame:
    """Each product with the root and size of its identity component."""
    nodes = daily.select(*PRODUCT).distinct()
    labels = connected_components(link_groups(nodes, pattern))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("node.retailer").alias("retailer"), F.col("node.name").alias("name"),
                    F.col("node.pack").alias("pack"),
                    F.col("label.retailer").alias("root_retailer"),
                    F.col("label.name").alias("root_name"),
                    F.col("label.pack").alias("root_pack"), "size"))

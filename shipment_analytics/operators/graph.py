"""Connected components of the buyer-distributor shipment graph.

Buyers and distributors are the two node kinds; a shipment row links its
buyer and its distributor. Labels propagate as minima over the distinct
edges until nothing changes: each round gives every buyer the smallest
label of its distributors, then every distributor the smallest label of
its buyers. Each round is two joins and two aggregations on the edge
table (partial aggregation handles a distributor with a huge share of the
edges), and the labels are checkpointed every round to the shared
checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def buyer_components(rows: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``(buyerDEA, component, size)``: the smallest distributor code reachable
    from each buyer, and how many buyers share it.

    A buyer seen only on rows without a distributor is a component of its
    own: its label is NULL and its size 1. Labels only ever decrease, so
    the rounds always converge; ``max_rounds`` optionally turns a longer
    run into an error instead of waiting.
    """
    checkpoint_root(rows.sparkSession)
    edges = (
        rows.where(F.col("buyerDEA").isNotNull() & F.col("noReporterDEA").isNotNull())
        .select(F.col("buyerDEA").alias("b"), F.col("noReporterDEA").alias("r"))
        .distinct()
        .checkpoint()
    )
    reporter_label = edges.select("r", F.col("r").alias("label")).distinct()
    rounds = 0
    while True:
        rounds += 1
        buyer_label = edges.join(reporter_label, "r").groupBy("b").agg(F.min("label").alias("label"))
        new_reporter_label = edges.join(buyer_label, "b").groupBy("r").agg(F.min("label").alias("label")).checkpoint()
        changed = (
            new_reporter_label.alias("n")
            .join(reporter_label.alias("o"), "r")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        reporter_label = new_reporter_label
        if changed == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"labels still changing after {max_rounds} rounds")
    buyer_label = edges.join(reporter_label, "r").groupBy("b").agg(F.min("label").alias("component"))
    buyers = rows.where(F.col("buyerDEA").isNotNull()).select(F.col("buyerDEA").alias("b")).distinct()
    labelled = buyers.join(buyer_label, "b", "left")
    sizes = labelled.where(F.col("component").isNotNull()).groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component", "left").select(
        F.col("b").alias("buyerDEA"), "component", F.coalesce("size", F.lit(1)).cast("bigint").alias("size")
    )

"""Connected components of machines linked by shared sensors.

Edges are built as stars: every machine on a shared sensor links to the smallest
machine on that sensor, never to all the others, so the edge list is linear in the
wiring list. Components come from contraction: in every round each node joins its smallest
neighbour, and that one's, and edges then lead between the joined nodes only. Edges inside
a joined node are dropped, so the rounds together read little more than the first. Edges
and labels are written to the shared checkpoint folder: lineage stays short, a lost executor
recomputes one round only, and Spark broadcasts the labels while their measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlogs.store import stored

MAX_ROUNDS = 64


def sensor_star_edges(wiring: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: machines with a non-NULL sensor, and undirected star edges
    (both directions) between machines that share a sensor."""
    pairs = (wiring.where(F.col("sensor_id").isNotNull())
             .select("sensor_id", "equipment_id").distinct())
    nodes = pairs.select(F.col("equipment_id").alias("node")).distinct()
    hub = pairs.groupBy("sensor_id").agg(F.min("equipment_id").alias("_hub"))
    star = (pairs.join(hub, "sensor_id").where(F.col("equipment_id") != F.col("_hub"))
            .select(F.col("equipment_id").alias("src"), F.col("_hub").alias("dst")))
    edges = star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame,
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, component`` where component is the smallest node id reachable."""
    edges = stored(edges.select("src", "dst").where("src != dst"), "component-edges")
    labels = nodes.where("node is not null").select("node", F.col("node").alias("label"))
    for _ in range(max_rounds):
        if edges.isEmpty():
            return labels.withColumnRenamed("label", "component")
        nearest = (edges.groupBy(F.col("src").alias("label")).agg(F.min("dst").alias("_nbr"))
                   .select("label", F.least("label", "_nbr").alias("_new")))
        # Pointer jumping: adopt the label of the new label.
        jump = nearest.select(F.col("label").alias("_new"), F.col("_new").alias("_next"))
        joined = stored(nearest.join(jump, "_new").select("label", "_next"), "component-steps")
        labels = stored(labels.join(joined, "label", "left").select("node", F.coalesce("_next", "label").alias("label")),
                        "component-labels")
        edges = stored(edges.join(joined.toDF("src", "_src"), "src").join(joined.toDF("dst", "_dst"), "dst")
                       .where("_src != _dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).distinct(),
                       "component-edges")
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def shared_sensor_components(wiring: DataFrame) -> DataFrame:
    """Each wired machine with its component (smallest member id) and component size."""
    nodes, edges = sensor_star_edges(wiring)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("equipment_id"), "component", "component_size"))

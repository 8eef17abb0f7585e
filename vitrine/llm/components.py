"""Connected components of a graph given as links, by rounds of smallest labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Each round gives a node the smallest label among its neighbours, then the
    label of that label, so that long chains shorten quickly. Every round is
    written to the shared folder; rounds end when no label changes.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "components-edges")
    labels = written(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")), "components")
    while True:
        heard = edges.join(labels, edges.a == labels.id).groupBy(F.col("b").alias("id")).agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, "id").select("id", F.col("component").alias("old"), F.least("component", "heard").alias("near"))
        ahead = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        labels = written(
            nearer.join(ahead, "near").select("id", F.least("near", "far").alias("component"), (F.least("near", "far") < F.col("old")).alias("moved")),
            "components",
        )
        if labels.where("moved").isEmpty():
            return labels.select("id", "component")
        labels = labels.drop("moved")

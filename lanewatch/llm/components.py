"""Connected components of a table of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.arrow_text import written


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    In each round an id takes the smallest name around it, and then the name that
    this one has taken, so that long chains close in few rounds.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = written(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        around = both.join(names, both.b == names.id).groupBy("a").agg(F.min("component").alias("near"))
        nearer = names.join(around, names.id == around.a).select("id", F.least("component", "near").alias("next"), "component")
        target = nearer.select(F.col("id").alias("target"), F.col("next").alias("beyond"))
        stepped = written(nearer.join(target, F.col("next") == F.col("target"))
                          .select("id", F.col("beyond").alias("component"), (F.col("beyond") != F.col("component")).alias("changed")), "components")
        names = stepped.select("id", "component")
        if not stepped.where("changed").limit(1).count():
            return names

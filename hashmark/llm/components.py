"""Distributed connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join. Checkpointing it truncates the lineage, survives executor loss, and lets
adaptive query execution split skewed joins on high-degree nodes. Adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from hashmark.llm.checkpoints import written


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, label each `node` with the smallest reachable node id as its `component`.

    The smallest node in each component is omitted from the output.
    """
    node_columns = edges_df.columns
    directed_df = edges_df.select(
        greatest(*node_columns).alias("node"), least(*node_columns).alias("lower")
    )
    edges_df = written(
        directed_df.filter(col("node") != col("lower")).distinct(), "edges"
    )
    while True:
        min_neighbours_df = _min_neighbours(edges_df)
        large_star_df = edges_df.join(
            min_neighbours_df.select(col("node").alias("lower"), "least"),
            "lower",
            "left",
        ).select(
            "node",
            coalesce("least", "lower").alias("lower"),
            col("least").isNotNull().alias("moved"),
        )
        large_star_df = written(large_star_df, "edges")
        if (
            large_star_df.filter("moved").isEmpty()
            and min_neighbours_df.filter("forks").isEmpty()
        ):
            return edges_df.toDF("node", "component")
        min_neighbours_df = _min_neighbours(large_star_df).drop("forks")
        small_star_df = (
            large_star_df.join(min_neighbours_df, "node")
            .filter(col("lower") != col("least"))
            .select("lower", "least")
        )
        edges_df = written(
            min_neighbours_df.union(small_star_df).toDF("node", "lower").distinct(),
            "edges",
        )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    min_neighbour = F.min("lower").alias("least")
    has_multiple = (F.max("lower") > F.min("lower")).alias("forks")
    return written(
        edges_df.groupBy("node").agg(min_neighbour, has_multiple), "neighbours"
    )

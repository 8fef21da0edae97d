"""Turn hash buckets into verified similarity links and clusters without enumerating the pairs in each bucket.

Exact duplicates are first collapsed into one *item*. Items that share buckets are then partitioned into *blocks* of
bounded weight. Two blocks with a bucket in common form a *tile*, which receives only their items in the shared buckets.
One task compares the two sides of a tile as matrices. Each pair of items appears in at most one tile, so links can be
counted per tile, and a tile emits one row per linked item instead of one per link. A skewed bucket becomes many tiles.

A group that spans several blocks is first compared with its own centre. The items within half the maximum distance of
the centre form a *core*. By the triangle inequality they are all linked, so those links are counted without pairwise
comparison, and n near-duplicates cost n comparisons. Tiles compare a core's items only with items outside that core.

Tables are materialized before joins on potentially skewed keys, so that adaptive query execution can split the join.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from hashmark.llm.checkpoints import written
from hashmark.llm.components import connected_components

MAX_BLOCK_ITEMS = 1024
MAX_BLOCK_VALUES = 1 << 19

_LINKS_SCHEMA = "item long, n_links long, root long, weakest double"
# Prevents floating-point error from admitting a borderline item into a core.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityMeasure:
    """The similarity function and thresholds used to compare payloads.

    `matrix` returns the exact similarity of every left payload to every right payload. Pairs at or above `threshold`
    are linked. `centre` returns a central payload for a set of payloads, as an array of `value_type`. Any two payloads
    whose similarity to a third is at least `halfway` must be linked.
    """

    matrix: Callable[[pa.ChunkedArray, pa.ChunkedArray], np.ndarray]
    threshold: float
    centre: Callable[[pa.ChunkedArray], np.ndarray]
    value_type: str
    halfway: float


class ExactDuplicates:
    """Groups rows by `fingerprint`. A repeated `id` uses its maximum fingerprint, and null fingerprints never match."""

    def __init__(self, df: DataFrame):
        self._rows = written(
            df.groupBy("id").agg(F.max("fingerprint").alias("fingerprint")),
            "fingerprints",
        )
        groups = self._rows.filter(col("fingerprint").isNotNull()).groupBy(
            "fingerprint"
        )
        self.items = written(
            groups.agg(F.min("id").alias("item"), count("*").alias("copies")), "items"
        )

    def representatives(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows with an `id` and a `fingerprint` to one per `item`, with its number of `copies`."""
        keys = ["item", "fingerprint"]
        return (
            df.withColumnRenamed("id", "item")
            .join(self.items, keys)
            .dropDuplicates(keys)
            .drop("fingerprint")
        )

    def classes(self, links: DataFrame) -> DataFrame:
        """Given `Tiles.links`, return `n_links` and `class_id` (the connected component's minimum id) for each `id`."""
        link_counts = links.groupBy("item").agg(F.sum("n_links").alias("n_links"))
        components = connected_components(links.select("item", "root")).toDF(
            "item", "class_id"
        )
        item_classes = self.items.join(link_counts, "item", "left").join(
            components, "item", "left"
        )
        return self._rows.join(
            written(item_classes, "classes"), "fingerprint", "left"
        ).select(
            "id",
            (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            coalesce("class_id", "item", "id").alias("class_id"),
        )


@dataclass(frozen=True)
class Tiles:
    """Candidate items partitioned into tiles for pairwise comparison."""

    candidates: DataFrame
    payloads: DataFrame
    measure: SimilarityMeasure

    @classmethod
    def of(
        cls, members: DataFrame, payloads: DataFrame, measure: SimilarityMeasure
    ) -> "Tiles":
        """Build tiles from `members` (`item`, payload `size`, `bucket`) and `payloads` (`item`, `copies`, `payload`)."""
        return cls(_find_candidates(members), payloads, measure)

    def links(self) -> DataFrame:
        """Return one row for each linked `item` in each tile or core.

        `n_links` includes exact duplicates, and `root` is the minimum reachable item. `weakest` is the lowest
        similarity among the item's links in that tile; for a core, it is a lower bound.
        """
        measure = self.measure

        def summarize_links(tile: pa.Table) -> pa.Table:
            tile, left, right, similarities = _compare_tile(tile, measure)
            items = tile["item"].to_numpy()
            copies = tile["copies"].to_numpy()
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            counts = np.bincount(src, copies[dst], len(items)).astype(np.int64)
            min_similarity = np.ones(len(items))
            np.minimum.at(min_similarity, src, np.tile(similarities, 2))
            roots = items[_find_component_roots(src, dst, len(items))]
            columns = {
                "item": items,
                "n_links": counts,
                "root": roots,
                "weakest": min_similarity,
            }
            return pa.table(
                {name: column[counts > 0] for name, column in columns.items()}
            )

        cores = self.cores()
        links = (
            self.seated(cores)
            .groupBy("low", "high")
            .applyInArrow(summarize_links, _LINKS_SCHEMA)
        )
        return written(
            links if cores is None else links.union(_links_in_cores(cores, measure)),
            "links",
        )

    def pairs(self) -> DataFrame:
        """Return each linked pair once, as `item` (the smaller id), `other` and `similarity`."""
        measure = self.measure

        def list_pairs(tile: pa.Table) -> pa.Table:
            tile, left, right, similarities = _compare_tile(tile, measure)
            smaller_ids, larger_ids = tile["item"].to_numpy()[
                np.sort([left, right], axis=0)
            ]
            return pa.table(
                {"item": smaller_ids, "other": larger_ids, "similarity": similarities}
            )

        tiles = self.seated().groupBy("low", "high")
        return tiles.applyInArrow(
            list_pairs, "item long, other long, similarity double"
        )

    def cores(self) -> DataFrame | None:
        """Return `item`, `core` and `copies` for each core member, or None if every group fits in one block.

        Each centre is computed from one block of its group. The choice of centre affects performance, not the links.
        """
        measure = self.measure
        oversized_groups = _find_oversized_groups(self.candidates)
        if oversized_groups.isEmpty():
            return None

        def find_centre(block: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "group": block["group"][:1],
                    "centre": [measure.centre(block["payload"])],
                }
            )

        def select_core_items(block: pa.Table, centre: pa.Table) -> pa.Table:
            in_core = np.zeros(len(block), bool)
            if len(centre):
                in_core = (
                    measure.matrix(block["payload"], centre["centre"])[:, 0]
                    >= measure.halfway + _TOLERANCE
                )
            return (
                block.select(["item", "group", "copies"])
                .filter(in_core)
                .rename_columns({"group": "core"})
            )

        items = written(
            self.candidates.join(oversized_groups, "group").select(
                "item", "group", _part_id()
            ),
            "crowded",
        )
        first_blocks = (
            items.filter(col("part") == 0).join(self.payloads, "item").groupBy("group")
        )
        centres = first_blocks.applyInArrow(
            find_centre, f"`group` long, centre array<{measure.value_type}>"
        )
        block_centres = (
            items.select("group", "part")
            .distinct()
            .join(written(centres, "centres"), "group")
        )
        blocks = items.join(self.payloads, "item").groupBy("group", "part")
        cogrouped = blocks.cogroup(
            block_centres.toDF("group", "part", "centre").groupBy("group", "part")
        )
        return written(
            cogrouped.applyInArrow(
                select_core_items, "item long, core long, copies long"
            ),
            "cores",
        )

    def seated(self, cores: DataFrame | None = None) -> DataFrame:
        """Return each `item` and its payload once per assigned tile (`low`, `high`), with `is_left` as its side."""
        return _assign_tiles(self.candidates, cores).join(self.payloads, "item")


def _find_candidates(members: DataFrame) -> DataFrame:
    """Return each `item` that shares `buckets`, with its `weight` and `group` (the minimum item in those buckets).

    Any partitioning into blocks assigns every candidate pair to a tile. Partitioning by these groups co-locates
    near-duplicates, so most items are sent to a single tile.
    """
    shared_buckets = members.groupBy("bucket").agg(
        F.min("item").alias("group"), count("*").alias("items")
    )
    shared_buckets = written(shared_buckets.filter(col("items") > 1), "buckets")
    weight = greatest(F.max("size"), lit(MAX_BLOCK_VALUES // MAX_BLOCK_ITEMS)).alias(
        "weight"
    )
    agg_exprs = (
        F.min("group").alias("group"),
        weight,
        collect_list("bucket").alias("buckets"),
    )
    return written(
        members.join(shared_buckets, "bucket").groupBy("item").agg(*agg_exprs),
        "candidates",
    )


def _find_oversized_groups(items: DataFrame) -> DataFrame:
    """Return each `group` that exceeds the block weight limit, with the number of `parts` to split it into."""
    part_counts = items.groupBy("group").agg(
        ceil(F.sum("weight") / MAX_BLOCK_VALUES).alias("parts")
    )
    return written(part_counts.filter(col("parts") > 1), "parts")


def _part_id() -> Column:
    return pmod(xxhash64("item"), "parts").alias("part")


def _links_in_cores(cores: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("item").alias("root")
    )
    n_links = col("total") - col("copies")
    linked = cores.join(written(totals, "totals"), "core").filter(n_links > 0)
    return linked.select("item", n_links, "root", lit(float(measure.threshold)))


def _assign_tiles(items: DataFrame, cores: DataFrame | None) -> DataFrame:
    """Partition items into blocks, keeping each core separate, and assign tiles where two blocks share a bucket."""
    core = col("core")
    if cores is None:
        items = items.withColumn("core", lit(None).cast("long"))
    else:
        items = items.join(cores.drop("copies"), "item", "left").withColumn(
            "group", xxhash64("group", core)
        )
    block = xxhash64("group", _part_id()).alias("block")
    assigned = items.join(_find_oversized_groups(items), "group", "left")
    assigned = assigned.select("item", core, block, explode("buckets").alias("bucket"))
    cells = written(
        assigned.groupBy("bucket", "block", core).agg(
            collect_list("item").alias("items")
        ),
        "cells",
    )

    other_cells = cells.select(
        "bucket", col("block").alias("other"), core.alias("other_core")
    )
    cell_pairs = cells.join(other_cells.filter(col("other_core").isNull()), "bucket")
    cell_pairs = cell_pairs.filter(
        (col("block") != col("other")) | (F.size("items") > 1)
    )
    if cores is not None:
        # Join to cores before expanding them to blocks, so block pairs within the same core are never generated.
        core_cells = other_cells.filter(col("other_core").isNotNull())
        cross_core = cells.join(core_cells.drop("other").distinct(), "bucket").filter(
            ~core.eqNullSafe(col("other_core"))
        )
        cell_pairs = cell_pairs.unionByName(
            cross_core.join(core_cells, ["bucket", "other_core"])
        )
    sides = cell_pairs.groupBy("block", "other").agg(
        array_distinct(flatten(collect_list("items"))).alias("items")
    )
    return sides.select(
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        (col("block") <= col("other")).alias("is_left"),
        explode("items").alias("item"),
    )


def _compare_tile(
    tile: pa.Table, measure: SimilarityMeasure
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile sorted by item, plus the two row indices and the similarity of each distinct link."""
    tile = tile.sort_by("item")
    payloads = tile["payload"]
    is_left = tile["is_left"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    if len(right):
        similarities = measure.matrix(payloads.take(left), payloads.take(right))
        rows, columns = np.nonzero(similarities >= measure.threshold)
        return tile, left[rows], right[columns], similarities[rows, columns]
    similarities = measure.matrix(payloads, payloads)
    rows, columns = np.nonzero(np.triu(similarities >= measure.threshold, 1))
    return tile, rows, columns, similarities[rows, columns]


def _find_component_roots(own: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum row index in each row's connected component. Links must be given in both directions."""
    roots = np.arange(size)
    while (roots[own] != roots[other]).any():
        np.minimum.at(roots, roots[own], roots[other])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

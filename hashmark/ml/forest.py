"""A distributed random forest of unpruned trees that does not need to fit in a single process's memory.

Unpruned trees have about as many nodes as there are training rows, so only their top levels are grown from full table
scans. Once a node's rows fit in one task, they are shuffled to a task that builds the rest of that subtree. Subtrees
are stored in a DataFrame, and rows are scored by routing them through the top levels to the matching subtree.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from hashmark.ml.splits import ROW_HASH, SEED
from hashmark.ml.trees import (
    LEAF,
    TreeBuildState,
    TreeBuilder,
    Nodes,
    UpdateFn,
    filter_rows_at_level,
)
from hashmark.operators.partials import reduce_to_array
from hashmark.session import register_module_by_value, create_small_dataframe
from hashmark.sources.folders import materialize
from hashmark.stats.draws import splitmix64, sample_poisson

register_module_by_value(__name__)

SUBTREE_SCHEMA = "root long, feature array<long>, threshold array<double>, child array<long>, share array<double>"
SCORED_ROWS_PER_GROUP = 200_000


class RandomForest(Estimator, HasFeaturesCol, HasLabelCol):
    """A random forest using Gini impurity and Poisson bootstrapping, with at least `min_leaf` sampled rows per leaf.

    Sampling is keyed on the `ROW_HASH` column, or on a hash of the row's values if that column is absent.
    `subtree_rows` only controls when a node is deferred to its own task; neither it nor the partitioning affects the
    fitted forest.
    """

    def __init__(
        self,
        trees: int = 10,
        features_per_split: int = 2,
        min_leaf: int = 1,
        seed: int = SEED,
        subtree_rows: int = 50_000,
    ):
        super().__init__()
        if min(trees, features_per_split, min_leaf) < 1:
            raise ValueError(
                "The numbers of trees, of tried features and of rows in a leaf must be at least 1."
            )
        self.trees = trees
        self.tried_features = features_per_split
        self.min_leaf = min_leaf
        self.seed, self.subtree_rows = seed, subtree_rows

    def _fit(self, dataset: DataFrame) -> "ForestModel":
        feature_array = vector_to_array(col(self.getFeaturesCol()))
        label = col(self.getLabelCol()).cast("int")
        hash_cols = (
            [ROW_HASH] if ROW_HASH in dataset.columns else [feature_array, label]
        )
        builder = TreeBuilder(
            dataset.select(size(feature_array)).first()[0],
            self.tried_features,
            self.min_leaf,
        )
        feature_cols = [feature_array[index] for index in range(builder.feature_count)]
        train_df = dataset.select(
            xxhash64(lit(self.seed), *hash_cols), label, *feature_cols
        )
        num_trees = self.trees

        root_keys = splitmix64(np.array([self.seed]), np.arange(num_trees))
        top = builder.grow(
            root_keys,
            partial(_aggregate_level_statistics, train_df, num_trees),
            self.subtree_rows,
        )
        routed_df = train_df.mapInArrow(
            partial(_emit_deferred_rows, top, num_trees),
            "root long, key long, values array<double>",
        )
        subtrees_df = routed_df.groupBy("root").applyInArrow(
            lambda group: _grow_subtree(builder, group), SUBTREE_SCHEMA
        )
        leaf_ids = np.flatnonzero(
            (top.nodes.feature == LEAF) & ~top.put_off & top.weights.any(axis=1)
        )
        leaf_rows = [
            (root, [LEAF], [0.0], [LEAF], [probability])
            for root, probability in zip(leaf_ids, top.shares()[leaf_ids])
        ]

        top_dict = {
            "trees": num_trees,
            **{name: column.tolist() for name, column in vars(top.nodes).items()},
        }
        model = ForestModel()._set(
            featuresCol=self.getFeaturesCol(), top=json.dumps(top_dict)
        )
        model.subtrees = materialize(
            subtrees_df.union(
                create_small_dataframe(dataset.sparkSession, leaf_rows, SUBTREE_SCHEMA)
            ),
            "forest",
        )
        return model


class ForestModel(
    Model,
    HasFeaturesCol,
    HasProbabilityCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """A fitted forest, stored as its top levels and a `subtrees` DataFrame. Predicts the mean leaf probability."""

    top = Param(
        Params._dummy(),
        "top",
        "the top levels of the trees, as JSON",
        TypeConverters.toString,
    )
    subtrees: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        top_dict = json.loads(self.getOrDefault(self.top))
        route_batches = partial(
            _route_to_subtrees,
            top_dict.pop("trees"),
            Nodes(*map(np.array, top_dict.values())),
        )
        input_df = materialize(
            dataset.withColumn("_values", vector_to_array(col(self.getFeaturesCol()))),
            "unscored",
        )
        routed_df = (
            input_df.select("_values")
            .distinct()
            .mapInArrow(route_batches, "root long, _values array<double>")
        )
        routed_df = materialize(routed_df, "routed")

        salt_counts_df = routed_df.groupBy("root").agg(
            ceil(count("*") / SCORED_ROWS_PER_GROUP).alias("parts")
        )
        salt_counts_df = materialize(salt_counts_df, "parts")
        salted_df = routed_df.join(salt_counts_df, "root").withColumn(
            "part", pmod(xxhash64("_values"), "parts")
        )
        salt_values = explode(sequence(lit(0), col("parts") - 1))
        replicated_subtrees_df = self.subtrees.join(
            salt_counts_df.select("root", salt_values.alias("part")), "root"
        )
        cogrouped = (
            salted_df.drop("parts")
            .groupBy("root", "part")
            .cogroup(replicated_subtrees_df.groupBy("root", "part"))
        )
        leaf_probabilities_df = cogrouped.applyInArrow(
            _predict_leaf_probabilities, "_values array<double>, share double"
        )
        probabilities_df = leaf_probabilities_df.groupBy("_values").agg(
            F.round(avg("share"), 12).alias("_chance")
        )

        probability = col("_chance")
        output_cols = {
            self.getProbabilityCol(): array_to_vector(
                array(1 - probability, probability)
            ),
            self.getPredictionCol(): (probability > 0.5).cast("double"),
        }
        return (
            input_df.join(materialize(probabilities_df, "chances"), "_values")
            .withColumns(output_cols)
            .drop("_values", "_chance")
        )

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.subtrees.write.parquet(f"{path}/subtrees")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        model.subtrees = self.sparkSession.read.parquet(f"{path}/subtrees")
        return model


def _iter_bootstrap_samples(
    nodes: Nodes, trees: int, columns: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the current leaf IDs, features and class weights of the rows in each tree's bootstrap sample."""
    hashes, labels, *features = columns
    features = np.column_stack(features)
    for tree in range(trees):
        counts = sample_poisson(splitmix64(hashes, tree), 1)
        sample_indices = np.flatnonzero(counts)
        weights = np.eye(2)[labels[sample_indices]] * counts[sample_indices, None]
        yield nodes.descend(
            np.full(len(sample_indices), tree), features[sample_indices]
        ), features[sample_indices], weights


def _aggregate_level_statistics(
    rows: DataFrame,
    trees: int,
    nodes: Nodes,
    level: np.ndarray,
    shape: tuple[int, ...],
    update: UpdateFn,
    combine: str,
) -> np.ndarray:
    def update_from_batch(result: np.ndarray, columns: list[np.ndarray]) -> None:
        for sample in _iter_bootstrap_samples(nodes, trees, columns):
            update(result, filter_rows_at_level(level, *sample))

    return reduce_to_array(rows, shape, update_from_batch, combine)


def _emit_deferred_rows(
    top: TreeBuildState, trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the training rows of each deferred subtree. `values` holds the two class weights, then the features."""
    for batch in batches:
        for node_ids, features, weights in _iter_bootstrap_samples(
            top.nodes, trees, [column.to_numpy() for column in batch.columns]
        ):
            roots = node_ids[top.put_off[node_ids]]
            values = np.hstack([weights, features])[top.put_off[node_ids]]
            list_array = pa.FixedSizeListArray.from_arrays(
                values.ravel(), values.shape[1]
            ).cast(pa.list_(pa.float64()))
            yield pa.record_batch(
                [roots, top.key[roots].view(np.int64), list_array],
                ["root", "key", "values"],
            )


def _grow_subtree(builder: TreeBuilder, group: pa.Table) -> pa.Table:
    weights, features = np.hsplit(_to_matrix(group["values"].combine_chunks()), [2])
    subtree = builder.grow_in_memory(
        group["key"][:1].to_numpy().view(np.uint64), features, weights
    )
    columns = {**vars(subtree.nodes), "share": subtree.shares()}
    return pa.table(
        {
            "root": group["root"][:1],
            **{name: [column] for name, column in columns.items()},
        }
    )


def _route_to_subtrees(
    trees: int, top: Nodes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree in range(trees):
            roots = top.descend(np.full(len(batch), tree), _to_matrix(batch["_values"]))
            yield pa.record_batch([roots, batch["_values"]], ["root", "_values"])


def _predict_leaf_probabilities(rows: pa.Table, subtree: pa.Table) -> pa.Table:
    *node_arrays, probabilities = (
        subtree[name][0].values.to_numpy()
        for name in ("feature", "threshold", "child", "share")
    )
    leaf_ids = Nodes(*node_arrays).descend(
        np.zeros(len(rows), int), _to_matrix(rows["_values"].combine_chunks())
    )
    return pa.table({"_values": rows["_values"], "share": probabilities[leaf_ids]})


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)

"""Random forest of unpruned Gini trees, trained with the same algorithm at any data size.

Trees are trained in batches of ten, called *groves*. Each training row is randomly sampled into
groves and shuffled to their tasks. Each tree then draws its own bootstrap from the grove's sample
and chooses every split by Gini impurity among `mtry` random features. `rows_per_tree` bounds the
sample size, and therefore the task and model sizes. Groves are sampled independently, so the forest
sees many more rows than any single tree.

Scoring is a map over the rows, with the trees shipped to the tasks. Every row is always scored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.numbers import is_finite
from stratafit.functions.sql import quoted, format_string_literals
from stratafit.models.task import (
    TASK_SCHEMA,
    TRIALS_SCHEMA,
    ClassificationTask,
    compute_confusion_counts,
)
from stratafit.models.trees import (
    TreeBatch,
    BitsetTraversal,
    TreeBuilder,
    majority_vote_by_region,
)
from stratafit.operators.cells import group_round_robin, columns_to_matrix
from stratafit.operators.metrics import accuracy_kappa
from stratafit.operators.sampling import SEED
from stratafit.operators.thinning import Thinning
from stratafit.operators.totals import add_up
from stratafit.session import create_local_dataframe, get_shuffle_parallelism
from stratafit.storage.scratch import IterationCheckpointer, materialize
from stratafit.storage.tables import OutputFolder

N_TREES = 500
MIN_TREES = 20
ROWS_PER_TREE = 50_000
TREES_PER_GROVE = 10
# A node takes 16 bytes. A forest with more nodes than this is shipped and applied in several passes.
NODES_PER_PASS = 2**22
OUT_OF_BAG_ROWS_PER_TASK = 2**20
# Approximate scoring batch size. In larger batches, nearby rows share more of their tree traversal.
ROWS_PER_POLL = 2**18
SHUFFLING_BLOCK = 2**11

_GROVES_SCHEMA = (
    "resample bigint, mtry bigint, grove bigint, feature array<int>, threshold array<double>, target array<int>, "
    "keys array<bigint>, bags array<smallint>"
)


def mtry_grid(n_features: int) -> tuple[int, ...]:
    """Return the `mtry` tuning grid: up to three values, evenly spaced from 2 to `n_features`."""
    return tuple(sorted({min(2, n_features), (2 + n_features) // 2, n_features}))


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest. Each row of `groves` holds its trees, its sample's `keys`, and an in-bag bitmask per key."""

    task: ClassificationTask
    groves: DataFrame

    def transform(self, rows: DataFrame, unseen_by: str | None = None) -> DataFrame:
        """Add `probabilities` (vote fractions in class order) and `prediction` columns.

        For out-of-bag predictions, set `unseen_by` to the id column used in training: each row is then
        scored only by trees not trained on it. Both columns are null if no tree votes or a feature is
        not finite.
        """
        n_classes = len(self.task.classes)
        checkpointer = IterationCheckpointer()
        features = F.array(
            *(F.col(quoted(name)).cast("double") for name in self.task.features)
        )
        key = F.xxhash64(quoted(unseen_by)) if unseen_by else F.lit(0)
        scored = rows.withColumn(
            "_votes", F.array_repeat(F.lit(0).cast("bigint"), n_classes)
        )
        for pass_idx, groves in enumerate(
            self._passes(with_bags=unseen_by is not None)
        ):
            vote_counter = (
                _make_vote_counter(groves, n_classes)
                if unseen_by or not groves
                else _make_bitset_vote_counter(groves, self.task)
            )
            vote_udf = F.arrow_udf(vote_counter, "array<bigint>").asNondeterministic()
            scored = (checkpointer.advance(scored) if pass_idx else scored).withColumn(
                "_votes", vote_udf(features, key, "_votes")
            )
        n_votes = " + ".join(f"_votes[{i}]" for i in range(n_classes))
        has_votes = is_finite(*self.task.features) & F.expr(f"{n_votes} > 0")
        output_columns = {
            "probabilities": F.when(
                has_votes, F.expr(f"transform(_votes, n -> n / ({n_votes}))")
            ),
            "prediction": F.when(has_votes, F.expr(self.task.most_probable("_votes"))),
        }
        return scored.withColumns(output_columns).drop("_votes")

    def shuffling_losses(
        self, train: DataFrame, id_column: str, seed: int = SEED
    ) -> DataFrame:
        """Compute permutation importance per `tree` and `variable`.

        `accuracy` is the tree's out-of-bag accuracy, and `loss` is its decrease when the feature is
        permuted. Rows are randomly assigned to blocks and permuted within each block. Trees with no
        out-of-bag rows are excluded.
        """
        features = _feature_aliases(self.task)
        examples = _keyed_by_id(self.task, train, id_column)
        n_blocks = max(math.ceil(examples.count() / SHUFFLING_BLOCK), 1)
        assigned = examples.selectExpr(
            "*", f"pmod(xxhash64(key, {seed}), {n_blocks}) AS block"
        )
        blocks = group_round_robin(
            assigned, "block", get_shuffle_parallelism(train.sparkSession), "block"
        )

        def count_correct(groves: list[_BaggedTreeBatch]) -> DataFrame:
            schema = "tree bigint, feature bigint, n bigint, n_right bigint, n_still_right bigint"
            counts = blocks.applyInArrow(
                lambda rows: _permutation_importance_counts(
                    rows, groves, features, seed
                ),
                schema,
            )
            return materialize(add_up(counts, "tree", "feature").filter("n > 0"))

        return reduce(
            DataFrame.union, map(count_correct, self._passes(with_bags=True))
        ).selectExpr(
            "tree",
            f"get(array({format_string_literals(self.task.features)}), int(feature)) AS variable",
            "n_right / n AS accuracy",
            "(n_right - n_still_right) / n AS loss",
        )

    def save(self, folder: OutputFolder) -> None:
        """Write the trees first, then the feature and class names."""
        folder.write("groves", self.groves)
        folder.write(
            "task",
            create_local_dataframe(folder.spark, [astuple(self.task)], TASK_SCHEMA),
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> ForestModel:
        """Read a saved model."""
        return cls(
            ClassificationTask.from_row(folder.read("task").first()),
            folder.read("groves"),
        )

    def _passes(self, with_bags: bool) -> Iterator[list[_BaggedTreeBatch]]:
        [n_nodes] = self.groves.selectExpr("coalesce(sum(size(feature)), 1)").first()
        n_passes = math.ceil(n_nodes / NODES_PER_PASS)
        bag_exprs = [
            name if with_bags else f"slice({name}, 1, 0) AS {name}"
            for name in ("keys", "bags")
        ]
        for pass_idx in range(n_passes):
            pass_groves = self.groves.filter(
                f"grove % {n_passes} = {pass_idx}"
            ).selectExpr("grove", *TreeBatch._fields, *bag_exprs)
            yield list(_BaggedTreeBatch.all_in(pass_groves.toArrow().sort_by("grove")))


@dataclass(frozen=True)
class RandomForest:
    """Random forest estimator. The same data and seed give the same trees on any cluster.

    Each tree is fitted on a bootstrap of the training rows, or of a random sample of about
    `rows_per_tree` of them if there are more.
    """

    task: ClassificationTask
    n_trees: int = N_TREES
    rows_per_tree: int = ROWS_PER_TREE
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.n_trees < MIN_TREES:
            raise ValueError(
                f"A forest needs at least {MIN_TREES} trees, not {self.n_trees}."
            )

    def fit(
        self, train: DataFrame, mtry: int, id_column: str | None = None
    ) -> ForestModel:
        """Fit a forest that considers `mtry` random features at every split.

        Pass a unique `id_column` so the model can later identify each tree's out-of-bag rows.
        """
        if not 1 <= mtry <= len(self.task.features):
            raise ValueError(
                f"mtry must be from 1 to {len(self.task.features)}, not {mtry}."
            )
        if id_column:
            points = _keyed_by_id(self.task, train, id_column)
        else:
            points = _keyed_by_value(
                self.task, materialize(self.task.weighted_points(train))
            )
        return ForestModel(self.task, materialize(self._grow(points, [mtry])))

    def out_of_bag_scores(self, points: DataFrame, mtrys: Sequence[int]) -> DataFrame:
        """Compute out-of-bag `accuracy` and `kappa` per `resample` and `mtry` from bootstrapped points.

        All forests are trained in one job. The out-of-bag rows are ordered by resample and split into
        equal contiguous partitions, so a task only needs the forests of the resamples in its partition.
        Each task scores a resample's rows together, region by region, and emits confusion counts.
        """
        features = _feature_aliases(self.task)
        points = _keyed_by_value(self.task, points)
        n_points, n_resamples = points.selectExpr(
            "count(*)", "coalesce(max(size(out_of_bag)), 1)"
        ).first()
        min_partitions = math.ceil(
            n_points * n_resamples / math.e / OUT_OF_BAG_ROWS_PER_TASK
        )
        n_cores = points.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * max(math.ceil(min_partitions / n_cores), 1)

        def build_partition_expr(offset: str | int) -> str:
            return f"int((resample * {n_tasks} + {offset}) DIV {n_resamples})"

        oob_rows = points.selectExpr("*", "posexplode(out_of_bag) AS (i, n)").filter(
            "n > 0"
        )
        oob_rows = oob_rows.selectExpr("*", "bigint(i) AS resample").selectExpr(
            *features,
            "class_no",
            "n",
            "resample",
            f"{build_partition_expr(f'pmod(key, {n_tasks})')} AS task",
        )
        forests = self._grow(points, mtrys).selectExpr(
            "resample",
            "mtry",
            *TreeBatch._fields,
            f"explode(sequence({build_partition_expr(0)}, {build_partition_expr(n_tasks - 1)})) AS task",
        )
        # Use empty arrays: Spark's transfer time to Python is quadratic in the number of consecutive null arrays.
        oob_rows = oob_rows.withColumns(dict.fromkeys(TreeBatch._fields, F.array()))
        partitioned = forests.unionByName(
            oob_rows, allowMissingColumns=True
        ).repartitionById(n_tasks, "task")
        evaluate_partition = partial(
            _judge_in_turn, features, len(self.task.classes), mtrys
        )
        trials = partitioned.sortWithinPartitions("resample").mapInArrow(
            evaluate_partition, TRIALS_SCHEMA
        )
        return accuracy_kappa(
            self.task.trial_pairs(trials, "mtry"),
            self.task.classes,
            ["resample", "mtry"],
        )

    def _grow(self, points: DataFrame, mtrys: Sequence[int]) -> DataFrame:
        """Train one forest per `mtry` and per resample in the `weights` column, and return their groves."""
        [n_rows] = points.selectExpr("greatest(sum(weights[0]), 1)").first()
        n_groves = math.ceil(self.n_trees / TREES_PER_GROVE)
        sample_fraction = min(self.rows_per_tree / n_rows, 1.0)
        thinning = Thinning(
            [*_feature_aliases(self.task), "class_no"],
            n_groves,
            sample_fraction,
            self.seed,
        )
        fit_grove = partial(
            _fit_tree_batch, thinning, len(self.task.classes), self.n_trees, mtrys
        )
        group_id_expr = f"resample * {n_groves} + sample"
        n_tasks = get_shuffle_parallelism(points.sparkSession)
        groves = group_round_robin(
            thinning.parcels(points), group_id_expr, n_tasks, "resample", "sample"
        )
        return groves.applyInArrow(lambda parcels: fit_grove(parcels), _GROVES_SCHEMA)


class _BaggedTreeBatch(NamedTuple):
    number: int
    trees: TreeBatch
    keys: np.ndarray
    bags: np.ndarray

    @classmethod
    def all_in(cls, table: pa.Table) -> Iterator[_BaggedTreeBatch]:
        """Deserialize one grove from each row of a model table."""
        trees = map(
            TreeBatch, *(_iter_numpy_arrays(table[name]) for name in TreeBatch._fields)
        )
        return map(
            cls,
            table["grove"].to_pylist(),
            trees,
            _iter_numpy_arrays(table["keys"]),
            _iter_numpy_arrays(table["bags"]),
        )

    def out_of_bag(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tree and row indices of all out-of-bag (tree, row) pairs, ordered by tree."""
        bags = np.zeros(len(keys), np.int64)
        if len(self.keys):
            positions = np.searchsorted(self.keys, keys) % len(self.keys)
            bags = self.bags[positions] * (self.keys[positions] == keys)
        return np.nonzero(bags >> np.arange(self.trees.n_trees)[:, None] & 1 == 0)


def _feature_aliases(task: ClassificationTask) -> list[str]:
    """Return feature column aliases that cannot collide with other internal columns."""
    return [f"x{i}" for i in range(len(task.features))]


def _keyed_by_id(
    task: ClassificationTask, rows: DataFrame, id_column: str
) -> DataFrame:
    examples = task.examples(rows, "array(1L)", f"xxhash64({quoted(id_column)})")
    return examples.toDF(*_feature_aliases(task), "class_no", "weights", "key")


def _keyed_by_value(task: ClassificationTask, points: DataFrame) -> DataFrame:
    renamed = points.toDF(
        *_feature_aliases(task), *points.columns[len(task.features) :]
    )
    return renamed.withColumn("key", F.xxhash64(*_feature_aliases(task), "class_no"))


def _iter_numpy_arrays(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (entry.values.to_numpy() for entry in column)


def _fit_tree_batch(
    thinning: Thinning,
    n_classes: int,
    n_trees: int,
    mtrys: Sequence[int],
    parcels: pa.Table,
) -> pa.Table:
    """Fit a grove on its sample, returning one row per `mtry`."""
    resample = parcels["resample"][0].as_py()
    grove_id = parcels["sample"][0].as_py()
    sample = thinning.unpack(parcels)
    rng = np.random.default_rng([thinning.seed, resample, grove_id])
    remaining_trees = n_trees - grove_id * TREES_PER_GROVE
    weights = sample["weight"]
    values = sample["values"]
    bags = rng.multinomial(
        weights.sum(), weights / weights.sum(), min(remaining_trees, TREES_PER_GROVE)
    )
    membership = sample["key"].copy(), 2 ** np.arange(len(bags)) @ (bags > 0)
    builder = TreeBuilder(values[:, :-1], values[:, -1].astype(np.int64), n_classes)
    rows = [
        (resample, mtry, grove_id, *builder.grow(bags, mtry, rng), *membership)
        for mtry in mtrys
    ]
    dtypes = [pa.int64()] * 3 + [
        *map(pa.list_, (pa.int32(), pa.float64(), pa.int32(), pa.int64(), pa.int16()))
    ]
    columns = [
        pa.array(values).cast(dtype) for values, dtype in zip(zip(*rows), dtypes)
    ]
    return pa.table(
        columns, ["resample", "mtry", "grove", *TreeBatch._fields, "keys", "bags"]
    )


def _judge_in_turn(
    features: Sequence[str],
    n_classes: int,
    mtrys: Sequence[int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield confusion counts from a stream of groves and out-of-bag rows sorted by resample."""
    chunks = (
        batch.filter(pc.equal(batch["resample"], resample_id))
        for batch in batches
        for resample_id in batch["resample"].unique()
    )
    for resample, resample_chunks in groupby(
        chunks, lambda chunk: chunk["resample"][0].as_py()
    ):
        forests, oob_arrays = defaultdict(list), []
        for chunk in resample_chunks:
            trees, rows = chunk.filter(chunk["mtry"].is_valid()), chunk.filter(
                chunk["mtry"].is_null()
            )
            for mtry, *arrays in zip(
                trees["mtry"].to_pylist(),
                *(_iter_numpy_arrays(trees[name]) for name in TreeBatch._fields),
            ):
                forests[mtry].append(TreeBatch(*arrays))
            oob_arrays.append(
                (
                    columns_to_matrix(rows, features),
                    rows["class_no"].to_numpy(),
                    rows["n"].to_numpy(),
                )
            )
        points, actual, n_rows = map(np.concatenate, zip(*oob_arrays))
        predicted = np.column_stack(
            [
                majority_vote_by_region(forests[mtry], points, n_classes)
                for mtry in mtrys
            ]
        )
        yield from compute_confusion_counts(
            resample, mtrys, predicted, actual, n_rows, n_classes
        ).to_batches()


def _make_vote_counter(
    groves: list[_BaggedTreeBatch], n_classes: int
) -> Callable[..., pa.Array]:
    def count_votes(
        features: pa.Array, keys: pa.Array, previous_votes: pa.Array
    ) -> pa.Array:
        points = (
            features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
        )
        votes = previous_votes.flatten().to_numpy().copy()
        for grove in groves:
            tree_idx, row_idx = grove.out_of_bag(keys.to_numpy())
            votes += np.bincount(
                row_idx * n_classes + grove.trees.classify(points, tree_idx, row_idx),
                minlength=len(votes),
            )
        return pa.ListArray.from_arrays(np.arange(len(points) + 1) * n_classes, votes)

    return count_votes


def _make_bitset_vote_counter(
    groves: list[_BaggedTreeBatch], task: ClassificationTask
) -> Callable[..., Iterator[pa.Array]]:
    """Like `_make_vote_counter`, but every tree votes on every row, so nearby rows can share a traversal."""
    n_features = len(task.features)
    n_classes = len(task.classes)
    traversal = BitsetTraversal.of([grove.trees for grove in groves], n_features)
    batch_size = ROWS_PER_POLL

    def count_votes(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for first_batch in batches:
            features, _, previous_votes = map(
                pa.concat_arrays,
                zip(first_batch, *islice(batches, batch_size // len(first_batch[0]))),
            )
            points = (
                features.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, n_features)
            )
            votes = (
                previous_votes.flatten().to_numpy()
                + traversal.votes(points, n_classes).ravel()
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(points) + 1) * n_classes, votes
            )

    return count_votes


def _permutation_importance_counts(
    block: pa.Table, groves: list[_BaggedTreeBatch], features: Sequence[str], seed: int
) -> pa.Table:
    block = block.sort_by("key")
    points = columns_to_matrix(block, features)
    labels = block["class_no"].to_numpy()
    counts = [np.zeros((5, 0), np.int64)]
    for grove in groves:
        rng = np.random.default_rng([seed, block["block"][0].as_py(), grove.number])
        tree_idx, row_idx = grove.out_of_bag(block["key"].to_numpy())
        tree_ids = grove.number * TREES_PER_GROVE + np.arange(grove.trees.n_trees)
        is_correct = grove.trees.classify(points, tree_idx, row_idx) == labels[row_idx]
        for feature in range(len(features)):
            permuted = points[row_idx]
            permuted[:, feature] = permuted[
                np.argsort(tree_idx + rng.random(len(tree_idx)) / 2), feature
            ]
            is_correct_permuted = (
                grove.trees.classify(permuted, tree_idx, np.arange(len(row_idx)))
                == labels[row_idx]
            )
            tree_counts = (
                np.bincount(idx, minlength=len(tree_ids))
                for idx in (
                    tree_idx,
                    tree_idx[is_correct],
                    tree_idx[is_correct_permuted],
                )
            )
            counts.append(
                np.stack([tree_ids, np.full(len(tree_ids), feature), *tree_counts])
            )
    return pa.table(
        list(np.concatenate(counts, axis=1)),
        ["tree", "feature", "n", "n_right", "n_still_right"],
    )

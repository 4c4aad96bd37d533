"""Unpruned Gini decision trees, trained on one sample per tree batch. `forest` assigns the batches to tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import iand
from typing import NamedTuple

import numpy as np

from stratafit.functions.arrays import (
    counts_to_offsets,
    partition_by_proximity,
    concat_ranges,
)

STEPS_PER_STRIDE = 4
# A tree batch's bitmask size is quadratic in its leaf count. Above this limit, fall back to tree traversal.
MAX_MASK_BYTES = 2**21
POINTS_PER_LOOKUP = 1024
# For scoring large inputs: the maximum points per region and the approximate leaves per bitmask.
POINTS_PER_AREA = 2**15
LEAVES_PER_MASK = 2048
POINTS_PER_SET = 512


class TreeBatch(NamedTuple):
    """A small batch of trees stored in shared arrays, with nodes in level order (roots first).

    Points at or below `threshold` go to the left child at `target`; all others go to `target + 1`.
    For a leaf, `feature` is -1 and `target` is the predicted class.
    """

    feature: np.ndarray
    threshold: np.ndarray
    target: np.ndarray

    @property
    def n_trees(self) -> int:
        """The number of trees in the batch."""
        return len(self.feature) - 2 * np.count_nonzero(self.feature >= 0)

    def classify(
        self, points: np.ndarray, tree: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        """Return the predicted class for each (tree, row) pair, where `row` indexes `points`.

        Filtering out pairs that have reached a leaf costs more than a traversal step, so it runs
        only every `STEPS_PER_STRIDE` steps. In between, leaves point to themselves.
        """
        is_internal = self.feature >= 0
        feature = (self.feature * is_internal).astype(np.intp)
        threshold = np.where(is_internal, self.threshold, np.inf)
        next_node = np.where(is_internal, self.target, np.arange(len(is_internal)))
        values = points.ravel()
        leaves = np.empty(len(tree), np.intp)
        active = np.arange(len(tree))
        node, row_offset = tree, row * points.shape[1]
        while len(active):
            for _ in range(STEPS_PER_STRIDE):
                goes_right = values.take(
                    row_offset + feature.take(node)
                ) > threshold.take(node)
                node = next_node.take(node)
                node += goes_right
            leaves[active] = node
            internal_idx = np.flatnonzero(is_internal.take(node))
            active = active.take(internal_idx)
            node = node.take(internal_idx)
            row_offset = row_offset.take(internal_idx)
        return self.target.take(leaves).astype(np.intp)

    def boxes(self, n_features: int) -> np.ndarray:
        """Return each node's bounding box as an exclusive lower and inclusive upper bound per feature."""
        boxes = np.tile([-np.inf, np.inf], (len(self.feature), n_features, 1))
        level = np.arange(self.n_trees)
        while len(level := level[self.feature[level] >= 0]):
            left = self.target[level]
            axis = self.feature[level]
            boxes[left] = boxes[left + 1] = boxes[level]
            boxes[left, axis, 1] = boxes[left + 1, axis, 0] = self.threshold[level]
            level = np.concatenate([left, left + 1])
        return boxes

    def votes(self, points: np.ndarray, n_classes: int) -> np.ndarray:
        """Count the tree votes for each point and class."""
        tree, row = np.indices((self.n_trees, len(points))).reshape(2, -1)
        counts = np.bincount(
            row * n_classes + self.classify(points, tree, row),
            minlength=len(points) * n_classes,
        )
        return counts.reshape(-1, n_classes)


class BitsetTraversal(NamedTuple):
    """Traverses trees with groups of nearby points, encoded as bitsets that each node splits in two.

    A node's `cut` is an index into the distinct `thresholds`, concatenated in feature order.
    For a leaf, `cut` is -1. `target` has the same meaning as in `TreeBatch`.
    """

    roots: np.ndarray
    cut: np.ndarray
    target: np.ndarray
    thresholds: list[np.ndarray]

    @classmethod
    def of(cls, batches: Sequence[TreeBatch], n_features: int) -> BitsetTraversal:
        """Build a traversal from one or more tree batches."""
        offsets = counts_to_offsets([len(batch.feature) for batch in batches])
        feature, threshold, target = map(np.concatenate, zip(*batches))
        target = (
            target + (feature >= 0) * offsets[:-1].repeat(np.diff(offsets))
        ).astype(np.int32)
        split_idx = np.full(len(feature), -1, np.int32)
        thresholds = []
        for axis in range(n_features):
            values, value_idx = np.unique(
                threshold[feature == axis], return_inverse=True
            )
            split_idx[feature == axis] = sum(map(len, thresholds)) + value_idx
            thresholds.append(values)
        return cls(
            concat_ranges([batch.n_trees for batch in batches], offsets[:-1]),
            split_idx,
            target,
            thresholds,
        )

    def votes(self, points: np.ndarray, n_classes: int) -> np.ndarray:
        """Count the tree votes for each point and class."""
        points, votes = np.nan_to_num(points, nan=np.finfo(float).min), np.zeros(
            (len(points), n_classes), np.int64
        )
        for rows in partition_by_proximity(points, POINTS_PER_SET):
            classes, bitsets = self._ballots(points[rows])
            for class_no in range(1, n_classes):
                bits = np.unpackbits(
                    bitsets[classes == class_no].view(np.uint8),
                    axis=1,
                    count=len(rows),
                    bitorder="little",
                )
                votes[rows, class_no] = bits.sum(
                    axis=0, dtype=np.min_scalar_type(len(self.roots))
                )
        votes[:, 0] = len(self.roots) - votes.sum(axis=1)
        return votes

    def _left_sets(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return prefix bitsets of the points sorted by each feature, and the index of each split's left bitset."""
        order = points.T.argsort(axis=1)
        bitsets = np.zeros(
            (len(order), len(points) + 1, -(-len(points) // 64)), np.uint64
        )
        axis, rank = np.indices(order.shape, sparse=True)
        bitsets.view(np.uint8)[axis, rank + 1, order // 8] = 1 << order % 8
        bitsets = bitsets.cumsum(axis=1).reshape(-1, bitsets.shape[-1])
        n_splits = [
            np.diff(
                np.searchsorted(thresholds, values[rows]),
                prepend=0,
                append=len(thresholds),
            )
            for thresholds, values, rows in zip(self.thresholds, points.T, order)
        ]
        return bitsets, np.arange(
            len(bitsets), dtype=np.min_scalar_type(len(bitsets))
        ).repeat(np.concatenate(n_splits))

    def _ballots(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class and point bitset for each (tree, predicted class) pair, excluding class 0."""
        left_bitsets, split_to_bitset = self._left_sets(points)
        node = self.roots
        tree = np.arange(len(self.roots))
        bitsets = left_bitsets[-1:].repeat(len(self.roots), axis=0)
        vote_keys, leaf_bitsets = [], []
        while len(node):
            split_idx = self.cut.take(node)
            target = self.target.take(node)
            is_reached = reduce(np.bitwise_or, bitsets.T) > 0
            leaf_idx = np.flatnonzero(is_reached & (split_idx < 0) & (target > 0))
            internal_idx = np.flatnonzero(is_reached & (split_idx >= 0))
            vote_keys.append(target[leaf_idx] * len(self.roots) + tree[leaf_idx])
            leaf_bitsets.append(bitsets.take(leaf_idx, axis=0))
            parents = np.tile(internal_idx, 2)
            node = target.take(parents)
            tree = tree.take(parents)
            bitsets = bitsets.take(parents, axis=0)
            node[len(internal_idx) :] += 1
            bitsets[: len(internal_idx)] &= left_bitsets.take(
                split_to_bitset.take(split_idx[internal_idx]), axis=0
            )
            bitsets[len(internal_idx) :] ^= bitsets[: len(internal_idx)]
        vote_keys = np.concatenate(vote_keys)
        order = vote_keys.argsort()
        starts = np.flatnonzero(np.diff(vote_keys[order], prepend=-1))
        bitsets = np.bitwise_or.reduceat(
            np.concatenate(leaf_bitsets).take(order, axis=0), starts
        )
        return vote_keys[order[starts]] // len(self.roots), bitsets


class RankedPoints(NamedTuple):
    """Each feature's `values` in ascending order, and each point's `rank` in that order."""

    values: np.ndarray
    rank: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> RankedPoints:
        """Sort finite points by each feature."""
        order = points.T.argsort(axis=1)
        rank = np.empty(points.shape[::-1], np.intp)
        np.put_along_axis(rank, order, np.arange(len(points)), axis=1)
        return cls(np.take_along_axis(points.T, order, axis=1), rank)


class Leaves(NamedTuple):
    """Leaf nodes ordered by tree batch index (`grove`), with their class (`target`) and per-feature bounds."""

    grove: np.ndarray
    target: np.ndarray
    above: np.ndarray
    up_to: np.ndarray

    @classmethod
    def of(cls, batches: Sequence[TreeBatch], n_features: int) -> Leaves:
        """Extract all leaves from one or more tree batches."""
        parts = []
        for batch_idx, batch in enumerate(batches):
            leaves = np.flatnonzero(batch.feature < 0)
            parts.append(
                (
                    np.full(len(leaves), batch_idx),
                    batch.target[leaves],
                    *batch.boxes(n_features)[leaves].T,
                )
            )
        return cls(
            *(
                np.ascontiguousarray(np.concatenate(columns, axis=-1))
                for columns in zip(*parts)
            )
        )

    def take(self, indices: np.ndarray) -> Leaves:
        """Return the leaves at the given indices."""
        return Leaves(*(column.take(indices, axis=-1) for column in self))

    def divide(
        self, points: np.ndarray, rows: np.ndarray
    ) -> list[tuple[np.ndarray, Leaves]]:
        """Split `rows` at the feature median crossing the fewest leaves; return each half with its reachable leaves."""
        medians = np.median(
            points[rows[:: len(rows) // POINTS_PER_LOOKUP + 1]], axis=0
        )[:, None]
        axis = np.count_nonzero(
            (self.above < medians) & (medians <= self.up_to), axis=1
        ).argmin()
        values, regions = points[rows, axis], []
        for half in np.split(values.argpartition(len(rows) // 2), [len(rows) // 2]):
            is_reachable = (self.above[axis] < values[half].max()) & (
                values[half].min() <= self.up_to[axis]
            )
            regions.append((rows[half], self.take(np.flatnonzero(is_reachable))))
        return regions


class LeafBitmaskPredictor(NamedTuple):
    """Computes a tree batch's votes with bitmask lookups, regardless of tree depth.

    Each leaf is a bounding box and is assigned one bit. For each feature and each bin between its `thresholds`,
    `masks` holds the bits of the boxes that cover the bin. ANDing a point's masks across features gives the
    leaves that contain it. Bits are grouped by class, and `words` maps each 64-bit word to its class. The class
    with the most leaves (`rest`) has no bits and receives the remaining votes.
    """

    n_trees: int
    thresholds: list[np.ndarray]
    masks: list[np.ndarray]
    words: np.ndarray
    rest: int

    @classmethod
    def of(
        cls, batch: TreeBatch, n_features: int, n_classes: int
    ) -> LeafBitmaskPredictor | TreeBatch:
        """Build a predictor for the tree batch, or return the batch itself if the masks would be too large."""
        return (
            cls.of_leaves(Leaves.of([batch], n_features), batch.n_trees, n_classes)
            or batch
        )

    @classmethod
    def of_leaves(
        cls, leaves: Leaves, n_trees: int, n_classes: int
    ) -> LeafBitmaskPredictor | None:
        """Build a predictor for points that reach only these leaves, or return None if the masks would be too large."""
        leaf_counts = np.bincount(leaves.target, minlength=n_classes)
        default_class = int(leaf_counts.argmax())
        leaf_counts[default_class] = 0
        n_words = -(-leaf_counts // 64)
        if 8 * n_words.sum() * len(leaves.target) > MAX_MASK_BYTES:
            return None
        order = leaves.target.argsort(kind="stable")
        leaves = leaves.take(order[leaves.target[order] != default_class])
        word, shift = np.divmod(
            concat_ranges(leaf_counts, 64 * counts_to_offsets(n_words)[:-1]), 64
        )
        bit = np.uint64(1) << shift.astype(np.uint64)
        thresholds = []
        masks = []
        for lower, upper in zip(leaves.above, leaves.up_to):
            bin_edges, edge_idx = np.unique(
                np.concatenate([lower, upper]), return_inverse=True
            )
            # Difference array: add each leaf's bit at its lower bound and subtract it at its upper bound.
            deltas = np.zeros((len(bin_edges) + 1, n_words.sum()), np.uint64)
            np.add.at(
                deltas.ravel(),
                (edge_idx + 1) * n_words.sum() + np.tile(word, 2),
                np.concatenate([bit, -bit]),
            )
            thresholds.append(bin_edges)
            masks.append(deltas.cumsum(axis=0, out=deltas))
        return cls(
            n_trees,
            thresholds,
            masks,
            np.eye(n_classes, dtype=np.float32).repeat(n_words, axis=0),
            default_class,
        )

    def votes(self, points: RankedPoints, rows: np.ndarray) -> np.ndarray:
        """Count the tree votes per class for the given rows of `points`."""
        bins = []
        for bin_edges, values, rank in zip(self.thresholds, *points):
            bin_counts = np.diff(
                np.searchsorted(values, bin_edges, "right"),
                prepend=0,
                append=len(values),
            )
            bins.append(
                np.arange(len(bin_counts)).repeat(bin_counts).take(rank.take(rows))
            )
        votes = np.empty((len(rows), self.words.shape[1]), np.int64)
        for start in range(0, len(rows), POINTS_PER_LOOKUP):
            chunk = slice(start, start + POINTS_PER_LOOKUP)
            leaf_bits = reduce(
                iand,
                (
                    mask.take(bin_idx[chunk], axis=0)
                    for mask, bin_idx in zip(self.masks, bins)
                ),
            )
            votes[chunk] = np.bitwise_count(leaf_bits).astype(np.float32) @ self.words
        votes[:, self.rest] = self.n_trees - sum(votes.T)
        return votes


def majority_vote(
    predictors: Sequence[TreeBatch | LeafBitmaskPredictor],
    points: np.ndarray,
    n_classes: int,
) -> np.ndarray:
    """Return the class with the most votes for each point, stopping early once the remaining trees cannot change it."""
    votes = np.zeros((len(points), n_classes), np.int64)
    undecided = np.arange(len(points))
    predictions = np.zeros(len(points), np.intp)
    ranked = RankedPoints.of(points)
    n_trees = n_remaining = sum(predictor.n_trees for predictor in predictors)
    for predictor in predictors:
        has_masks = isinstance(predictor, LeafBitmaskPredictor)
        votes += (
            predictor.votes(ranked, undecided)
            if has_masks
            else predictor.votes(points[undecided], n_classes)
        )
        n_remaining -= predictor.n_trees
        if 2 * n_remaining < n_trees:
            predictions[undecided], top_two = (
                votes.argmax(axis=1),
                np.sort(votes, axis=1)[:, -2:],
            )
            is_undecided = top_two[:, -1] - top_two[:, 0] <= n_remaining
            votes = votes[is_undecided]
            undecided = undecided[is_undecided]
    return predictions


def majority_vote_by_region(
    batches: Sequence[TreeBatch], points: np.ndarray, n_classes: int
) -> np.ndarray:
    """Run `majority_vote` on many finite points by region, using all trees but only each region's reachable leaves."""
    predictions = np.zeros(len(points), np.intp)
    n_trees = [batch.n_trees for batch in batches]
    pending = (
        [(np.arange(len(points)), Leaves.of(batches, points.shape[1]))]
        if batches
        else []
    )
    while pending:
        rows, leaves = pending.pop()
        if len(rows) > POINTS_PER_AREA:
            pending += leaves.divide(points, rows)
            continue
        bounds = np.searchsorted(leaves.grove, np.arange(len(batches) + 1))
        predictors = []
        group_starts = np.flatnonzero(
            np.diff(bounds[:-1] // LEAVES_PER_MASK, prepend=-1)
        )
        for start, end in pairwise([*group_starts, len(batches)]):
            group_leaves = leaves.take(np.arange(bounds[start], bounds[end]))
            mask_predictor = LeafBitmaskPredictor.of_leaves(
                group_leaves, sum(n_trees[start:end]), n_classes
            )
            predictors += [mask_predictor] if mask_predictor else batches[start:end]
        predictions[rows] = majority_vote(predictors, points[rows], n_classes)
    return predictions


class _TreeLevel(NamedTuple):
    """The nodes at one depth: each point's `row` and `node`, and each node's `tree` and class `weights`."""

    row: np.ndarray
    node: np.ndarray
    tree: np.ndarray
    weights: np.ndarray

    def only(self, node_mask: np.ndarray) -> _TreeLevel:
        """Filter to the nodes selected by `node_mask` and reindex them from 0."""
        if node_mask.all():
            return self
        point_idx = np.flatnonzero(node_mask[self.node])
        node = (node_mask.cumsum() - 1)[self.node[point_idx]]
        return _TreeLevel(
            self.row[point_idx], node, self.tree[node_mask], self.weights[:, node_mask]
        )


class TreeBuilder:
    """Grows trees on weighted samples of a fixed set of points, splitting all nodes of a level at once.

    The points are presorted by each feature. A *slot* is an index into the concatenated sort orders,
    so ordering a node's points by a feature only requires sorting their slots.
    """

    def __init__(self, points: np.ndarray, classes: np.ndarray, n_classes: int):
        self._n_points, self._n_features = points.shape
        order = points.T.argsort(axis=1, kind="stable")
        slot_offsets = self._n_points * np.arange(self._n_features)[:, None]
        self._slot_of = (slot_offsets + order.argsort(axis=1)).astype(np.uint32)
        self._row_at = order.ravel()
        self._value_at = np.sort(points.T, axis=1).ravel()
        class_at = classes[self._row_at]
        self._is_class_at = class_at == np.arange(n_classes)[:, None]

        # The best split never falls inside a single-class run. Tied values with mixed classes are not merged into runs.
        value_id = np.cumsum(np.diff(self._value_at, prepend=np.nan) != 0)
        mixed_ids = value_id[1:][(np.diff(value_id) == 0) & (np.diff(class_at) != 0)]
        self._run_at = np.where(
            np.isin(value_id, mixed_ids), -1 - np.arange(len(class_at)), class_at
        ).astype(np.int32)

    def grow(
        self, bag_weights: np.ndarray, mtry: int, rng: np.random.Generator
    ) -> TreeBatch:
        """Grow one tree per row of `bag_weights`, until no leaf can be split any further."""
        tree, row = np.nonzero(bag_weights)
        is_class = self._is_class_at[:, self._slot_of[0]]
        level = _TreeLevel(
            row,
            tree,
            np.arange(len(bag_weights)),
            is_class @ bag_weights.T.astype(float),
        )
        n_nodes, parts = 0, []
        while width := len(level.tree):
            feature = np.full(width, -1)
            threshold = np.zeros(width)
            majority_class = level.weights.argmax(axis=0)
            is_impure = np.count_nonzero(level.weights, axis=0) > 1
            level = level.only(is_impure)
            if is_impure.any():
                candidate_features = rng.random(
                    (self._n_features, len(level.tree))
                ).argsort(axis=0)[:mtry]
                last_slot, threshold[is_impure], left_weights = self._best_cuts(
                    level, candidate_features, bag_weights
                )
                feature[is_impure], has_split = (
                    last_slot // self._n_points,
                    last_slot >= 0,
                )
                level = self._children(
                    level.only(has_split),
                    last_slot[has_split],
                    left_weights[:, has_split],
                )
            n_nodes += width
            left_child = n_nodes + 2 * (np.cumsum(feature >= 0) - 1)
            parts.append(
                (feature, threshold, np.where(feature >= 0, left_child, majority_class))
            )
        return TreeBatch(*map(np.concatenate, zip(*parts)))

    def _best_cuts(
        self, level: _TreeLevel, candidate_features: np.ndarray, bag_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each node's best split among its candidate features.

        Returns the last slot of the left child (-1 if all candidate features are constant), the threshold
        and the left child's class weights.
        """
        n_runs, last_slot, next_slot, left = self._runs(
            level, candidate_features, bag_weights
        )
        starts = n_runs.cumsum() - n_runs
        totals = np.tile(level.weights, len(candidate_features))
        left[:, starts[1:]] -= totals[:, :-1]
        left = left.cumsum(axis=1)
        right = totals.repeat(n_runs, axis=1) - left
        purity = sum(
            np.einsum("cr,cr->r", side, side) / np.maximum(side.sum(axis=0), 1)
            for side in (left, right)
        )
        purity *= self._value_at.take(last_slot) < self._value_at.take(next_slot)
        purity[starts + n_runs - 1] = 0

        max_purity = np.maximum.reduceat(purity, starts)
        width = len(level.tree)
        best_idx = max_purity.reshape(-1, width).argmax(axis=0) * width + np.arange(
            width
        )
        max_positions = np.flatnonzero(purity == max_purity.repeat(n_runs))
        split = max_positions[np.searchsorted(max_positions, starts[best_idx])]
        lower = self._value_at[last_slot[split]]
        upper = self._value_at[next_slot[split]]
        midpoint = lower / 2 + upper / 2
        return (
            np.where(max_purity[best_idx] > 0, last_slot[split], -1),
            np.where(midpoint < upper, midpoint, lower),
            left[:, split],
        )

    def _runs(
        self, level: _TreeLevel, candidate_features: np.ndarray, bag_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sort each node's points by each candidate feature and aggregate them into single-class runs.

        Returns the number of runs per candidate feature and node, followed by each run's last slot,
        next slot and class weights.
        """
        node_sizes = np.bincount(level.node)
        slot_bits = self._slot_of.size.bit_length()
        sort_keys = self._slots(candidate_features, level) | (
            level.node << slot_bits
        ).astype(np.min_scalar_type(len(node_sizes) << slot_bits))
        sort_keys.sort(axis=1)
        slot = (sort_keys & (2**slot_bits - 1)).astype(np.intp)
        point_weights = bag_weights.take(
            self._row_at.take(slot) + (level.tree * self._n_points).repeat(node_sizes)
        )

        node_ends = np.tile(node_sizes, len(candidate_features)).cumsum() - 1
        is_run_end = np.diff(self._run_at.take(slot).ravel(), append=np.int32(0)) != 0
        is_run_end[node_ends] = True
        run_ends = np.flatnonzero(is_run_end)
        last_slot = slot.take(run_ends)
        next_slot = slot.take(run_ends + 1, mode="clip")
        run_weights = self._is_class_at.take(last_slot, axis=1) * np.diff(
            point_weights.cumsum()[run_ends], prepend=0.0
        )
        return (
            np.diff(np.searchsorted(run_ends, node_ends), prepend=-1),
            last_slot,
            next_slot,
            run_weights,
        )

    def _children(
        self, level: _TreeLevel, last_slot: np.ndarray, left_weights: np.ndarray
    ) -> _TreeLevel:
        goes_right = (
            self._slots(last_slot // self._n_points, level) > last_slot[level.node]
        )
        weights = np.stack(
            [left_weights, level.weights - left_weights], axis=2
        ).reshape(len(left_weights), -1)
        return _TreeLevel(
            level.row, 2 * level.node + goes_right, level.tree.repeat(2), weights
        )

    def _slots(self, features: np.ndarray, level: _TreeLevel) -> np.ndarray:
        """Return each point's slots for the features selected at its node."""
        return self._slot_of.take(
            (features * self._n_points).take(level.node, axis=-1) + level.row
        )

"""NumPy routines for regression trees on binned features: row routing, histogram building and split finding.

The module is pickled by value for executors and therefore imports nothing else from this package.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# A tree is a list of (leaf, feature, threshold bin) splits. Split k moves rows above the threshold to new leaf k + 1.
Split = tuple[int, int, int]
Tree = list[Split]

# Number of cells aggregated per call, chosen so that the arrays fit in the CPU cache.
_CHUNK_CELLS = 2**15
# Minimum rows per cell when aggregating trees together, since every cell must then be mapped back to each tree.
_MIN_ROWS_PER_CELL = 2
# Up to this many edges, comparing a column with every edge is faster than a binary search per value.
_MAX_COMPARED_EDGES = 63


def compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> list[float]:
    """Return midpoint edges for bins of roughly equal weight, or one bin per distinct value if ``max_bins`` allows."""
    distinct, inverse = np.unique(values.astype(float), return_inverse=True)
    cum_weights, bin_ends = np.cumsum(np.bincount(inverse, weights)), list(
        range(len(distinct) - 1)
    )
    if len(distinct) > max_bins:
        bin_ends, start, binned_weight = [], 0, 0.0
        while len(bin_ends) < max_bins - 1 and start < len(distinct) - 1:
            target_weight = binned_weight + (cum_weights[-1] - binned_weight) / (
                max_bins - len(bin_ends)
            )
            bin_ends.append(
                start + np.abs(cum_weights[start:-1] - target_weight).argmin()
            )
            start = bin_ends[-1] + 1
            binned_weight = cum_weights[bin_ends[-1]]
    return [float(distinct[end] + distinct[end + 1]) / 2 for end in bin_ends]


def to_bins(values: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Convert a (row, feature) array of values to a (feature, row) array of bin indices."""
    bins = np.empty((len(edges), len(values)), get_bin_dtype(edges))
    for feature_edges, column, feature_bins in zip(edges, values.T, bins, strict=True):
        if len(feature_edges) > _MAX_COMPARED_EDGES:
            feature_bins[:] = np.searchsorted(feature_edges, column)
        else:
            edge_ge_value = np.array(feature_edges, float)[:, None] >= column.astype(
                float
            )
            feature_bins[:] = len(feature_edges) - edge_ge_value.view(np.uint8).sum(
                axis=0, dtype=np.uint8
            )
    return bins


def get_bin_dtype(edges: Sequence[Sequence[float]]) -> np.dtype:
    """Return the smallest dtype that holds every bin index."""
    return np.min_scalar_type(max(map(len, edges)))


def assign_leaves(bins: Sequence[np.ndarray], tree: Sequence[Split]) -> np.ndarray:
    """Return the leaf index of each row."""
    return _route_rows(
        bins, tree, np.arange(len(tree) + 1, dtype=np.min_scalar_type(len(tree)))
    )


def assign_leaf_slots(
    bins: Sequence[np.ndarray], tree: Sequence[Split], wanted: Sequence[int]
) -> np.ndarray:
    """Return each row's slot: the 1-based position of its leaf in ``wanted``, or 0 for any other leaf."""
    slots = np.zeros(len(tree) + 1, np.min_scalar_type(len(wanted)))
    slots[list(wanted)] = np.arange(1, len(wanted) + 1)
    return _route_rows(bins, tree, slots)


def _route_rows(
    bins: Sequence[np.ndarray], tree: Sequence[Split], leaf_ids: np.ndarray
) -> np.ndarray:
    """Return the ``leaf_ids`` entry for each row's leaf, selecting between each split's children in reverse order."""
    subtree_ids = list(leaf_ids)
    for leaf, feature, threshold in reversed(tree):
        left, right = subtree_ids[leaf], subtree_ids.pop()
        subtree_ids[leaf] = left ^ (
            (bins[feature] > threshold).view(np.uint8) * (left ^ right)
        )
    return subtree_ids[0] if tree else np.full(len(bins[0]), subtree_ids[0])


def compute_histogram_indices(bins: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each row's indices into a flattened (feature, bin) histogram."""
    offsets = (
        np.arange(len(bins), dtype=np.min_scalar_type(len(bins) * n_bins)) * n_bins
    )
    return np.add(bins.T, offsets, order="C")


def tree_histograms(
    cells: np.ndarray, slots: np.ndarray, n_slots: int, weights: np.ndarray, n_bins: int
) -> np.ndarray:
    """Build one tree's histograms, with axes slot, weight type, feature and bin."""
    rows = np.flatnonzero(slots > 0)
    n_features = cells.shape[1]
    n_cells = n_features * n_bins
    chunk_size = _CHUNK_CELLS // n_features + 1
    sums = np.zeros((len(weights), n_slots * n_cells))
    for start in range(0, len(rows), chunk_size):
        chunk = rows[start : start + chunk_size]
        indices = cells.take(chunk, axis=0).astype(np.intp)
        indices += (slots.take(chunk).astype(np.intp)[:, None] - 1) * n_cells
        for total, weight in zip(sums, weights):
            total += np.bincount(
                indices.ravel(), weight.take(chunk).repeat(n_features), len(total)
            )
    return sums.reshape(len(weights), n_slots, n_features, n_bins).swapaxes(0, 1)


def _group_slot_patterns(
    slots: Sequence[np.ndarray], n_slots: Sequence[int], max_patterns: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group consecutive trees while their rows have at most ``max_patterns`` distinct slot combinations (patterns).

    For each group, yield every row's pattern ID (0 if it is in no slot) and a (slot, pattern) membership matrix.
    """
    dtype = np.min_scalar_type(max(max_patterns, max(n_slots) + 1) * (max(n_slots) + 1))
    patterns = np.zeros(len(slots[0]), dtype)
    membership = np.zeros((0, 1), bool)
    for tree_slots, n_tree_slots in zip(slots, n_slots, strict=True):
        combined = patterns * (n_tree_slots + 1) + tree_slots
        codes = np.arange(membership.shape[1] * (n_tree_slots + 1))
        if len(codes) > max_patterns and len(membership):
            combined = combined.astype(np.intp)
            observed = codes == 0
            observed[combined] = True
            if np.count_nonzero(observed) > max_patterns:
                yield patterns, membership
                combined = tree_slots.astype(dtype)
                codes = codes[: n_tree_slots + 1]
                membership = membership[:0]
            else:
                combined = (observed.cumsum(dtype=dtype) - 1).take(combined)
                codes = codes[observed]
        prev_pattern, slot = np.divmod(codes, n_tree_slots + 1)
        patterns = combined
        membership = np.vstack(
            [
                membership[:, prev_pattern],
                slot == np.arange(1, n_tree_slots + 1)[:, None],
            ]
        )
    yield patterns, membership


def forest_histograms(
    bins: Sequence[np.ndarray],
    slots: Sequence[np.ndarray],
    n_slots: Sequence[int],
    weights: np.ndarray,
    n_bins: int,
) -> list[np.ndarray]:
    """Compute :func:`tree_histograms` for several trees that share the same row weights.

    Rows with the same slot pattern across a group of trees are aggregated once for the whole group. Each slot's
    histogram is then the sum over the patterns that belong to it.
    """
    group_hists = []
    max_patterns = min(_CHUNK_CELLS, len(bins[0]) // _MIN_ROWS_PER_CELL) // n_bins
    for patterns, membership in _group_slot_patterns(slots, n_slots, max_patterns):
        columns = bins
        group_weights = weights
        indicators = membership.astype(float)
        # Filtering rows costs about half as much as aggregating them.
        if 3 * np.count_nonzero(patterns) < 2 * len(patterns):
            rows = np.flatnonzero(patterns > 0)
            columns = (column.take(rows, mode="wrap") for column in bins)
            patterns = patterns.take(rows)
            group_weights = weights.take(rows, axis=1)
        n_cells = membership.shape[1] * n_bins
        sums = np.empty((len(membership), len(weights), len(bins), n_bins))
        offsets = patterns.astype(np.min_scalar_type(n_cells)) * n_bins
        indices = np.empty(len(patterns), np.intp)
        for feature, column in enumerate(columns):
            indices[:] = offsets + column
            for weight_index, weight in enumerate(group_weights):
                sums[:, weight_index, feature] = indicators @ np.bincount(
                    indices, weight, n_cells
                ).reshape(-1, n_bins)
        group_hists.append(sums)
    return np.split(np.concatenate(group_hists), np.cumsum(n_slots)[:-1])


def _compute_split_gains(histograms: np.ndarray, min_rows: int) -> np.ndarray:
    """Return the gain of splitting after each bin. Histogram axes are feature, (row count, gradient sum) and bin."""
    left = np.ascontiguousarray(histograms.transpose(2, 1, 0))
    for previous, current in zip(left, left[1:]):
        current += previous
    (n_left, sum_left), (n_right, sum_right) = left.swapaxes(0, 1), (
        left[-1] - left
    ).swapaxes(0, 1)
    with np.errstate(all="ignore"):
        mean_left = sum_left / n_left
        mean_right = sum_right / n_right
        mean_diff = np.abs(mean_left - mean_right)
        is_valid_split = (np.minimum(n_left, n_right) >= max(min_rows, 1)) & (
            mean_diff > 1e-9 * np.abs(mean_left)
        )
        return np.where(
            is_valid_split, mean_diff**2 * n_left * n_right / (n_left + n_right), 0
        ).T


def find_best_splits(
    histograms: np.ndarray, feature_mask: np.ndarray, min_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each leaf's best split by squared error: gain, feature, threshold bin, and left and right row counts.

    ``histograms`` has axes leaf, (row count, gradient sum), feature and bin. A leaf with no valid split has gain 0.
    Only features enabled for a leaf in ``feature_mask`` are searched, in chunks that fit in the CPU cache.
    """
    n_bins = histograms.shape[3]
    candidates = np.argwhere(feature_mask)
    gains = np.zeros((*feature_mask.shape, n_bins))
    chunk_size = _CHUNK_CELLS // (2 * n_bins) + 1
    for start in range(0, len(candidates), chunk_size):
        leaf, feature = candidates[start : start + chunk_size].T
        gains[leaf, feature] = _compute_split_gains(
            histograms[leaf, :, feature], min_rows
        )
    # For reproducibility, treat gains within the floating-point noise of distributed sums as tied and pick the first.
    gains = gains.reshape(len(gains), -1)
    leaf = np.arange(len(gains))
    best = (gains >= gains.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
    feature, threshold = np.divmod(best, n_bins)
    cum_counts = histograms[leaf, 0, feature].cumsum(axis=1)
    return (
        gains[leaf, best],
        feature,
        threshold,
        cum_counts[leaf, threshold],
        cum_counts[:, -1] - cum_counts[leaf, threshold],
    )


class ForestBuilder:
    """Grows a set of trees level by level.

    ``wanted`` maps each tree to the leaves whose histograms the next level needs. Only the smaller of two siblings is
    aggregated; the other is derived from their parent by histogram subtraction.
    """

    def __init__(
        self,
        n_trees: int,
        depth: int,
        min_rows: int,
        feature_fraction: float,
        seed: Sequence[int],
    ):
        self.trees: list[Tree] = [[] for _ in range(n_trees)]
        self.gains: list[list[float]] = [[] for _ in range(n_trees)]
        self.wanted = {tree_id: [0] for tree_id in range(n_trees) if depth}
        self._levels_left = depth
        self._min_rows = min_rows
        self._feature_fraction = feature_fraction
        self._random = np.random.default_rng(seed)
        self._siblings, self._parents = [], None

    def split(self, histograms: np.ndarray) -> None:
        """Add a level, given the histograms of the ``wanted`` leaves. Features are sampled per leaf."""
        leaves = [
            (tree_id, leaf)
            for tree_id, leaf_ids in self.wanted.items()
            for leaf in leaf_ids
        ] + self._siblings
        if self._siblings:
            histograms = np.concatenate([histograms, self._parents - histograms])
        n_features = histograms.shape[2]
        feature_ranks = self._random.random((len(leaves), n_features)).argsort(axis=1)
        best_splits = find_best_splits(
            histograms,
            feature_ranks < self._feature_fraction * n_features,
            self._min_rows,
        )
        self._levels_left -= 1
        self.wanted, self._siblings, parent_indices = {}, [], []
        splits = zip(
            leaves, range(len(leaves)), *(values.tolist() for values in best_splits)
        )
        for (
            (tree_id, leaf),
            hist_index,
            gain,
            feature,
            threshold,
            n_left,
            n_right,
        ) in sorted(splits):
            if gain > 0:
                self.trees[tree_id].append((leaf, feature, threshold))
                self.gains[tree_id].append(gain)
                if self._levels_left and max(n_left, n_right) >= 2 * self._min_rows:
                    new_leaf = len(self.trees[tree_id])
                    smaller, larger = (
                        (leaf, new_leaf) if n_left <= n_right else (new_leaf, leaf)
                    )
                    self.wanted.setdefault(tree_id, []).append(smaller)
                    self._siblings.append((tree_id, larger))
                    parent_indices.append(hist_index)
        self._parents = histograms[parent_indices]

"""Cover trees over blocks of integer vectors, and dual-tree maximum inner product search.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006), and Curtin and Ram, "Dual-tree fast
exact max-kernel search" (2014). Leaves hold many points, so unpruned candidates can be scored by matrix multiplication.
"""

from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import concat_ranges

_RADIUS_SHRINK_FACTOR = 1.3
_MAX_CHILDREN = 8
_POINTS_PER_PRODUCT = 2048
_NO_SCORE = np.iinfo(np.int64).min

# Relative tolerance used to widen score bounds. It is far larger than any floating-point rounding error.
ROUNDING_MARGIN = 1e-9


class CoverTree(NamedTuple):
    """Array-backed cover tree. Each node's points are stored contiguously, starting with the node's centre.

    Node 0 is the root. A node has ``sizes`` points at offset ``starts``, all within ``radii`` of its centre, and
    ``child_counts`` children starting at index ``first_children``.
    """

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> CoverTree:
    """Build a cover tree by splitting nodes into smaller balls with well-separated centres, including the parent's."""
    order = np.arange(len(ids))
    nodes = [(0, len(ids))]
    children = []
    radii = []
    for start, size in nodes:
        members = order[start : start + size]
        offsets = (points[members] - points[members[0]]).astype(float)
        sq_dists = np.einsum("ij,ij->i", offsets, offsets)
        radii.append(np.sqrt(sq_dists.max()))
        first_child = len(nodes)
        if size > leaf_size:
            labels, sq_dists = (
                _farthest_point_cover(offsets, sq_dists)
                if sq_dists.any()
                else (np.arange(size) // leaf_size, sq_dists)
            )
            members[:] = members[np.lexsort((sq_dists, labels))]
            child_sizes = np.bincount(labels)
            nodes += zip(start + np.cumsum(child_sizes) - child_sizes, child_sizes)
        children.append((first_child, len(nodes) - first_child))
    return CoverTree(
        ids[order],
        points[order],
        *np.array(nodes).T,
        *np.array(children).T,
        np.array(radii),
    )


def _farthest_point_cover(
    offsets: np.ndarray, sq_dists: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pick centres by farthest-point sampling and return each point's nearest centre and squared distance to it.

    In high dimensions a full cover needs nearly one ball per point, so splitting then continues on the next level.
    """
    labels = np.zeros(len(offsets), np.int64)
    target_sq_radius = sq_dists.max() / _RADIUS_SHRINK_FACTOR**2
    for label in range(1, _MAX_CHILDREN):
        if sq_dists.max() <= target_sq_radius:
            break
        new_offsets = offsets - offsets[sq_dists.argmax()]
        new_sq_dists = np.einsum("ij,ij->i", new_offsets, new_offsets)
        labels[new_sq_dists < sq_dists] = label
        sq_dists = np.minimum(sq_dists, new_sq_dists)
    return labels, sq_dists


def nearest_leaves(tree: CoverTree, points: np.ndarray) -> np.ndarray:
    """Route each point to a leaf by greedily following the nearest child centre, and return the leaf start offsets."""
    leaf_starts = np.zeros(len(points), np.int64)
    stack = [(0, np.arange(len(points)))]
    while stack:
        node, members = stack.pop()
        leaf_starts[members] = tree.starts[node]
        if len(
            children := tree.first_children[node] + np.arange(tree.child_counts[node])
        ):
            centres = tree.points[tree.starts[children]] * 1.0
            nearest = (
                (centres**2).sum(axis=1) - 2 * (points[members] @ centres.T)
            ).argmin(axis=1)
            stack += [
                (children[child_idx], members[nearest == child_idx])
                for child_idx in np.unique(nearest)
            ]
    return leaf_starts


class DualTreeSearch:
    """Top-``k`` inner product search for each query, excluding the query's own id. Ties go to the smaller id.

    ``floors`` holds per-query score thresholds: the kth-best scores from other searches. Lower scores are pruned.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        floors: np.ndarray | None = None,
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self.floors = (
            np.full(len(queries.ids), _NO_SCORE) if floors is None else floors.copy()
        )
        dim = min(queries.points.shape[1], data.points.shape[1])
        self._query_centres, self._data_centres = (
            tree.points[tree.starts, :dim] * 1.0 for tree in (queries, data)
        )
        self._data_lengths = np.linalg.norm(self._data_centres, axis=1)
        # Doubles multiply much faster than integers, and are exact while all sums stay below 2^53.
        max_abs_score = dim * np.prod(
            [np.abs(tree.points).max(initial=0) * 1.0 for tree in (queries, data)]
        )
        dtype = float if max_abs_score < 2**53 else np.int64
        self._query_points, self._data_points = (
            tree.points[:, :dim].astype(dtype) for tree in (queries, data)
        )
        self._scores = np.full((len(queries.ids), k), _NO_SCORE)
        self._found = np.zeros_like(self._scores)
        self.pairs_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return parallel arrays of query ids, data ids and scores."""
        queries = self._queries
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            node, candidates = stack.pop()
            first_child, child_count = (
                queries.first_children[node],
                queries.child_counts[node],
            )
            candidates = self._descend(
                node, candidates, queries.radii[node] if child_count else -1
            )
            stack += [
                (child, candidates)
                for child in range(first_child, first_child + child_count)
            ]
            if not child_count:
                self._score_leaves(node, candidates)
        rows, ranks = np.nonzero(self._scores != _NO_SCORE)
        return queries.ids[rows], self._found[rows, ranks], self._scores[rows, ranks]

    def _group(self, node: int) -> slice:
        return slice(
            self._queries.starts[node],
            self._queries.starts[node] + self._queries.sizes[node],
        )

    def _bounds(
        self, node: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the scores between the query node and each candidate data node."""
        centre = self._query_centres[node]
        radius = self._queries.radii[node]
        norm = np.linalg.norm(centre)
        norms = self._data_lengths[candidates]
        radii = self._data.radii[candidates]
        slack = (
            radius * norms
            + radii * norm
            + radius * radii
            + ROUNDING_MARGIN * (norm + radius) * (norms + radii)
        )
        centre_scores = self._data_centres[candidates] @ centre
        return centre_scores - slack, centre_scores + slack

    def _descend(self, node: int, candidates: np.ndarray, radius: float) -> np.ndarray:
        """Expand data nodes larger than ``radius``, pruning those that can't reach the query node's kth-best score."""
        data = self._data
        while True:
            lower_bounds, upper_bounds = self._bounds(node, candidates)
            order = np.argsort(-lower_bounds)
            # The bound needs k + 1 points, because one of them may be the query itself.
            kth_idx = np.searchsorted(
                np.cumsum(data.sizes[candidates[order]]), self._k + 1
            )
            kth_lower_bound = (
                lower_bounds[order[kth_idx]] if kth_idx < len(candidates) else -np.inf
            )
            candidates = candidates[
                upper_bounds
                >= max(kth_lower_bound, self.floors[self._group(node)].min())
            ]
            to_expand = (data.child_counts[candidates] > 0) & (
                data.radii[candidates] > radius
            )
            if not to_expand.any():
                return candidates
            children = concat_ranges(
                data.first_children[candidates[to_expand]],
                data.child_counts[candidates[to_expand]],
            )
            candidates = np.concatenate([candidates[~to_expand], children])

    def _score_leaves(self, node: int, leaves: np.ndarray) -> None:
        """Score leaves by descending upper bound, until the rest can't reach the query node's lowest kth-best score."""
        query_slice = self._group(node)
        upper_bounds = self._bounds(node, leaves)[1]
        pending = np.argsort(-upper_bounds)
        batch_size = self._k + 1
        while len(
            pending := pending[upper_bounds[pending] >= self.floors[query_slice].min()]
        ):
            num_leaves = 1 + np.searchsorted(
                np.cumsum(self._data.sizes[leaves[pending]]), batch_size
            )
            batch = leaves[pending[:num_leaves]]
            pending = pending[num_leaves:]
            self._offer(
                query_slice,
                concat_ranges(self._data.starts[batch], self._data.sizes[batch]),
            )
            batch_size = min(8 * batch_size, _POINTS_PER_PRODUCT)

    def _offer(self, query_slice: slice, point_indices: np.ndarray) -> None:
        top_scores = self._scores[query_slice]
        top_ids = self._found[query_slice]
        ids = self._data.ids[point_indices]
        products = self._query_points[query_slice] @ self._data_points[point_indices].T
        rows, columns = np.nonzero(
            products >= self.floors[query_slice, None].astype(products.dtype)
        )
        is_not_self = self._queries.ids[query_slice][rows] != ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]

        all_rows = np.concatenate(
            [np.repeat(np.arange(len(top_scores)), self._k), rows]
        )
        all_scores = np.concatenate(
            [top_scores.ravel(), products[rows, columns].astype(np.int64)]
        )
        all_ids = np.concatenate([top_ids.ravel(), ids[columns]])
        order = np.lexsort((all_ids, ~all_scores, all_rows))
        top_k = order[
            np.searchsorted(all_rows[order], np.arange(len(top_scores)))[:, None]
            + np.arange(self._k)
        ]
        top_scores[:], top_ids[:] = all_scores[top_k], all_ids[top_k]
        self.floors[query_slice] = np.maximum(
            self.floors[query_slice], top_scores[:, -1]
        )

"""A Hamming-distance self-join over a Gray-order hierarchical index.

Based on Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce", 2015. Fingerprints that are adjacent in Gray order share most of their bits. Each index
node stores the bits common to all fingerprints in its subtree, as a mask and a pattern. A pair of
nodes is pruned, along with its subtrees, once those bits alone exceed the distance threshold.

The index is split into pages. Levels within a page are searched inside a task, and the upper levels
are searched with joins, so no task holds more than two pages regardless of bucket skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiffin.llm.arrays import find_runs, mark_run_starts
from tiffin.llm.frames import Batches
from tiffin.operators.relational import aggregate, join_lookup
from tiffin.scratch import materialize

_BUCKET_BITS = 8
_PAIR_BATCH_SIZE = 1 << 15
_UPPER_FANOUT_BITS = 4

_PAGE_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["source", "target", "bucket", "first_rank", "all_set", "any_set"],
            pa.int64(),
        ),
        "members": pa.list_(pa.int64()),
    }
)


def find_spanning_edges(
    fingerprints_df: DataFrame, n_fingerprints: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return edges (``source``, ``target``) spanning the connected components of the similarity graph.

    Two fingerprints are adjacent if they are within ``max_distance``. ``n_fingerprints`` is an upper
    bound on the distinct values in the ``fingerprint`` column. Each task reduces its matches to a
    spanning forest, so a dense cluster never emits all of its pairs.
    """
    bucket_exprs = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)"
        for mask in bucket_masks(n_fingerprints, max_distance)
    )
    entries_df = fingerprints_df.selectExpr(
        f"explode(array({bucket_exprs})) AS bucket",
        "fingerprint",
        "fingerprint AS rank",
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries_df = entries_df.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    page_search_df = (
        entries_df.repartitionByRange("bucket", "rank")
        .sortWithinPartitions("bucket", "rank")
        .mapInArrow(
            partial(_search_pages, max_distance, page_size),
            "source BIGINT, target BIGINT, bucket BIGINT, first_rank BIGINT, all_set BIGINT, any_set BIGINT, "
            "members ARRAY<BIGINT>",
        )
    )
    page_results_df = materialize(page_search_df, "pages").rows
    fragments_df = page_results_df.filter("bucket IS NOT NULL")

    pairs_df = _find_candidate_fragment_pairs(
        fragments_df.select("bucket", "first_rank", "all_set", "any_set"), max_distance
    )
    for side in ("left", "right"):
        members_df = fragments_df.selectExpr(
            "bucket", f"first_rank AS {side}_rank", f"members AS {side}_members"
        )
        pairs_df = join_lookup(
            pairs_df, members_df, ["bucket", f"{side}_rank"], "inner"
        )
    cross_page_edges_df = pairs_df.select("left_members", "right_members").mapInArrow(
        partial(_search_fragments, max_distance), "source BIGINT, target BIGINT"
    )
    return (
        page_results_df.filter("bucket IS NULL")
        .select("source", "target")
        .union(cross_page_edges_df)
    )


def bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed 64-bit masks such that fingerprints within ``max_distance`` match under at least one.

    If the bits are split into ``max_distance + n`` blocks, at least ``n`` blocks match exactly. Larger
    inputs use a larger ``n``, which keeps the buckets small without changing the result.
    """
    target_bits = n_fingerprints.bit_length() - _BUCKET_BITS
    n_matching_blocks = next(
        (n for n in range(1, 4) if 64 * n >= target_bits * (max_distance + n)), 4
    )
    n_blocks = min(64, max_distance + n_matching_blocks)
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return [
        int(np.uint64(sum(subset)).view(np.int64))
        for subset in combinations(block_masks, n_blocks - max_distance)
    ]


def _find_candidate_fragment_pairs(
    fragments_df: DataFrame, max_distance: int
) -> DataFrame:
    """Traverse the upper levels top-down to find same-bucket fragment pairs that may contain matches."""
    position_expr = (
        "row_number() OVER (PARTITION BY bucket ORDER BY first_rank) - 1 AS place"
    )
    leaves_df, metrics = materialize(
        fragments_df.selectExpr("*", position_expr),
        "fragments",
        last="coalesce(max(place), 0)",
    )
    top_shift = (
        max(metrics["last"].bit_length() - 1, 0)
        // _UPPER_FANOUT_BITS
        * _UPPER_FANOUT_BITS
    )

    pairs_df = leaves_df.filter("place = 1").selectExpr(
        "bucket", "0 AS left_node", "0 AS right_node"
    )
    for shift in range(top_shift, -1, -_UPPER_FANOUT_BITS):
        nodes_df = aggregate(
            leaves_df.selectExpr("*", f"shiftright(place, {shift}) AS node"),
            ["bucket", "node"],
            rank="min(first_rank)",
            ones="bit_and(all_set)",
            zeros="~bit_or(any_set)",
        ).selectExpr("*", f"shiftright(node, {_UPPER_FANOUT_BITS}) AS parent")
        pairs_df = pairs_df.selectExpr(
            "bucket", "left_node AS left_parent", "right_node AS right_parent"
        )
        for side in ("left", "right"):
            children_df = nodes_df.toDF(
                "bucket", *(f"{side}_{name}" for name in nodes_df.columns[1:])
            )
            pairs_df = join_lookup(
                pairs_df, children_df, ["bucket", f"{side}_parent"], "inner"
            )
        min_distance_expr = (
            "bit_count((left_ones & right_zeros) | (left_zeros & right_ones))"
        )
        pairs_df = pairs_df.filter(
            f"left_node <= right_node AND {min_distance_expr} <= {max_distance}"
        )
    return pairs_df.filter("left_node < right_node").select(
        "bucket", "left_rank", "right_rank"
    )


@dataclass(frozen=True)
class _Level:
    """One level of a page's index, storing each node's common one bits, common zero bits and bucket range."""

    ones: np.ndarray
    zeros: np.ndarray
    first_bucket: np.ndarray
    last_bucket: np.ndarray

    def above(self) -> "_Level":
        """Build the parent level by merging pairs of adjacent nodes."""
        left = np.arange(0, len(self.ones), 2)
        right = np.minimum(left + 1, len(self.ones) - 1)
        ones = self.ones[left] & self.ones[right]
        zeros = self.zeros[left] & self.zeros[right]
        return _Level(ones, zeros, self.first_bucket[left], self.last_bucket[right])


def find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for same-bucket fingerprints within ``max_distance`` in a sorted page."""
    bits = fingerprints.view(np.uint64)
    levels = [_Level(bits, ~bits, buckets, buckets)]
    while len(levels[-1].ones) > 1:
        levels.append(levels[-1].above())

    stack = [(len(levels) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        height, pairs = stack.pop()
        if height == 0:
            yield pairs[:, pairs[0] < pairs[1]]
            continue
        level = levels[height - 1]
        pairs = (
            2 * pairs[:, :, None] + np.array([[[0, 0, 1, 1]], [[0, 1, 0, 1]]])
        ).reshape(2, -1)
        left, right = pairs = pairs[
            :, (pairs[0] <= pairs[1]) & (pairs[1] < len(level.ones))
        ]
        min_distances = np.bitwise_count(
            level.ones[left] & level.zeros[right]
            | level.zeros[left] & level.ones[right]
        )
        pairs = pairs[
            :,
            (min_distances <= max_distance)
            & (level.first_bucket[right] <= level.last_bucket[left]),
        ]
        stack += [
            (height - 1, pairs[:, start : start + _PAIR_BATCH_SIZE])
            for start in range(0, pairs.shape[1], _PAIR_BATCH_SIZE)
        ]


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> dict[str, np.ndarray]:
    """Run union-find on a page and return an edge from each non-root fingerprint to its component's root."""
    roots = np.arange(len(fingerprints))
    for pairs in find_close_pairs(buckets, fingerprints, max_distance):
        while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(roots))
    return {
        "source": fingerprints[has_parent],
        "target": fingerprints[roots[has_parent]],
    }


def _iter_pages(batches: Batches, page_size: int) -> Iterator[np.ndarray]:
    """Yield a partition's buckets, fingerprints and ranks in pages of up to ``page_size`` rows."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] >= page_size:
            page, buffer = np.hsplit(buffer, [page_size])
            yield page
    if buffer.size:
        yield buffer


def _search_pages(
    max_distance: int, page_size: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each page's edges, plus fragments for its first and last buckets, which may span other pages."""
    for buckets, fingerprints, ranks in _iter_pages(batches, page_size):
        edges = _build_spanning_forest(buckets, fingerprints, max_distance)
        nulls = pa.nulls(len(edges["source"]))
        yield pa.record_batch(
            {name: edges.get(name, nulls) for name in _PAGE_RESULT_SCHEMA.names}
        ).cast(_PAGE_RESULT_SCHEMA)

        starts, lengths = find_runs(mark_run_starts(buckets))
        for start, length in {(starts[0], lengths[0]), (starts[-1], lengths[-1])}:
            members = fingerprints[start : start + length]
            bit_masks = {
                "all_set": np.bitwise_and.reduce(members),
                "any_set": np.bitwise_or.reduce(members),
            }
            fragment = {
                "bucket": buckets[start],
                "first_rank": ranks[start],
                "members": members,
                **bit_masks,
            }
            yield pa.RecordBatch.from_pylist([fragment], _PAGE_RESULT_SCHEMA)


def _search_fragments(max_distance: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(*batch.columns):
            fingerprints = np.concatenate([left.values, right.values])
            yield pa.record_batch(
                _build_spanning_forest(
                    np.zeros_like(fingerprints), fingerprints, max_distance
                )
            )

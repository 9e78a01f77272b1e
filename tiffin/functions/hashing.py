"""Hash keys for dimension versions, and sketches for approximate distinct counts."""

from collections.abc import Iterable

from tiffin.functions.sqltext import quoted

# A HyperLogLog sketch with 2^14 buckets has a standard error below one percent.
_SKETCH_LG_K = 14


def row_hash(columns: Iterable[str]) -> str:
    """Build a non-null 64-bit hash that distinguishes null from empty and (ab, c) from (a, bc)."""
    parts = ", ".join(f"{column} IS NULL, {column}" for column in map(quoted, columns))
    return f"xxhash64({parts})"


def content_digest(columns: Iterable[str]) -> str:
    """Build the legacy digest: SHA-1 of the values concatenated without separators, or null if any is null."""
    parts = ", ".join(f"CAST({quoted(column)} AS STRING)" for column in columns)
    return f"sha1(concat({parts}))"


def distinct_sketch(expr: str) -> str:
    """Aggregate non-null values into an HLL sketch, hashing them first so that empty strings are counted."""
    return f"hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {_SKETCH_LG_K})"

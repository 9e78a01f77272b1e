"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tiffin.llm.frames import (
    ROW_KEY,
    Batches,
    with_arrow_columns,
    alias_passthrough_columns,
    with_results,
)
from tiffin.llm.gray_index import find_spanning_edges
from tiffin.operators.graph import connected_components
from tiffin.operators.relational import aggregate, join_lookup, with_group_aggregates
from tiffin.scratch import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the SimHash of a text: a bit is set if over half of the shingle hashes set it, counting duplicates.

    Words are split on ASCII whitespace and ASCII letters are lowercased. Text with fewer than
    ``shingle_words`` words is treated as one shingle; text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 1 << 13,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, including duplicates, with ``doc_id``, ``fingerprint`` (signed) and
    ``component_id``, the lowest id in the cluster. Other columns are ignored. Null or empty text has
    fingerprint 0 and is clustered normally; long text is not truncated. Rows that share an id are
    each clustered by their own text. A row with a null id can still connect other rows, and its
    ``component_id`` is null only if all ids in the cluster are null. Empty input returns an empty result.

    Fingerprints are deduplicated before indexing. ``page_size`` limits memory per task and does not
    affect the result.
    """
    clustered_df = _assign_clusters(docs, shingle_words, max_distance, page_size)
    return with_group_aggregates(
        clustered_df, ["group"], component_id="min(doc_id)"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 1 << 13,
) -> DataFrame:
    """Deduplicate to exactly one row per ``simhash_groups`` cluster, preserving all columns.

    The row with the lowest id is kept, with nulls sorted last. Ties are broken by a hash of the text
    and then a hash of the full row, so the result does not depend on row order.
    """
    clustered_df = _assign_clusters(docs, shingle_words, max_distance, page_size)
    canonical_keys_df = aggregate(
        clustered_df,
        ["group"],
        row_key="min(struct(doc_id IS NULL, doc_id, row_key)).row_key",
    )
    distinct_df = (
        alias_passthrough_columns(docs)
        .selectExpr(
            "*",
            f"{ROW_KEY} AS row_key",
            "xxhash64(to_json(struct(* EXCEPT (text)))) AS tie_break",
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY row_key ORDER BY tie_break) AS copy"
        )
        .filter("copy = 1")
    )
    return with_results(
        docs, distinct_df.join(canonical_keys_df, "row_key", "left_semi")
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``group``, the fingerprint identifying its connected component."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 63"
        )

    def compute_fingerprints(batches: Batches):
        for batch in batches:
            values = [
                fingerprint(text or b"", shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield {"fingerprint": np.array(values, np.uint64).view(np.int64)}

    hashed_df = with_arrow_columns(
        docs.select("doc_id", "text"),
        compute_fingerprints,
        "fingerprint BIGINT",
        "text",
    )
    fingerprints_df, metrics = materialize(
        hashed_df.selectExpr("doc_id", f"{ROW_KEY} AS row_key", "fingerprint"),
        "fingerprints",
    )
    edges_df = find_spanning_edges(
        fingerprints_df.select("fingerprint").distinct(),
        metrics["row_count"],
        max_distance,
        page_size,
    )
    components_df = connected_components(edges_df).selectExpr(
        "node AS fingerprint", "component"
    )
    clustered_df = join_lookup(
        fingerprints_df, components_df, ["fingerprint"]
    ).selectExpr(
        "doc_id", "row_key", "fingerprint", "coalesce(component, fingerprint) AS group"
    )
    return materialize(clustered_df, "members").rows

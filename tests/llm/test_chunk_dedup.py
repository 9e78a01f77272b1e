"""Tests for chunk deduplication against a byte-by-byte reference chunker."""

from collections import Counter
from itertools import groupby

import pytest

from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tiffin.llm import queries
from tiffin.llm.chunk_dedup import GEAR_TABLE, Chunker, remove_repeated_chunks

GEAR_VALUES = GEAR_TABLE.tolist()


def reference_chunks(text):
    chunks, chunk, gear_hash = [], b"", 0
    for char_bytes in map(str.encode, text or ""):
        if len(chunk + char_bytes) > 256 or (
            len(chunk) >= 16 and gear_hash <= 0xFFFF // 20
        ):
            chunks, chunk = [*chunks, chunk], b""
        chunk += char_bytes
        for byte in char_bytes:
            gear_hash = (2 * gear_hash + GEAR_VALUES[byte]) & 0xFFFF
    return [*chunks, chunk] if chunk else []


def brute_force_dedup(rows):
    chunked_docs = [(doc_id, reference_chunks(text)) for doc_id, text in rows]
    docs_descending = sorted(
        (row for row in chunked_docs if row[0] is not None), reverse=True
    )
    first_doc_ids = {
        chunk: doc_id for doc_id, chunks in docs_descending for chunk in chunks
    }
    for doc_id, chunks in chunked_docs:
        runs = groupby(
            chunks, lambda chunk: doc_id is not None and first_doc_ids[chunk] < doc_id
        )
        n_bytes = sum(map(len, chunks))
        spans = [
            (span := b"".join(run), is_duplicate and len(span) >= min(96, n_bytes))
            for is_duplicate, run in runs
        ]
        kept_bytes = b"".join(span for span, removed in spans if not removed)
        yield doc_id, kept_bytes.decode(), n_bytes, len(chunks), n_bytes - len(
            kept_bytes
        ), sum(removed for _, removed in spans)


def test_edge_cases_match_reference(spark):
    rows = [*make_edge_case_rows(), *make_edge_case_rows(2000)]
    actual = remove_repeated_chunks(create_df(spark, rows)).drop("text").collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_dedup(rows))


def test_keeps_only_first_occurrence_of_shifted_passage(spark):
    passage = generate_text(0, 90)
    rows = [
        (
            n,
            f"{generate_text(n, 30 + n)} {passage if n % 2 else ''} {generate_text(500 + n, 40)}",
        )
        for n in range(1, 60)
    ]
    for row in remove_repeated_chunks(create_df(spark, rows)).collect():
        if row.doc_id % 2 and row.doc_id > 1:
            assert (
                0.7 * len(passage.encode()) < row.n_removed < len(passage.encode()) + 16
            )
        else:
            assert row.kept_text == row.text


def test_removes_short_duplicate_unless_embedded_in_longer_text(spark):
    short_text = generate_text(3, 9)
    assert len(short_text.encode()) < 96
    rows = [
        (1, short_text),
        (2, short_text),
        (3, long_text := f"{short_text} {generate_text(4, 40)}"),
    ]
    actual = (
        remove_repeated_chunks(create_df(spark, rows))
        .select("doc_id", "kept_text", "n_removed", "n_spans")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (1, short_text, 0, 0),
        (2, "", len(short_text.encode()), 1),
        (3, long_text, 0, 0),
    ]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2000)
    assert (
        len(
            set(reference_chunks(text))
            - set(reference_chunks(f"{text[:700]} inserted {text[700:]}"))
        )
        <= 4
    )


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError, match="chunk sizes"):
        Chunker(min_bytes=8)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = brute_force_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert Counter(
        map(tuple, queries.chunk_dedup(spark, sample_dir).collect())
    ) == Counter(expected)

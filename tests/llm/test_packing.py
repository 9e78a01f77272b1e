"""Tests for sequence packing: lossless round trips and minimum-cost split points."""

import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_df,
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tiffin.llm import queries
from tiffin.llm.packing import assemble_sequences, choose_cuts, pack_documents

ROWS = [
    (doc_id * 7, generate_text(doc_id, 20 + doc_id * 37 % 400)) for doc_id in range(60)
]


def unpack_token_ids(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


def collect_sorted_pieces(segments_df):
    return sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )


@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), max_size=30))
def test_choose_cuts_matches_brute_force_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def cost(start, end):
        return (
            10 - (end - start) + penalties[end] if end - start <= 10 else float("inf")
        )

    min_costs = {0: 0}
    for end in positions[1:]:
        min_costs[end] = min(
            total + cost(start, end) for start, total in min_costs.items()
        )
    split_points = choose_cuts(positions, list(penalties.values()), 10)
    assert (split_points[0], split_points[-1]) == (0, positions[-1])
    assert (
        sum(cost(*pair) for pair in pairwise(split_points)) == min_costs[positions[-1]]
    )


@pytest.mark.parametrize("length", [16, 1024])
def test_packing_round_trips_all_documents_in_order(spark, length):
    rows = [*ROWS, *make_edge_case_rows()]
    tokenizer = load_reference_tokenizer()
    segments = collect_sorted_pieces(
        pack_documents(create_df(spark, rows), length, range_bytes=40_000)
    )

    documents = []
    for segment in segments:
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        doc_id, _, token_ids = documents[-1]
        assert (segment.doc_id, segment.start, segment.length) == (
            doc_id,
            len(token_ids),
            len(unpack_token_ids(segment)),
        )
        token_ids.extend(unpack_token_ids(segment))
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0))
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, tuple(token_ids)) for doc_id, _, token_ids in documents
    ) == Counter(expected)
    assert all(n_tokens == len(token_ids) for _, n_tokens, token_ids in documents)
    non_null_ids = [doc_id for doc_id, _, _ in documents if doc_id is not None]
    assert non_null_ids == sorted(non_null_ids)

    for _, group in groupby(segments, lambda segment: segment.sequence_id):
        sequence = list(group)
        *offsets, n_tokens = accumulate(
            (segment.length for segment in sequence), initial=0
        )
        assert [
            segment.offset for segment in sequence
        ] == offsets and n_tokens <= length


def test_splits_at_sentence_boundaries_regardless_of_partitioning(spark):
    rows = [
        (doc_id, "This sentence is short. So is the next one!\n" * (doc_id % 9 + 1))
        for doc_id in range(200)
    ]
    segments = collect_sorted_pieces(
        pack_documents(create_df(spark, rows), 128, range_bytes=20_000)
    )
    assert segments == collect_sorted_pieces(
        pack_documents(
            create_df(spark, rows[::-1], partitions=2), 128, range_bytes=20_000
        )
    )
    tokenizer = load_reference_tokenizer()
    assert all(
        tokenizer.decode(unpack_token_ids(segment))[-1] in ".!\n"
        for segment in segments
    )


def test_assembles_sequences_from_segments(spark):
    segments_df = pack_documents(create_df(spark, ROWS))
    sequences = sorted(assemble_sequences(segments_df).collect())
    assert [i for row in sequences for i in unpack_token_ids(row)] == [
        i for row in collect_sorted_pieces(segments_df) for i in unpack_token_ids(row)
    ]
    assert all(row.length == len(unpack_token_ids(row)) for row in sequences)


def test_query_has_low_padding_on_sample_data(spark, sample_dir):
    tokenizer = load_reference_tokenizer()
    segments = queries.sequence_packing(spark, sample_dir).collect()
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in rows
    }
    assert all(
        zlib.crc32(tokens_by_doc[s.doc_id][s.start : s.start + s.length].tobytes())
        == s.ids_crc32
        for s in segments
    )
    n_tokens = sum(segment.length for segment in segments)
    assert n_tokens == sum(map(len, tokens_by_doc.values()))
    assert n_tokens > 0.97 * 1024 * len({segment.sequence_id for segment in segments})

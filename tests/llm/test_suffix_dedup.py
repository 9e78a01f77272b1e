"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support.builders import settings as session_settings
from tiffin.llm import queries
from tiffin.llm.prefix_free import Parse, argsort_suffixes
from tiffin.llm.suffix_dedup import remove_repeated_substrings
from tiffin.llm.texts import Texts


def brute_force_dedup(rows, match_bytes=50):
    """Yield the document ID, size in bytes, removed spans and remaining bytes for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for i in range(len(data) - match_bytes + 1):
            min_id_by_window.setdefault(data[i : i + match_bytes], doc_id)
    for doc_id, data in encoded:
        removed = [False] * len(data)
        for i in range(len(data) - match_bytes + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[i : i + match_bytes]] < doc_id
            ):
                removed[i : i + match_bytes] = [True] * match_bytes
        spans = [
            list(offsets)
            for is_removed, offsets in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        yield doc_id, len(data), tuple(
            (span[0], span[-1] + 1) for span in spans
        ), kept_bytes


def assert_matches_brute_force(spark, rows, match_bytes=50, **options):
    result = remove_repeated_substrings(
        create_df(spark, rows), match_bytes, **options
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in result
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, match_bytes))
    assert all(row.n_removed == row.n_bytes - len(row.kept_bytes) for row in result)
    assert all(
        row.kept_text == row.kept_bytes.decode(errors="ignore") for row in result
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abaabaabab"])).map(
            b"".join
        ),
        max_size=6,
    ),
    st.integers(1, 8),
    st.integers(1, 9),
)
def test_argsort_suffixes_matches_naive_sort(items, window, modulus):
    texts = Texts.of(pa.array(items, pa.binary()))
    suffixes = [item[i:] for item in items for i in range(len(item))]
    order = argsort_suffixes(texts, np.arange(len(suffixes)), window, modulus)
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_repetitive_text_has_a_small_dictionary():
    parse = Parse.of(
        Texts.of(pa.array([f"{i} {generate_text(1, 400)}" for i in range(100)])), 4, 16
    )
    assert len(set(parse.ranks)) < len(parse.ranks) / 40


def test_handles_edge_cases_and_matches_near_length_threshold(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        (1, passage),
        *(
            (length, f"#{passage[100 : 100 + length]}{length % 7}")
            for length in (48, 49, 50, 51)
        ),
        (60, f"#{passage[300:330]}"),
        (61, f"{passage[330:360]}#"),
        (62, passage[400:450] + passage[600:650]),
        (70, "é" + passage[:60] + "é"),
        (71, "ĩ" + passage[:60] + "è"),
        (80, generate_text(2, 40) * 3),
        *enumerate(EDGE_CASE_TEXTS, 100),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize(
    ("match_bytes", "common_seed_docs"), [(50, 2), (50, 40), (7, 30), (1, 32)]
)
def test_splitting_common_seeds_preserves_matches(
    spark, match_bytes, common_seed_docs, monkeypatch
):
    monkeypatch.setattr("tiffin.llm.suffix_dedup._BUNDLE_BYTES", 4096)
    rng = random.Random(match_bytes)
    fragments = [generate_text(seed, rng.randint(2, 14)) for seed in range(25)]
    rows = [
        (rng.randrange(400), " ".join(rng.choices(fragments, range(1, 26), k=5)))
        for _ in range(200)
    ]
    assert_matches_brute_force(
        spark, rows, match_bytes, common_seed_docs=common_seed_docs, shard_bytes=500
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        all_columns_df = remove_repeated_substrings(
            queries.read_table(spark, sample_dir, "documents")
        )
        for result_df in (
            all_columns_df,
            queries.suffix_array_dedup(spark, sample_dir),
        ):
            result_df.collect()
            assert (
                result_df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .count("ReusedExchange")
                == 2
            )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(
            read_sample_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    assert Counter(
        map(tuple, queries.suffix_array_dedup(spark, sample_dir).collect())
    ) == Counter(expected)


def test_handles_heavily_duplicated_row(spark):
    passage = generate_text(1, 60)
    assert_matches_brute_force(
        spark,
        [
            (1, passage),
            *[(2, f"{generate_text(2, 30)} {passage}")] * 500,
            (3, generate_text(2, 40)),
        ],
    )

"""Tests for decontamination: injected items are flagged, clean texts are not, and randomized SVD matches dense SVD."""

import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    to_arrow_strings,
)
from tiffin.llm import queries
from tiffin.llm.decontamination import common_subsequence_weight, flag_contamination
from tiffin.llm.latent_space import Passages, fit_term_weights, randomized_svd

BENCHMARK_ITEMS = [
    (item_id, generate_text(5000 + item_id, 14 + 3 * item_id)) for item_id in range(30)
]
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def perturb_text(text, interval):
    """Replace every ``interval``-th word and insert an extra word after it."""
    return " ".join(
        word if i % interval else f"other{i} words"
        for i, word in enumerate(text.split(), 1)
    )


def surround_with_filler(text, seed):
    return f"{generate_text(seed, 40 + seed % 23)} {text} {generate_text(seed + 1, 50)}"


def collect_matched_items(flagged_df):
    return [
        (row.doc_id, [match.item_id for match in row.matches])
        for row in flagged_df.collect()
        if row.contaminated
    ]


@given(
    st.lists(st.integers(1, 4), max_size=10), st.lists(st.integers(1, 5), max_size=12)
)
def test_weighted_lcs_matches_recursive_reference(item, text):
    @cache
    def lcs_weight(i, j):
        if i == len(item) or j == len(text):
            return 0
        return max(
            lcs_weight(i + 1, j),
            lcs_weight(i, j + 1),
            (item[i] + lcs_weight(i + 1, j + 1)) * (item[i] == text[j]),
        )

    assert common_subsequence_weight(
        np.array(item), np.array(item, float), np.array(text)
    ) == lcs_weight(0, 0)


def test_randomized_svd_matches_dense_svd(spark):
    rng = random.Random(1)
    topics = [[f"topic{topic}word{word}" for word in range(8)] for topic in range(5)]
    texts = [
        " ".join(rng.choices([*topics[n % 5], f"own{n}"], k=rng.randint(1, 700)))
        for n in range(100)
    ]
    docs = create_df(spark, [(text,) for text in texts], "text STRING")
    items = Passages.of(to_arrow_strings(map(" ".join, topics)))
    weights, n_passages = fit_term_weights(docs, items)

    def build_tfidf_matrix(passages):
        terms, columns = np.unique(passages.sorted_terms(), return_inverse=True)
        matrix = (
            np.array([np.bincount(row, minlength=len(terms)) for row in columns])
            * weights.idf[terms]
        )
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True) * len(matrix) ** 0.5
        return (
            matrix
            @ (weights.columns[terms, None] == np.arange(len(weights.column_idf)))[
                :, 1:
            ]
        )

    corpus = Passages.of(to_arrow_strings(texts))
    assert n_passages == len(corpus.rows)
    expected = np.linalg.svd(
        np.vstack([build_tfidf_matrix(corpus), build_tfidf_matrix(items)]),
        full_matrices=False,
    )[2][:5]
    actual = randomized_svd(docs, n_passages, items, weights, rank=12)[1:, :5]
    assert np.linalg.svd(expected @ actual, compute_uv=False).min() > 0.99


@pytest.mark.parametrize("block_bytes", [1 << 19, 8000])
def test_flags_verbatim_and_paraphrased_items_among_edge_cases(spark, block_bytes):
    contaminated_rows = [
        *(
            (item_id, surround_with_filler(text, item_id), item_id)
            for item_id, text in BENCHMARK_ITEMS
        ),
        *(
            (
                100 + item_id,
                surround_with_filler(perturb_text(text, 4), item_id),
                item_id,
            )
            for item_id, text in BENCHMARK_ITEMS
        ),
        *(
            (200 + item_id, text.upper().replace(" ", " — "), item_id)
            for item_id, text in BENCHMARK_ITEMS
        ),
        *(
            (300 + n, surround_with_filler(BENCHMARK_ITEMS[7][1], n), 7)
            for n in range(100)
        ),
        (400, f"{generate_text(1, 30_000)} {BENCHMARK_ITEMS[3][1]}", 3),
        (None, BENCHMARK_ITEMS[4][1], 4),
        (1051, BENCHMARK_ITEMS[5][1], 5),
    ]
    reordered_rows = [
        (500 + item_id, " ".join(sorted(text.split())))
        for item_id, text in BENCHMARK_ITEMS[10:]
    ]
    docs = create_df(
        spark,
        [
            *(row[:2] for row in contaminated_rows),
            *reordered_rows,
            *make_edge_case_rows(),
        ],
    )
    benchmark = create_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[0],
            (90, None),
            (91, ""),
            (92, "the of"),
            (None, "?!"),
        ],
        BENCHMARK_SCHEMA,
    )
    actual = collect_matched_items(
        flag_contamination(docs, benchmark, block_bytes=block_bytes)
    )
    assert sorted(actual, key=str) == sorted(
        ((doc_id, [item_id]) for doc_id, _, item_id in contaminated_rows), key=str
    )


def test_flags_loose_paraphrase_only_with_answer(spark):
    question = BENCHMARK_ITEMS[15][1]
    answer = "forty-two zorkmids"
    benchmark = create_df(
        spark, [(1, question, answer)], f"{BENCHMARK_SCHEMA}, answer STRING"
    )
    words = question.split()
    paraphrase = " ".join(
        word if i % 20 < 10 else f"other{i}" for i, word in enumerate(words)
    )
    rows = [
        (1, surround_with_filler(f"{paraphrase} {answer}", 1)),
        (2, surround_with_filler(paraphrase, 2)),
    ]
    rows += [(n, generate_text(n, 300)) for n in range(10, 60)]
    assert collect_matched_items(
        flag_contamination(create_df(spark, rows), benchmark)
    ) == [(1, [1])]


@pytest.mark.parametrize(
    ("n_fillers", "n_copies"), [(0, 0), (30_000, 0), (30_000, 10_000)]
)
def test_flags_paraphrase_among_filler_rows_and_duplicates(spark, n_fillers, n_copies):
    item_id, text = BENCHMARK_ITEMS[2]
    words = text.split()
    edited_words = [f"other{i}" if i % 3 else word for i, word in enumerate(words[:-5])]
    contaminated_rows = [
        (1, surround_with_filler(" ".join([*edited_words, *words[-5:]]), 1)),
        *((100_000 + n, text) for n in range(n_copies)),
    ]
    clean_rows = [
        (2, surround_with_filler(" ".join(words[-3:]), 2)),
        *((n, generate_text(n, 300)) for n in range(10, 60)),
    ]
    clean_rows += [(n, generate_text(n, 20)) for n in range(10_000, 10_000 + n_fillers)]
    actual = collect_matched_items(
        flag_contamination(
            create_df(spark, [*contaminated_rows, *clean_rows]),
            create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        )
    )
    assert sorted(actual) == [(doc_id, [item_id]) for doc_id, _ in contaminated_rows]


def test_flags_long_excerpt_regardless_of_item_length(spark):
    items = [
        (1, generate_text(7001, 200)),
        (2, generate_text(7002, 55)),
        BENCHMARK_ITEMS[15],
    ]
    long_item, short_item, other_item = (text.split() for _, text in items)
    edited_words = [*long_item[64:80], "changed", *long_item[81:96]]
    excerpts = [
        (long_item[:100], 1),
        (long_item[41:62], 1),
        (edited_words, 1),
        (short_item[:25], 2),
        (other_item[:30], 15),
    ]
    rows = [
        (n, surround_with_filler(" ".join(words), n))
        for n, (words, _) in enumerate(excerpts)
    ]
    rows += [
        (9, surround_with_filler(" ".join(long_item[:12]), 9)),
        *((n, generate_text(n, 300)) for n in range(10, 60)),
    ]
    actual = collect_matched_items(
        flag_contamination(
            create_df(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
        )
    )
    assert sorted(actual) == [(n, [item_id]) for n, (_, item_id) in enumerate(excerpts)]


def test_short_items_match_with_answer_or_verbatim(spark):
    # The questions and answers are synthetic.
    answer = generate_text(7003, 30)
    items = [
        (1, "Define zorkmid.", answer),
        (2, "Who rules Quendor?", None),
        (3, "Frobozz?", "Yes"),
    ]
    rows = [
        (1, surround_with_filler(f"Define zorkmid. {answer}", 1)),
        (2, surround_with_filler("who RULES quendor", 2)),
        (3, "Frobozz: yes!"),
    ]
    rows += [
        (4, surround_with_filler("Define zorkmid.", 4)),
        (5, "Quendor: who rules"),
        (6, "Quendor"),
        (7, "Frobozz yes and no"),
    ]
    docs = create_df(
        spark,
        [
            *rows,
            *((n, generate_text(n, 300)) for n in range(10, 60)),
            *make_edge_case_rows(),
        ],
    )
    with pytest.warns(UserWarning, match=r"items \[3\] are too short"):
        flagged_df = flag_contamination(
            docs, create_df(spark, items, f"{BENCHMARK_SCHEMA}, answer STRING")
        )
        assert sorted(collect_matched_items(flagged_df)) == [
            (1, [1]),
            (2, [2]),
            (3, [3]),
        ]


def test_empty_benchmark_flags_nothing(spark):
    assert not collect_matched_items(
        flag_contamination(
            create_df(spark, [(1, generate_text(1, 50))]),
            create_df(spark, [], BENCHMARK_SCHEMA),
        )
    )


def test_query_matches_substring_search_on_sample_data(spark, larger_dir):
    items = read_sample_rows(larger_dir, "benchmark", "item_id", "text")
    expected = {
        doc_id: [
            item_id
            for item_id, passage in items
            if " ".join(passage.lower().split()) in " ".join(text.lower().split())
        ]
        for doc_id, text in read_sample_rows(larger_dir, "documents", "doc_id", "text")
    }
    assert any(expected.values())
    actual = queries.benchmark_decontamination(spark, larger_dir).collect()
    assert {row.doc_id: row.item_ids for row in actual} == expected

"""Test the compiled tokenizer against the reference library tokenizer."""

import json
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_df,
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    to_arrow_strings,
)
from tiffin.llm import queries
from tiffin.llm.texts import Texts
from tiffin.llm.token_counts import count_tokens
from tiffin.llm.tokenizer import CompiledTokenizer, read_tokenizer_json

EDGE_CASE_FRAGMENTS = [
    *"'stmdrvel aS1.\n\t\x00\x1c\x85\xa0 é٣漢🙂",
    "<|endoftext|>",
    "<|",
    "'ll",
    "'re",
    "  ",
]


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer()


@pytest.fixture(scope="module")
def compiled():
    return CompiledTokenizer(read_tokenizer_json(), max_transitions=20_000)


def assert_same_tokens(compiled, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert compiled.count(Texts.of(to_arrow_strings(texts))).tolist() == list(
        map(len, expected)
    )
    assert compiled.encode(Texts.of(to_arrow_strings(texts))).ids.tolist() == [
        token for ids in expected for token in ids
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
def test_matches_reference_on_arbitrary_text(compiled, library, texts):
    assert_same_tokens(compiled, library, texts)


def test_matches_reference_on_mixed_character_classes(compiled, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    assert_same_tokens(compiled, library, texts)


def test_matches_reference_on_concatenated_tokens_and_long_runs(compiled, library):
    rng = random.Random(2)
    concatenated = [
        library.decode(rng.choices(range(256, 50_000), k=3)).replace(" ", "")
        for _ in range(3000)
    ]
    runs = [
        unit * length
        for unit in ("a", "-", "=", "0", " ", "\n", "ab", "ÃÂ")
        for length in (*range(1, 70), 1000)
    ]
    assert_same_tokens(
        compiled, library, [*concatenated, *runs, generate_text(1, 20_000)]
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(
            {**json.loads(read_tokenizer_json()), "normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        read_tokenizer_json(str(path))


def test_counts_tokens_in_edge_case_rows(spark, library):
    rows = make_edge_case_rows()
    expected = [
        (*row, len(library.encode(row[1] or "", add_special_tokens=False)))
        for row in rows
    ]
    assert Counter(
        map(tuple, count_tokens(create_df(spark, rows)).collect())
    ) == Counter(expected)


def test_query_matches_reference_on_sample_data(spark, library, sample_dir):
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := len(library.encode(text, add_special_tokens=False)),
            count > 512,
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert Counter(
        map(tuple, queries.token_counts(spark, sample_dir).collect())
    ) == Counter(expected)

"""The quality rules against plain Python."""

import math
import re
import unicodedata
from collections import Counter

import pytest

from tests.llm.corpus import (
    STOP_WORDS,
    create_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tiffin.llm import queries
from tiffin.llm.quality_rules import fit_profiles, apply_quality_rules

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_ROWS = [(n, generate_text(n, 60 + 20 * n)) for n in range(40)]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def distance(counts, reference_probs):
    pairs = [
        (count / sum(counts), prob) for count, prob in zip(counts, reference_probs)
    ]
    return math.sqrt(
        sum(
            prob * math.log2(2 * prob / sum(pair)) / 2
            for pair in pairs
            for prob in pair
            if prob
        )
    )


def test_base_counts_match_reference_on_edge_cases(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    rows = [
        *make_edge_case_rows(),
        (1, "a b c a b c\na b c a b c\r\n \n \nA b c\na b c a b c"),
        (2, "x x x x <#> & y"),
        (3, " ".join(distinct_words)),
        (4, " ".join(distinct_words[1:])),
        (5, " ".join(distinct_words[:25] + ["z"] * 25)),
        (6, " ".join(distinct_words[:24] + ["z"] * 26)),
    ]
    actual = (
        apply_quality_rules(create_df(spark, rows), [])
        .select(*BASE_COLUMNS, "kept")
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        reference_base_counts(*row) for row in rows
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_computes_profile_distances_and_rejects_outliers(spark):
    text = generate_text(99, 400)
    noisy_texts = [
        text.upper(),
        text.replace(" ", " | "),
        text.replace("a", "4").replace("e", "3").replace("o", "0"),
    ]
    keywords = " ".join(
        word for word in generate_text(98, 2000).split() if word not in STOP_WORDS
    )
    docs = create_df(spark, [*CLEAN_ROWS, *enumerate([*noisy_texts, keywords], 100)])
    (profile,) = fit_profiles(docs, common_words=len(STOP_WORDS))
    assert set(profile.words) == set(STOP_WORDS)

    for row in apply_quality_rules(docs, [profile]).collect():
        assert (row.base_failed, row.kept) == (False, row.doc_id < 100)
        category_counts = Counter(
            "Zs" if character == "\n" else unicodedata.category(character)
            for character in row.text
        )
        class_counts = [
            category_counts[category]
            for category in ("Ll", "Zs", "Lu", "Nd", "Sm", "Po")
        ]
        word_counts = [split_words(row.text).count(word) for word in profile.words]
        assert row.class_distance == pytest.approx(
            distance(class_counts, profile.classes)
        )
        assert row.word_distance == pytest.approx(
            distance(
                [*word_counts, row.n_words - sum(word_counts)], profile.word_shares
            )
        )


def test_spam_does_not_skew_language_profile(spark):
    docs = create_df(
        spark, [*CLEAN_ROWS, *((100 + n, "buy now " * 2000) for n in range(20))]
    )
    filtered_df = apply_quality_rules(docs, fit_profiles(docs)).filter("kept")
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(40))


def test_uses_nearest_language_profile_regardless_of_label(spark):
    def reverse_each_word(text):
        return re.sub(r"\b[a-z]+\b", lambda match: match[0][::-1] + "x", text)

    rows = [
        *((n, text, "xx") for n, text in CLEAN_ROWS),
        *((100 + n, reverse_each_word(text), "yy") for n, text in CLEAN_ROWS),
    ]
    rows += [
        (200, reverse_each_word(generate_text(7, 300)), "xx"),
        (201, "", None),
        (202, "too short", "zz"),
    ]
    docs = create_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    assert [profile.lang for profile in fit_profiles(docs, max_languages=1)] == [
        None,
        "xx",
    ]
    results_by_id = {
        row.doc_id: (row.nearest_lang, row.kept)
        for row in apply_quality_rules(docs, fit_profiles(docs)).collect()
    }
    assert [results_by_id[doc_id] for doc_id in (9, 109, 200, 201)] == [
        ("xx", True),
        *[("yy", True)] * 2,
        (None, False),
    ]


def test_many_languages_each_match_their_own_profile(spark):
    # Each synthetic language appends its language code to every word.
    lang_codes = [
        first + second for first in "abcdefghijkl" for second in "abcdefghijkl"
    ]
    rows = [
        (n, re.sub(r"\w+", rf"\g<0>{code}", generate_text(n, 150)), code)
        for n, code in enumerate(lang_codes)
    ]
    docs = create_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    profiles = fit_profiles(docs)
    assert [profile.lang for profile in profiles] == lang_codes
    assert all(
        row.nearest_lang == row.lang and row.kept
        for row in apply_quality_rules(docs, profiles).collect()
    )


def test_query_matches_reference_on_sample_data(spark, larger_dir):
    result_df = queries.quality_rules(spark, larger_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)

    actual = result_df.select(*BASE_COLUMNS, "kept").collect()
    rows = read_sample_rows(larger_dir, "documents", "doc_id", "text")
    assert Counter(row[:-1] for row in actual) == Counter(
        reference_base_counts(*row) for row in rows
    )
    labels = dict(read_sample_rows(larger_dir, "labels", "doc_id", "quality"))
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)

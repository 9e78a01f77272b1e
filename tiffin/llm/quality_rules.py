"""Rule-based quality filtering that compares character class and stop word distributions to language profiles.

All rules are Spark SQL expressions. Applying them requires no shuffle; fitting the language
profiles shuffles only counts.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    greatest,
    lit,
    log2,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tiffin.llm.frames import alias_passthrough_columns, with_results
from tiffin.operators.relational import aggregate
from tiffin.scratch import materialize

CHARACTER_CLASSES = (
    "n_small",
    "n_spaces",
    "n_capitals",
    "n_digits",
    "n_symbols",
    "n_other_marks",
)

_MAX_STOP_WORD_LENGTH = 5
_POSITION_MASK = (1 << 31) - 1
_SQRT_SCALE = 1 << 20
_WORDS_EXPR = r"array_remove(split(coalesce(text, ''), r'[ \t\n\x0B\f\r]'), '')"
_PROFILES_TYPE = "ARRAY<STRUCT<lang STRING, classes ARRAY<DOUBLE>, words ARRAY<STRING>, word_shares ARRAY<DOUBLE>>>"


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class and stop word distributions. The last word bin covers all other words."""

    lang: str | None
    classes: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality rules.

    Histograms of short texts are noisy, so the squared distance may exceed the squared threshold
    by ``noise_allowance`` times the expected sampling noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.16
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0


def fit_profiles(
    docs: DataFrame,
    common_words: int = 20,
    max_languages: int | None = None,
    min_words: int = QualityThresholds.min_words,
) -> list[LanguageProfile]:
    """Fit one profile per ``lang`` value from documents with at least ``min_words`` words.

    Documents with a null or missing ``lang`` share one profile, which also covers languages outside
    the top ``max_languages`` if that is set. To select stop words rather than topic words, the common
    words are the most frequent words of up to five lowercase letters. Character class proportions are
    averaged as square roots to limit the influence of outliers. Texts with far fewer distinct words
    than normal prose of the same length are excluded as unrepresentative.
    """
    lang_expr = (
        "CAST(lang AS STRING)" if "lang" in docs.columns else "CAST(NULL AS STRING)"
    )
    texts_df = docs.selectExpr(f"{lang_expr} AS lang", "text")
    if max_languages is not None:
        lang_counts_df = aggregate(
            texts_df.dropna(subset="lang"), ["lang"], n="count(*)"
        ).orderBy(desc("n"), "lang")
        is_top_lang = col("lang").isin(
            [row.lang for row in lang_counts_df.take(max_languages)]
        )
        texts_df = texts_df.withColumn("lang", when(is_top_lang, col("lang")))
    tokenized_df = _with_non_inlined_columns(texts_df, words=_WORDS_EXPR)
    eligible_df = tokenized_df.filter(
        f"size(words) >= {max(min_words, 1)} AND size(array_distinct(words)) >= 2 * sqrt(size(words))"
    )

    # Build both histograms in one scan by counting each document's class proportions on its first word only.
    sqrt_exprs = [
        f"CAST(sqrt({name} / n_characters) * {_SQRT_SCALE} AS BIGINT) AS {name}"
        for name in CHARACTER_CLASSES
    ]
    words_df = (
        _with_char_class_counts(eligible_df)
        .selectExpr("lang", "words", *sqrt_exprs)
        .selectExpr("*", "posexplode(words)")
    )
    counts_df = aggregate(
        words_df.selectExpr(
            "*", f"if(length(col) <= {_MAX_STOP_WORD_LENGTH}, col, '') AS word"
        ),
        ["lang", "word"],
        n="count(*)",
        **{name: f"sum({name}) FILTER (WHERE pos = 0)" for name in CHARACTER_CLASSES},
    )
    counts_df = materialize(counts_df, "words").rows
    lang_totals = aggregate(
        counts_df,
        ["lang"],
        **{name: f"sum({name})" for name in ("n", *CHARACTER_CLASSES)},
    ).collect()
    top_words = (
        counts_df.select("lang", "word", "n")
        .selectExpr("*", r"word RLIKE r'^[\p{Ll}\p{Lo}\p{M}]+$' AS is_plain")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY lang ORDER BY is_plain DESC, n DESC, word) AS place",
        )
        .filter(f"place <= {common_words} AND is_plain")
        .collect()
    )
    profiles = []
    for total in sorted(lang_totals, key=lambda row: (row.lang is not None, row.lang)):
        word_counts = {
            row.word: row.n
            for row in sorted(top_words, key=lambda row: row.place)
            if row.lang == total.lang
        }
        class_shares = _normalize_counts(
            [total[name] ** 2 for name in CHARACTER_CLASSES]
        )
        word_shares = _normalize_counts(
            [*word_counts.values(), total.n - sum(word_counts.values())]
        )
        profiles.append(
            LanguageProfile(total.lang, class_shares, list(word_counts), word_shares)
        )
    return profiles


def apply_quality_rules(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics for each document and flag those that pass as ``kept``.

    Words are split on ASCII whitespace. All rows are returned with the following columns, which
    replace any input columns of the same name:

    - ``n_words``, ``word_chars``, and ``n_symbols`` (count of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: whether the text is too short or too repetitive;
    - ``nearest_lang``, with its Jensen-Shannon ``class_distance`` and ``word_distance`` (0 to 1).

    The nearest profile is used regardless of ``lang``, with ties broken by language name. Null or
    empty text fails with zero words and null distances; long text is not truncated. If there are no
    profiles, only the base rules apply. Rows are evaluated independently, so null ids and duplicate
    rows need no special handling. Empty input returns an empty result.
    """
    stats_df = _with_repetition_stats(
        _with_char_class_counts(
            _with_non_inlined_columns(
                alias_passthrough_columns(docs), words=_WORDS_EXPR
            )
        )
    )
    too_repetitive = f"100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"

    def build_distance_predicate(
        divergence: str, max_distance: float, n_bins: str, n_samples: str
    ) -> str:
        sampling_noise = f"({n_bins} - 1) / (8 * {math.log(2)}D * {n_samples})"
        return f"{divergence} <= {max_distance**2}D + {thresholds.noise_allowance}D * {sampling_noise}"

    class_predicate = build_distance_predicate(
        "nearest.of_classes",
        thresholds.max_class_distance,
        str(len(CHARACTER_CLASSES)),
        "n_characters",
    )
    word_predicate = build_distance_predicate(
        "nearest.of_words", thresholds.max_word_distance, "nearest.word_bins", "n_words"
    )
    evaluated_df = _with_non_inlined_columns(
        _with_nearest_profile(stats_df, profiles),
        n_dup_lines="CAST(size(lines) - size(array_distinct(lines)) AS BIGINT)",
        base_failed=f"n_words < {thresholds.min_words} OR {too_repetitive}",
        is_usual=f"nearest IS NULL OR ({class_predicate} AND {word_predicate})",
    ).selectExpr(
        "*",
        "is_usual AND NOT base_failed AS kept",
        "nearest.lang AS nearest_lang",
        "sqrt(nearest.of_classes) AS class_distance",
        "sqrt(nearest.of_words) AS word_distance",
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return with_results(
        docs,
        evaluated_df,
        *count_columns,
        "base_failed",
        "kept",
        "nearest_lang",
        "class_distance",
        "word_distance",
    )


def _normalize_counts(counts: Sequence[int]) -> list[float]:
    return [count / sum(counts) for count in counts]


def _with_non_inlined_columns(df: DataFrame, **columns: str | Column) -> DataFrame:
    """Add columns via a generator so Spark cannot inline their expressions into downstream filters and lambdas."""
    fields = [
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]
    nested_df = df.select("*", array(struct(*fields)).alias("_box"))
    return nested_df.selectExpr("* EXCEPT (_box)", "inline_outer(_box)")


def _with_char_class_counts(tokenized_df: DataFrame) -> DataFrame:
    """Add word and character class counts. Lowercase letters are stripped first so later passes scan less text."""
    stripped_text = regexp_replace(
        coalesce("text", lit("")), f"[{ascii_lowercase} ]+", ""
    )
    stripped_df = _with_non_inlined_columns(
        tokenized_df,
        n_words="CAST(size(words) AS BIGINT)",
        n_characters="CAST(length(coalesce(text, '')) AS BIGINT)",
        word_chars="CAST(length(concat_ws('', words)) AS BIGINT)",
        marks=regexp_replace(stripped_text, r"[\s\p{Ll}\p{Lo}\p{M}]+", ""),
    )
    return _with_non_inlined_columns(
        stripped_df,
        n_small="word_chars - length(marks)",
        n_spaces="n_characters - word_chars",
        n_capitals=r"length(regexp_replace(marks, r'\P{Lu}+', ''))",
        n_digits=r"length(regexp_replace(marks, r'\P{N}+', ''))",
        n_symbols="CAST(length(regexp_replace(marks, '[^#*$%&|<>]+', '')) AS BIGINT)",
    ).selectExpr(
        "*", "length(marks) - n_capitals - n_digits - n_symbols AS n_other_marks"
    )


def _with_repetition_stats(tokenized_df: DataFrame) -> DataFrame:
    """Add the non-blank lines and the number of words covered by repeated trigrams.

    Trigrams are first sorted as integers, with the hash in the high bits and the position in the low
    bits. Only those that share a hash with an adjacent entry are sorted again and compared as strings.
    """

    def build_adjacent_matches_expr(
        array_column: str, match_condition: str, result_expr: str
    ) -> str:
        pairs_expr = f"zip_with({array_column}, slice({array_column}, 2, size({array_column})), (a, b) -> if({match_condition}, {result_expr}, array()))"
        return f"array_distinct(flatten({pairs_expr}))"

    trigram = "words[at], words[at + 1], words[at + 2]"
    start_positions = "if(size(words) < 3, array(), sequence(0, size(words) - 3))"
    df = _with_non_inlined_columns(
        tokenized_df,
        lines=r"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
        hashed=f"sort_array(transform({start_positions}, at -> shiftleft(xxhash64({trigram}), 31) | at))",
    )
    candidate_positions = build_adjacent_matches_expr(
        "hashed",
        f"(a ^ b) <= {_POSITION_MASK}",
        f"array(int(a & {_POSITION_MASK}), int(b & {_POSITION_MASK}))",
    )
    df = _with_non_inlined_columns(
        df,
        windows=f"sort_array(transform({candidate_positions}, at -> struct(concat_ws(' ', {trigram}) AS words, at)))",
    )
    covered_positions = "array(a.at, a.at + 1, a.at + 2, b.at, b.at + 1, b.at + 2)"
    repeated_positions = build_adjacent_matches_expr(
        "windows", "a.words = b.words", covered_positions
    )
    return _with_non_inlined_columns(
        df, n_repeat_words=f"CAST(size({repeated_positions}) AS BIGINT)"
    )


def _with_nearest_profile(
    stats_df: DataFrame, profiles: Sequence[LanguageProfile]
) -> DataFrame:
    """Add the profile with the lowest total divergence as ``nearest``, or null if there are no words or no profiles."""
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    df = _with_non_inlined_columns(
        stats_df, common=F.filter("words", lambda word: word.isin(vocabulary))
    )
    df = _with_non_inlined_columns(
        df,
        classes=f"transform(array({', '.join(CHARACTER_CLASSES)}), n -> try_divide(n, n_characters))",
        shares="map_from_entries(transform(array_distinct(common), "
        "word -> (word, (size(common) - size(array_remove(common, word))) / n_words)))",
    )

    def compare_to_profile(profile: Column) -> Column:
        word_shares = transform(
            profile["words"],
            lambda word: coalesce(try_element_at("shares", word), lit(0.0)),
        )
        word_divergence = _js_divergence(
            array_append(word_shares, greatest(1 - _array_sum(word_shares), lit(0.0))),
            profile["word_shares"],
        )
        return struct(
            profile["lang"].alias("lang"),
            _js_divergence(col("classes"), profile["classes"]).alias("of_classes"),
            word_divergence.alias("of_words"),
            size(profile["word_shares"]).alias("word_bins"),
        )

    profiles_array = from_json(
        lit(json.dumps([asdict(profile) for profile in profiles])), _PROFILES_TYPE
    )
    scored_profiles = transform(
        transform(profiles_array, compare_to_profile),
        lambda x: struct(x["of_classes"] + x["of_words"], x.alias("one")),
    )
    return _with_non_inlined_columns(
        df, nearest=when(col("n_words") > 0, array_min(scored_profiles)["one"])
    )


def _js_divergence(p_dist: Column, q_dist: Column) -> Column:
    """Compute the Jensen-Shannon divergence of two distributions, in bits. Its square root is the distance."""

    def compute_doubled_term(p: Column, q: Column) -> Column:
        return when(
            p * q > 0, p + q + p * log2(p / (p + q)) + q * log2(q / (p + q))
        ).otherwise(p + q)

    return greatest(
        _array_sum(zip_with(p_dist, q_dist, compute_doubled_term)) / 2, lit(0.0)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, lit(0.0), lambda acc, x: acc + x)

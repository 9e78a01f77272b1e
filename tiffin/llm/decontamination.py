"""Detect verbatim or paraphrased benchmark items in training text.

Candidates are retrieved by cosine similarity between corpus and benchmark passages in a latent
semantic space. Each candidate is then verified lexically, using its longest common subsequence with
the item and whether the item's answer is also present. Words are weighted by inverse document
frequency (IDF), so shared stop words do not cause false positives.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tiffin.llm.arrays import (
    hash_isin,
    lengths_to_offsets,
    lengths_to_run_ids,
    hash_windows,
)
from tiffin.llm.frames import ROW_KEY, Batches, alias_passthrough_columns, with_results
from tiffin.llm.latent_space import (
    PASSAGE_WORDS,
    Passages,
    TermWeights,
    fit_term_weights,
    randomized_svd,
)
from tiffin.llm.texts import Words, slice_batches
from tiffin.operators.relational import aggregate, join_lookup, union_all
from tiffin.scratch import materialize

_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "row_key": pa.string(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answered": "bool",
    }
)
_MATCH_SPARK_SCHEMA = (
    "row_key STRING, item_id BIGINT, cosine DOUBLE, overlap DOUBLE, answered BOOLEAN"
)
_PASSAGE_BATCH_SIZE = 1024
# Prevents the overlap of an excerpt from a very long item from rounding to zero.
_MIN_OVERLAP = 0.001


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding whether a text contains a benchmark item.

    A passage is a candidate if its similarity reaches ``min_cosine``, which is scaled down for short items.
    Overlap is the fraction of the item's weight in the common subsequence. It must reach ``min_overlap``,
    or ``min_overlap_with_answer`` if the answer's overlap reaches ``min_overlap``. To exclude chance matches,
    ``min_matched_words`` words must also match close together, unless nearly the whole item matches. If an
    item has no answer, its last ``closing_words`` words are used instead.

    A question shorter than ``min_item_words`` is searched with its answer appended. If it is still too
    short to distinguish a paraphrase from ordinary text, it requires an exact match: anywhere in a text if
    it has at least ``min_phrase_words`` words, and otherwise only against a whole text, with a warning.

    An excerpt matches regardless of how much of the item it covers. An excerpt is either nearly all of
    one of the item's passages, or ``excerpt_words`` consecutive words.
    """

    min_cosine: float = 0.35
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.35
    min_matched_words: int = 6
    nearly_whole: float = 0.9
    min_item_words: int = 5
    min_phrase_words: int = 3
    closing_words: int = 5
    excerpt_words: int = 20


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    rank: int = 120,
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Add ``contaminated`` and ``matches``, which lists each matched item's id, cosine, overlap and answer flag.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. It is processed in blocks of about
    ``block_bytes``, each with its own latent space, so only one block at a time is collected and
    broadcast. Each block scans the texts three times without shuffling them.

    Null and empty texts never match on either side, and long texts are searched in full. Duplicate
    rows and rows with a null or shared id are each evaluated on their own text; an item is listed
    once, with its best match. Result columns replace input columns of the same names, and other columns
    pass through. An empty corpus produces an empty result, and an empty benchmark flags nothing.
    """
    spark = docs.sparkSession
    texts_df = docs.selectExpr(f"{ROW_KEY} AS row_key", "make_valid_utf8(text) AS text")
    block_match_dfs = [
        _find_matches(texts_df, items, criteria, rank)
        for items in _partition_benchmark(benchmark, block_bytes)
    ]
    matches_df = union_all(
        [spark.createDataFrame(_MATCH_ARROW_SCHEMA.empty_table()), *block_match_dfs]
    )
    match_expr = "struct(item_id, cosine, overlap, answered)"
    matches_by_row_df = aggregate(
        matches_df, ["row_key"], found=f"sort_array(collect_set({match_expr}))"
    )
    flagged_df = join_lookup(
        alias_passthrough_columns(docs).selectExpr("*", f"{ROW_KEY} AS row_key"),
        matches_by_row_df,
        ["row_key"],
    ).selectExpr(
        "*", "found IS NOT NULL AS contaminated", "coalesce(found, array()) AS matches"
    )
    return with_results(docs, flagged_df, "contaminated", "matches")


def common_subsequence_weight(
    item_terms: np.ndarray, weights: np.ndarray, text_terms: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of ``item_terms`` and ``text_terms``."""
    vocabulary = set(text_terms.tolist())
    scores = np.zeros(len(text_terms) + 1)
    for term, weight in zip(item_terms.tolist(), weights.tolist()):
        if term in vocabulary:
            scores[1:] = np.maximum.accumulate(
                np.where(text_terms == term, scores[:-1] + weight, scores[1:])
            )
    return scores[-1]


def _partition_benchmark(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate the benchmark items and hash-partition them into blocks."""
    answer_expr = (
        "make_valid_utf8(CAST(answer AS STRING))"
        if "answer" in benchmark.columns
        else "CAST(NULL AS STRING)"
    )
    items_df = benchmark.selectExpr(
        "CAST(item_id AS BIGINT) AS item_id",
        "make_valid_utf8(text) AS text",
        f"{answer_expr} AS answer",
    )
    size_expr = "coalesce(sum(octet_length(concat_ws('', text, answer))), 0)"
    items_df, metrics = materialize(
        items_df.dropna(subset="text").distinct(), "benchmark", size=size_expr
    )
    n_blocks = -(-metrics["size"] // block_bytes)
    for block_idx in range(n_blocks):
        block = items_df.filter(
            f"pmod(xxhash64(item_id, text, answer), {n_blocks}) = {block_idx}"
        ).toArrow()
        yield from block.combine_chunks().to_batches()


def _append_answers_to_short_items(
    items: pa.RecordBatch, criteria: MatchCriteria
) -> pa.RecordBatch:
    """Append the answer to each short question, and warn about items that are still too short."""
    question_lengths, answer_lengths = (
        Words.folded(items[name]).counts for name in ("text", "answer")
    )
    if (
        too_short_ids := items["item_id"]
        .filter(
            (question_lengths > 0)
            & (question_lengths + answer_lengths < criteria.min_phrase_words)
        )
        .to_pylist()
    ):
        warnings.warn(
            f"items {too_short_ids} are too short to search within texts, and match only texts that equal them"
        )
    with_answers = pc.binary_join_element_wise(
        items["text"], items["answer"], pa.scalar(" ", items["text"].type)
    )
    texts = pc.if_else(
        (question_lengths > 0)
        & (question_lengths < criteria.min_item_words)
        & (answer_lengths > 0),
        with_answers,
        items["text"],
    )
    return pa.record_batch(
        {"item_id": items["item_id"], "text": texts, "answer": items["answer"]}
    )


def _find_matches(
    texts_df: DataFrame, items: pa.RecordBatch, criteria: MatchCriteria, rank: int
) -> DataFrame:
    """Return the verified matches for one block of benchmark items."""
    items = _append_answers_to_short_items(items, criteria)
    spark = texts_df.sparkSession
    queries = Passages.of(items["text"])
    if not len(queries.rows):
        return spark.createDataFrame(_MATCH_ARROW_SCHEMA.empty_table())
    weights, n_passages = fit_term_weights(texts_df.select("text"), queries)
    basis = randomized_svd(texts_df.select("text"), n_passages, queries, weights, rank)
    broadcast_block = spark.sparkContext.broadcast((items, vars(weights), basis))

    def match_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        matcher = _BenchmarkMatcher(criteria, *broadcast_block.value)
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pylist(
                matcher.matches(batch), _MATCH_ARROW_SCHEMA
            )

    return materialize(
        texts_df.mapInArrow(match_partition, _MATCH_SPARK_SCHEMA), "matches"
    ).rows


class _BenchmarkMatcher:
    """Matches texts against one block of benchmark items. Built once per task."""

    def __init__(
        self,
        criteria: MatchCriteria,
        items: pa.RecordBatch,
        weights: dict,
        basis: np.ndarray,
    ) -> None:
        self._criteria = criteria
        self._weights = TermWeights(**weights)
        self._item_ids, self._basis = (
            items["item_id"].to_pylist(),
            basis * self._weights.column_idf[:, None],
        )
        queries = Passages.of(items["text"])
        answers = Passages.of(items["answer"])
        self._query_items = queries.rows
        self._query_starts = queries.starts
        self._terms = [
            np.trim_zeros(queries.text(item_idx)) for item_idx in range(len(items))
        ]
        self._answers = [
            (
                np.trim_zeros(answer_terms)
                if (answer_terms := answers.text(item_idx)).size
                else terms[-criteria.closing_words :]
            )
            for item_idx, terms in enumerate(self._terms)
        ]

        # Divide each projected query by its squared norm, so its similarity with itself is one.
        projected = self._projected(queries)
        self._queries = (
            projected / np.maximum(np.sum(projected**2, axis=1, keepdims=True), 1e-12)
        ).T
        self._nearly_whole = criteria.nearly_whole * self._weights.idf[
            queries.sorted_terms()
        ].sum(axis=1)
        term_counts = np.count_nonzero(queries.sorted_terms(), axis=1)
        thresholds = criteria.min_cosine * np.sqrt(term_counts / PASSAGE_WORDS)
        has_min_words = np.array(
            [
                len(self._terms[item_idx]) >= criteria.min_item_words
                for item_idx in queries.rows
            ]
        )
        self._thresholds = np.where(has_min_words, thresholds, np.inf).astype(
            np.float32
        )

        # Index the short items that require an exact match by word count and hash.
        words = Words.folded(items["text"])
        self._short = {}
        for item_idx, hashes in enumerate(
            np.split(words.hashes(), lengths_to_offsets(words.counts)[1:-1])
        ):
            if 0 < (n_words := len(hashes)) < criteria.min_item_words:
                self._short.setdefault(n_words, {}).setdefault(
                    hash_windows(hashes, n_words)[0], []
                ).append(item_idx)

    def matches(self, batch: pa.RecordBatch) -> list[dict]:
        """Return the best verified match for each (text, item) pair."""
        passages = Passages.of(batch["text"])
        best_matches = {
            pair: {"cosine": 1.0, "overlap": 1.0, "answered": True}
            for pair in self._exact(batch["text"])
        }
        starts = passages.starts
        for cosine, passage_idx, query_idx in sorted(
            self._candidates(passages), reverse=True
        ):
            pair = row_idx, item_idx = (
                passages.rows[passage_idx],
                self._query_items[query_idx],
            )
            best_overlap = best_matches[pair]["overlap"] if pair in best_matches else 0
            if best_overlap < 1:
                overlap, has_answer = self._check(
                    query_idx,
                    passages.text(row_idx),
                    starts[passage_idx] - self._query_starts[query_idx],
                )
                if overlap > best_overlap:
                    best_matches[pair] = {
                        "cosine": round(min(cosine, 1.0), 3),
                        "overlap": overlap,
                        "answered": has_answer,
                    }
        return [
            {
                "row_key": batch["row_key"][row_idx].as_py(),
                "item_id": self._item_ids[item_idx],
                **match,
            }
            for (row_idx, item_idx), match in best_matches.items()
        ]

    def _exact(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield the (row index, item index) of each exact match with a short item."""
        if not self._short:
            return
        words = Words.folded(texts)
        hashes = words.hashes()
        row_indices = lengths_to_run_ids(words.counts)
        for n_words, items_by_hash in self._short.items():
            ngram_hashes, allow_substring = (
                hash_windows(hashes, n_words),
                n_words >= self._criteria.min_phrase_words,
            )
            for pos in np.flatnonzero(
                hash_isin(ngram_hashes, np.fromiter(items_by_hash, np.uint64))
            ):
                if (row_idx := row_indices[pos]) == row_indices[pos + n_words - 1] and (
                    allow_substring or words.counts[row_idx] == n_words
                ):
                    yield from (
                        (row_idx, item_idx)
                        for item_idx in items_by_hash[ngram_hashes[pos]]
                    )

    def _projected(self, passages: Passages) -> np.ndarray:
        return (
            self._weights.product(passages, self._basis)
            / passages.norms(self._weights.idf)[:, None]
        )

    def _candidates(self, passages: Passages) -> Iterator[tuple[float, int, int]]:
        projected = self._projected(passages)
        for start in range(0, len(projected), _PASSAGE_BATCH_SIZE):
            cosines = projected[start : start + _PASSAGE_BATCH_SIZE] @ self._queries
            candidate_indices = np.flatnonzero(cosines >= self._thresholds)
            passage_indices, query_indices = np.divmod(
                candidate_indices, cosines.shape[1]
            )
            yield from zip(
                cosines.take(candidate_indices).tolist(),
                (start + passage_indices).tolist(),
                query_indices.tolist(),
            )

    def _check(
        self, query_idx: int, text_terms: np.ndarray, start: int
    ) -> tuple[float, bool]:
        """Verify a candidate item starting near word ``start``; return its overlap (zero if rejected) and answer flag."""
        item_idx = self._query_items[query_idx]
        criteria = self._criteria
        idf = self._weights.idf
        terms = self._terms[item_idx]
        answer_terms = self._answers[item_idx]
        margin = PASSAGE_WORDS + len(terms) // 4
        region = text_terms[
            max(start - margin, 0) : max(
                start + len(terms) + len(answer_terms) + margin, 0
            )
        ]
        weights = idf[terms]
        total_weight = idf[terms].sum(dtype=np.float64)
        in_region = self._occur(terms, region)
        has_excerpt = self._has_excerpt(query_idx, weights, in_region, region)
        min_weight = (
            0 if has_excerpt else criteria.min_overlap_with_answer * total_weight
        )
        # Check unordered overlap first: it is cheaper and rejects most candidates.
        if weights @ in_region < min_weight:
            return 0.0, False
        if (
            matched_weight := common_subsequence_weight(terms, weights, region)
        ) < min_weight:
            return 0.0, False
        overlap = round(matched_weight / total_weight, 3)
        if overlap < criteria.nearly_whole and not self._beyond_chance(terms, region):
            return 0.0, False
        has_answer = (
            common_subsequence_weight(answer_terms, idf[answer_terms], region)
            >= criteria.min_overlap * idf[answer_terms].sum()
        )
        if has_excerpt:
            return max(overlap, _MIN_OVERLAP), has_answer
        return (
            (overlap, has_answer)
            if has_answer or overlap >= criteria.min_overlap
            else (0.0, False)
        )

    def _has_excerpt(
        self,
        query_idx: int,
        weights: np.ndarray,
        in_region: np.ndarray,
        region: np.ndarray,
    ) -> bool:
        """Check whether the region contains a long n-gram from the item, or nearly all of the query passage."""
        terms = self._terms[self._query_items[query_idx]]
        n_words = self._criteria.excerpt_words
        may_share_ngram = b"\x01" * n_words in in_region.tobytes()
        if (
            may_share_ngram
            and hash_isin(
                hash_windows(terms, n_words), hash_windows(region, n_words)
            ).any()
        ):
            return True
        query_slice = slice(
            self._query_starts[query_idx], self._query_starts[query_idx] + PASSAGE_WORDS
        )
        if weights[query_slice] @ in_region[query_slice] < (
            min_weight := self._nearly_whole[query_idx]
        ):
            return False
        return (
            common_subsequence_weight(terms[query_slice], weights[query_slice], region)
            >= min_weight
        )

    def _beyond_chance(self, terms: np.ndarray, region: np.ndarray) -> bool:
        """Check whether at least ``min_matched_words`` words match in order in a window 1.5 times the item's length."""
        windows = (
            region[start : start + 3 * len(terms) // 2]
            for start in np.flatnonzero(np.isin(region, terms))
        )
        match_counts = (
            common_subsequence_weight(terms, np.ones(len(terms)), window)
            for window in windows
        )
        return any(
            n_words >= self._criteria.min_matched_words for n_words in match_counts
        )

    def _occur(self, terms: np.ndarray, region: np.ndarray) -> np.ndarray:
        is_present = np.zeros(len(self._basis), bool)
        is_present[self._weights.columns[region]] = True
        return is_present[self._weights.columns[terms]]

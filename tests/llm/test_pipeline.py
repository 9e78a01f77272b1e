"""Tests for the pipeline stages and each operator's handling of empty tables and extra columns."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_df,
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
)
from tiffin.llm.chunk_dedup import remove_repeated_chunks
from tiffin.llm.decontamination import flag_contamination
from tiffin.llm.licenses import scan_licenses
from tiffin.llm.packing import pack_documents
from tiffin.llm.quality_model import fit_quality_model, score_quality
from tiffin.llm.quality_rules import fit_profiles, apply_quality_rules
from tiffin.llm.simhash import drop_near_duplicates, simhash_groups
from tiffin.llm.suffix_dedup import remove_repeated_substrings
from tiffin.llm.token_counts import count_tokens
from tiffin.llm.toxicity import fit_toxicity_model, score_toxicity
from tiffin.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, kept STRING, n_removed STRING"
LEAK = generate_text(700, 40)
PASSAGE = generate_text(701, 60)

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = [
    *"score kept matches licenses n_tokens n_bytes kept_text Words row_key found owned tags repeats".split(),
    *"fingerprint group copy place range size label col _computed _carried_2 _noted_id _lookup_0 a.`b".split(),
]


def make_labels(docs):
    return docs.selectExpr("doc_id", "doc_id % 2 AS label")


COLUMN_PRESERVING_STAGES = {
    "chunks": remove_repeated_chunks,
    "quality model": lambda docs: score_quality(
        docs, fit_quality_model(docs, make_labels(docs), steps=5)
    ),
    "decontamination": lambda docs: flag_contamination(
        docs, docs.sparkSession.sql("SELECT 1 item_id, ? text", [LEAK])
    ),
    "near copies": drop_near_duplicates,
    "licences": scan_licenses,
    "tokens": count_tokens,
    "quality rules": lambda docs: apply_quality_rules(docs, fit_profiles(docs)),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, make_labels(docs), passes=1, steps=2)
    ),
    "suffixes": remove_repeated_substrings,
}


@pytest.mark.parametrize("name", COLUMN_PRESERVING_STAGES)
def test_extra_columns_pass_through_unless_overwritten_by_output(spark, name):
    rows = [(generate_text(n, 60), *CONFLICTING_COLUMNS, n) for n in range(3)]
    docs = spark.createDataFrame(rows).toDF("text", *CONFLICTING_COLUMNS, "doc_id")
    result_df = COLUMN_PRESERVING_STAGES[name](docs)
    empty_df = COLUMN_PRESERVING_STAGES[name](
        create_df(spark, [], "doc_id INT, text STRING")
    )
    assert not empty_df.collect()

    assert Counter(result_df.columns) == Counter({*docs.columns, *empty_df.columns})
    actual = result_df.collect()
    assert sorted(row.doc_id for row in actual) == [0, 1, 2]
    assert all(
        (row[column] == column) != (column in empty_df.columns)
        for row in actual
        for column in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize("operator", [simhash_groups, pack_documents])
def test_extra_columns_are_ignored(spark, operator):
    docs = spark.createDataFrame(
        [(n, generate_text(n, 60), *CONFLICTING_COLUMNS) for n in range(3)]
    ).toDF("doc_id", "text", *CONFLICTING_COLUMNS)
    assert sorted(row.doc_id for row in operator(docs).collect()) == [0, 1, 2]


def write_tables(spark, data_dir, rows):
    documents = [
        (doc_id, text, None, "web", text and len(text) or None, "yes", "no")
        for doc_id, text in rows
    ]
    create_df(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, [(1, LEAK)], "item_id BIGINT, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_text(n, 300) for n in range(30)} | {
        30: generate_text(30, 3000),
        31: f"{generate_text(31, 300)} {PASSAGE}",
    }
    dirty_texts = {
        40: generate_text(40, 200).replace(" ", " ### "),
        41: clean_texts[1],
        42: f"{clean_texts[30]} Thanks.",
        43: f"{PASSAGE}\n{generate_text(43, 300)}",
        44: f"{generate_text(44, 200)} {LEAK}",
    }
    write_tables(
        spark,
        tmp_path,
        [*clean_texts.items(), *dirty_texts.items(), *make_edge_case_rows()],
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    remaining_dirty_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, str(tmp_path)), "stage").rows
        assert result_df.dtypes == docs.dtypes
        docs, rows = result_df, result_df.collect()
        remaining_dirty_ids.append({row.doc_id for row in rows} & dirty_texts.keys())
    assert remaining_dirty_ids == [{41, 42, 43, 44}, {43, 44}, {43, 44}, {43}]
    assert {
        row.doc_id: row.text for row in rows if row.doc_id in range(50)
    } == clean_texts | {43: f"\n{generate_text(43, 300)}"}
    assert all(row[2:] == (None, "web", len(row.text), "yes", "no") for row in rows)

    tokenizer = load_reference_tokenizer()
    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = [
        (row.doc_id, i)
        for row in rows
        for i in (*tokenizer.encode(row.text, add_special_tokens=False).ids, 0)
    ]
    assert Counter(
        (row.doc_id, i) for row in segments for i in np.frombuffer(row.token_ids, "<u4")
    ) == Counter(expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()

"""Pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --py-files tiffin.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the ``documents`` and ``benchmark`` tables. Each stage's output is materialized
in the shared checkpoint directory, so losing an executor never recomputes an earlier stage.

Each stage handles nulls, duplicate rows, extra columns and empty tables as documented by its operator.
All stages except the last preserve the input columns.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from tiffin.llm.decontamination import flag_contamination
from tiffin.llm.frames import alias_passthrough_columns, with_results
from tiffin.llm.packing import pack_documents
from tiffin.llm.quality_rules import fit_profiles, apply_quality_rules
from tiffin.llm.queries import read_table
from tiffin.llm.simhash import drop_near_duplicates
from tiffin.llm.suffix_dedup import remove_repeated_substrings
from tiffin.scratch import materialize
from tiffin.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), are repetitive, or match no language profile."""
    return with_results(
        docs,
        apply_quality_rules(alias_passthrough_columns(docs), fit_profiles(docs)).filter(
            "kept"
        ),
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates; identical rows are kept once."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and update ``n_chars``.

    No rows are dropped, even if their text becomes empty. Rows with nothing to remove are unchanged.
    """
    aliased_df = alias_passthrough_columns(docs)
    deduped_df = remove_repeated_substrings(aliased_df).withColumn(
        "text", expr("if(n_removed > 0, kept_text, text)")
    )
    for alias, (name, dtype) in zip(aliased_df.columns, docs.dtypes):
        if name == "n_chars":
            deduped_df = deduped_df.withColumn(
                alias,
                expr(f"if(n_removed > 0, CAST(length(text) AS {dtype}), {alias})"),
            )
    return with_results(docs, deduped_df)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a paraphrase of one."""
    flagged_df = flag_contamination(
        alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return with_results(docs, flagged_df.filter("NOT contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1024 tokens; return each segment with its token ids and their CRC-32."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name).rows
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_dir)

"""Predefined corpus queries over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tiffin.llm.chunk_dedup import remove_repeated_chunks
from tiffin.llm.decontamination import flag_contamination
from tiffin.llm.licenses import scan_licenses
from tiffin.llm.packing import pack_documents
from tiffin.llm.quality_model import fit_quality_model, score_quality
from tiffin.llm.quality_rules import fit_profiles, apply_quality_rules
from tiffin.llm.simhash import simhash_groups
from tiffin.llm.suffix_dedup import remove_repeated_substrings
from tiffin.llm.token_counts import count_tokens
from tiffin.llm.toxicity import fit_toxicity_model, score_toxicity

TOKEN_LIMIT = 512

# Holdout predicates: labels of matching documents are excluded from training and used to measure accuracy.
QUALITY_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
TOXICITY_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks that appear in an earlier document and return the remaining text with removal counts."""
    deduplicated_df = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return deduplicated_df.selectExpr(
        "doc_id", "kept_text AS text", "n_bytes", "n_chunks", "n_removed", "n_spans"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and predict the probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {QUALITY_HELD_OUT}"
    )
    model = fit_quality_model(
        docs, train_labels.selectExpr("doc_id", "quality AS label")
    )
    return _select_predictions(score_quality(docs, model), QUALITY_HELD_OUT)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and return the matched item ids and maximum overlap."""
    flagged_df = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.selectExpr(
        "doc_id",
        "contaminated",
        "matches.item_id AS item_ids",
        "coalesce(array_max(matches.overlap), 0) AS overlap",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ``doc_id`` in its near-duplicate cluster."""
    clusters_df = simhash_groups(read_table(spark, data_dir, "documents"))
    return clusters_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document declares and flag documents that contain only license text."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "is_license_text"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the 512-token context limit."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"))
    n_bytes_expr = "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes"
    return counts_df.selectExpr(
        "doc_id", n_bytes_expr, "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on the corpus and return each document's metrics, profile distances and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(docs.select("doc_id", "text"), fit_profiles(docs)).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and score each document by its most toxic window."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {TOXICITY_HELD_OUT}"
    )
    model = fit_toxicity_model(
        docs, train_labels.selectExpr("doc_id", "toxic AS label")
    )
    return _select_predictions(score_toxicity(docs, model), TOXICITY_HELD_OUT)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment's position and token id checksum."""
    segments_df = pack_documents(read_table(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return counts and a hash of the remaining bytes."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(removed_spans) AS BIGINT) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def _select_predictions(scored_df: DataFrame, held_out_expr: str) -> DataFrame:
    """Select the prediction columns. Rows with a null id are scored but have no fold, so ``held_out`` is null."""
    return scored_df.selectExpr(
        "doc_id",
        f"{held_out_expr} AS held_out",
        "score",
        "CAST(score >= 0.5 AS INT) AS predicted",
    )

"""Licence detection by hashing normalized text.

Texts are normalized along the lines of the SPDX matching guidelines, hashed, and joined to the digests
of known licences. Matching is therefore exact after normalization: changing one word of a licence
prevents a match. Paragraphs and lines are also looked up individually, to detect notices embedded in
longer documents.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
)

from tiffin.llm.frames import ROW_KEY, alias_passthrough_columns, with_results
from tiffin.llm.known_licenses import iter_license_texts
from tiffin.operators.relational import aggregate, join_lookup
from tiffin.scratch import materialize

# Spelling variants in normalized form: lowercase, with no spaces or punctuation.
_EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "favour": "favor",
    "judgement": "judgment",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
    "https": "http",
    "copyrightowner": "copyrightholder",
}

_LINE_PREFIX_PATTERN = r"(?m)^[^\p{L}\p{N}\n]{0,40}?"
_COPYRIGHT_LINE_PATTERN = r"(?:copyright:? *(?:\(c\)|©|[\d<\[{])|\(c\) *\d{4}|©).*"
_LIST_MARKER_PATTERN = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)] "
_NOTICE_PREFIX_PATTERN = (
    r"^(?:this(?:work|project|software|file|code|document|content)is)?"
    r"(?:licensed|released|distributed|published|available)under(?:thetermsof)?(?:the|a(?=c))?"
)


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in licence texts and notices, with columns ``license_id`` and ``text``."""
    license_ids, texts = zip(*iter_license_texts())
    return spark.createDataFrame(pa.table({"license_id": license_ids, "text": texts}))


def normalize_lines(text: Column) -> Column:
    """Lowercase text, strip copyright lines and list markers, and keep only letters, digits and newlines."""
    text = replace(lower(text), lit("&"), lit("and"))
    text = regexp_replace(
        text,
        f"{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})",
        "",
    )
    return regexp_replace(text, r"[^a-z\n\p{L}\p{N}]+", "")


def hash_normalized_text(text: Column) -> Column:
    """Return the SHA-256 of normalized, newline-free text after standardizing spellings and notice prefixes."""
    for variant, canonical in _EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return sha2(
        regexp_replace(text, _NOTICE_PREFIX_PATTERN, "licensedunder"), 256
    ).alias("digest")


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Add ``licenses`` (sorted ids of detected licences) and ``is_license_text`` (whether the full text matches).

    ``catalog`` has columns ``license_id`` and ``text``. Spark broadcasts its digests only if their
    measured size is small. A full-text match takes precedence over paragraph and line matches. If two
    ids have the same text, both are reported. Null and empty texts have no matches, and long texts are
    not truncated. Duplicate rows, and rows with null or duplicate ids, are each matched on their own
    text. Existing columns with the output names are overwritten and all others pass through. Empty
    input returns an empty result.
    """
    catalog = builtin_catalog(docs.sparkSession) if catalog is None else catalog
    digests_df = catalog.select(
        "license_id",
        hash_normalized_text(replace(normalize_lines(col("text")), lit("\n"))),
    ).distinct()

    # explode() prevents Spark from inlining the normalization expression into each of its uses.
    normalized_df = docs.select(
        expr(ROW_KEY).alias("row_key"), explode(array(normalize_lines(col("text"))))
    )
    text_and_paragraphs_expr = r"transform(array_prepend(split(col, '\n\n'), col), part -> replace(part, '\n'))"
    units_df = normalized_df.selectExpr(
        "row_key",
        rf"posexplode(array_distinct(concat({text_and_paragraphs_expr}, split(col, '\n')))) AS (place, unit)",
    )
    hashed_df = units_df.filter("unit != ''").select(
        "row_key", "place", hash_normalized_text(col("unit"))
    )
    matches_df = aggregate(
        join_lookup(
            hashed_df, materialize(digests_df, "licenses").rows, ["digest"], "inner"
        ),
        ["row_key"],
        entirely="collect_set(license_id) FILTER (WHERE place = 0)",
        anywhere="collect_set(license_id)",
    )
    results_df = join_lookup(
        alias_passthrough_columns(docs).selectExpr("*", f"{ROW_KEY} AS row_key"),
        matches_df,
        ["row_key"],
    ).selectExpr(
        "*",
        "coalesce(size(entirely) > 0, false) AS is_license_text",
        "sort_array(if(size(entirely) > 0, entirely, coalesce(anywhere, array()))) AS licenses",
    )
    return with_results(docs, results_df, "licenses", "is_license_text")

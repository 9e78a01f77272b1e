"""Helpers for building small test corpora. All text in this module is synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

STOP_WORDS = "the of and to a in is that it for was on with as by".split()
SYLLABLES = "ba ke li mo nu pra ste vi zo gul an er tion ré ño ü".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "ÉCOLE école non-breaking line \x1c\x85 sep\x00arators",
    "漢字かな交じり文。" * 30,
    "👩‍👩‍👧 🙂🙂🙂 " * 20,
    "a" * 3000,
    "ab " * 700,
    "it's we'RE they'll 'll'v'e ''s <|endoftext|><|endoftext|> x<|endoftext| \n\n  \n 12 345,6",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of synthetic words and English stop words."""
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(STOP_WORDS) if rng.random() < 0.35 else synthetic_word
        starts_sentence = not parts or "." in parts[-1]
        (separator,) = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])
        parts.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(parts).strip()


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows covering edge-case and very long texts, duplicate rows, and duplicate, null and extreme ids."""
    shared_text = generate_text(900, 80)
    return [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(901, 30_000)], first_id),
        *[(first_id + 50, shared_text)] * 2,
        (first_id + 51, generate_text(902, 70)),
        (first_id + 51, f"{generate_text(903, 70)} {shared_text}"),
        (None, shared_text),
        (None, generate_text(904, 60)),
        (None, None),
        (-(2**63), generate_text(905, 60)),
        (2**63 - 1, generate_text(905, 60)),
    ]


def create_df(
    spark, rows, schema: str = "doc_id BIGINT, text STRING", partitions: int = 3
):
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), schema
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_arrow_strings(texts) -> pa.Array:
    """Convert texts to an Arrow string array, the format a Spark task receives."""
    return pa.array(texts, pa.string())


def load_reference_tokenizer() -> Tokenizer:
    """Load the default tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )

"""Exact token counts using a tokenizer compiled into finite-state transducers."""

from pyspark.sql import DataFrame

from tiffin.llm.frames import (
    with_arrow_columns,
    alias_passthrough_columns,
    with_results,
)
from tiffin.llm.texts import Texts
from tiffin.llm.tokenizer import BroadcastTokenizer

_SLICE_BYTES = 4 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``: what a byte-level BPE tokenizer makes of each text, with no token added.

    The string of a special token counts as that token. A null or empty text has no tokens, long
    texts are counted whole, and invalid UTF-8 counts as replacement characters. Rows are counted
    alone and without a shuffle, so null ids and repeated rows need no care. An input column named
    ``n_tokens`` is replaced and the others pass through; an empty table gives an empty result.

    The tokenizer file is read once, where this is called, and sent to the executors.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    counts_df = with_arrow_columns(
        alias_passthrough_columns(docs),
        lambda batches: (
            {"n_tokens": tokenizer.compiled().count(Texts.of(batch["text"]))}
            for batch in batches
        ),
        "n_tokens BIGINT",
        "make_valid_utf8(text) AS text",
        slice_bytes=_SLICE_BYTES,
    )
    return with_results(docs, counts_df, "n_tokens")

"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, octet_length, struct

from tiffin.llm.texts import SLICE_BYTES, slice_batches

Batches = Iterable[pa.RecordBatch]

# Identifies a row even if its id is null or shared by different texts. Only duplicate rows share a key.
ROW_KEY = "concat(coalesce(CAST(doc_id AS STRING), ''), ':', xxhash64(text))"

_CORE_COLUMNS = ("doc_id", "text")
_SUM_BLOCK_SIZE = 1 << 14
_SUM_FAN_IN = 1024


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.toDF(*_aliased_column_names(docs))


def with_results(
    docs: DataFrame, processed_df: DataFrame, *result_columns: str
) -> DataFrame:
    """Undo ``alias_passthrough_columns(docs)`` and keep the result columns, replacing same-named input columns."""
    name_pairs = zip(_aliased_column_names(docs), docs.columns)
    passthrough_columns = [
        col(alias).alias(name)
        for alias, name in name_pairs
        if name.lower() not in result_columns
    ]
    return processed_df.select(*passthrough_columns, *result_columns)


def _aliased_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in _CORE_COLUMNS else f"_carried_{idx}"
        for idx, name in enumerate(docs.columns)
    ]


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[[Batches], Iterable[dict]],
    output_schema: str,
    *input_exprs: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``output_schema`` by applying an Arrow UDF to the SQL expressions ``input_exprs``.

    The inputs must include ``text``. ``compute`` receives slices of the inputs and yields a dict of
    output columns for each slice. All other columns stay in the JVM.
    """

    def compute_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(
            slice_batches(map(pa.RecordBatch.from_struct_array, structs), slice_bytes)
        ):
            yield pa.record_batch(columns).to_struct_array()

    # Marked non-deterministic only to stop Spark from re-evaluating the UDF in a pushed-down filter.
    result_struct = arrow_udf(
        compute_batches, f"STRUCT<{output_schema}>"
    ).asNondeterministic()(struct(*map(expr, input_exprs)))
    return df.select("*", result_struct.alias("_computed")).selectExpr(
        "* EXCEPT (_computed)", "_computed.*"
    )


def left_join_on_doc_id(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join ``lookup_df`` (at most one row per ``doc_id``). Null ids are salted by text hash to avoid skew."""
    join_condition = expr(
        "coalesce(doc_id, xxhash64(text)) = _noted_id AND doc_id IS NOT NULL"
    )
    return df.join(
        lookup_df.withColumnRenamed("doc_id", "_noted_id"), join_condition, "left"
    ).drop("_noted_id")


def select_non_null_docs(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows where either is null."""
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").dropna()


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def tree_aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple,
    dtype,
) -> np.ndarray:
    """Aggregate ``df`` into a fixed-shape array, calling ``accumulate`` to add each slice in place.

    Each task computes a partial array. These are split into blocks and summed in a two-level tree
    aggregation, so the driver collects one array regardless of the number of tasks.
    """

    def aggregate_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        partition_group = None
        for batch in slice_batches(batches):
            accumulate(total, batch)
            partition_group = batch["_lane"][0].as_py()
        if partition_group is not None:
            starts = range(0, total.size, _SUM_BLOCK_SIZE)
            blocks = [
                total.ravel()[start : start + _SUM_BLOCK_SIZE].tobytes()
                for start in starts
            ]
            yield pa.record_batch(
                {
                    "start": starts,
                    "lane": [partition_group] * len(starts),
                    "block": blocks,
                }
            )

    def sum_blocks(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(block.as_buffer(), dtype) for block in group["block"])
        return group.slice(0, 1).set_column(2, "block", pa.array([total.tobytes()]))

    schema = "start BIGINT, lane BIGINT, block BINARY"
    blocks_df = df.selectExpr(
        "*", f"spark_partition_id() DIV {_SUM_FAN_IN} AS _lane"
    ).mapInArrow(aggregate_partition, schema)
    for group_keys in (["start", "lane"], ["start"]):
        blocks_df = blocks_df.groupBy(*group_keys).applyInArrow(sum_blocks, schema)
    total = np.zeros(shape, dtype)
    for start, _, block in blocks_df.collect():
        total.ravel()[start : start + _SUM_BLOCK_SIZE] = np.frombuffer(block, dtype)
    return total

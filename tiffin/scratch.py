"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


class WriteResult(NamedTuple):
    """A DataFrame backed by the written files, and the metrics collected during the write."""

    rows: DataFrame
    metrics: dict[str, Any]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/tiffin/{label}-{uuid.uuid4().hex}"


def observe_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``df`` that computes ``row_count`` and ``metrics`` during the next action."""
    observation = Observation()
    aggregates = {"row_count": "count(*)", **metrics}
    return (
        df.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        ),
        observation,
    )


def materialize(df: DataFrame, label: str, **metrics: str) -> WriteResult:
    """Truncate the lineage of ``df`` by writing it to the scratch directory and reading it back.

    The copy survives executor loss and gives Spark accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    observed_df, observation = observe_metrics(df, **metrics)
    observed_df.write.parquet(path)
    return WriteResult(spark.read.schema(df.schema).parquet(path), observation.get)

"""Builders for small scenario test inputs. All names, numbers and addresses are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.odd_dataset import csv_text
from tiffin.model.schemas import raw_schema
from tiffin.model.spec import Entity

_DEFAULT_RECORDS = {
    "location": "1|Pune|Maharashtra|411001|Yes|2024-01-01 09:00:00",
    "restaurant": "1|Test Kitchen|Snacks|500|+99900000001|9-5|1|Yes|Open|Centre|1 Test Road|18.5|73.8",
    "customer": "1|Test Customer|+99900000002|one@example.invalid|email|Other|1990-01-31|2020-02-02|{}",
    "address": "1|1|2|3|4|Test House|Park|Centre|Pune|Maharashtra|411001|18.5,73.8|Yes|Home",
    "menu": "1|1|Plain Dal|Lentils|100|Curries|true|Veg",
    "agent": "1|Test Agent|+99900000003|Bike|1|Active|Other|4.6",
    "delivery": "1|1|1|Assigned|30 mins|1",
}


def daily_load_time(day_offset: int) -> datetime:
    """Return the daily load timestamp for the given day offset."""
    return datetime(2024, 3, 1, 2) + timedelta(days=day_offset)


def make_record(entity: Entity, **overrides: str | None) -> dict:
    """Build a source record from valid defaults and the given field overrides."""
    defaults = dict(zip(entity.raw_fields, _DEFAULT_RECORDS[entity.name].split("|")))
    return {**dict.fromkeys(entity.raw_fields), **defaults, **overrides}


def create_df(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_table(
    spark: SparkSession, entity: Entity, *batches: list[dict], first_day: int = 0
) -> DataFrame:
    """Build a raw table from batches loaded on consecutive days. Each dict overrides fields of the default record."""
    rows = [
        {
            **make_record(entity, **overrides),
            "_stg_file_name": f"delta/{entity.folder}/{day_offset}.csv",
            "_stg_file_load_ts": daily_load_time(day_offset),
            "_stg_file_md5": f"checksum {day_offset}",
            "_copy_data_ts": daily_load_time(day_offset),
        }
        for day_offset, batch in enumerate(batches, first_day)
        for overrides in batch
    ]
    return create_df(spark, raw_schema(entity), rows)


def write_landing_file(landing_dir: Path, path: str, content: bytes | str) -> None:
    """Write a file under the landing directory, creating parent directories as needed."""
    (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / path).write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )


def make_csv(entity: Entity, *records: dict) -> str:
    """Build CSV text with a header row. Each dict overrides fields of the default record."""
    rows = [
        [make_record(entity, **overrides)[name] for name in entity.file_fields]
        for overrides in records
    ]
    return csv_text([list(entity.file_fields), *rows])


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)

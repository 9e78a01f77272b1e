"""Reader for a directory of exported warehouse tables, each named ``<table>.parquet``."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from tiffin.model.entities import ENTITIES, MENU
from tiffin.model.schemas import (
    CHANGE_FIELDS,
    strip_metadata,
    column,
    dimension_schema,
    raw_schema,
)
from tiffin.model.spec import Entity


@dataclass(frozen=True)
class Dataset:
    """Reads tables with explicit schemas to avoid running a Spark job for schema inference."""

    spark: SparkSession
    path: str

    def raw(self, entity: Entity) -> DataFrame:
        """Read an entity's raw table, which holds all records loaded so far."""
        return self._read(f"raw_{entity.name}", strip_metadata(raw_schema(entity)))

    def raw_tables(
        self, entities: Iterable[Entity] = ENTITIES.values()
    ) -> list[tuple[Entity, DataFrame]]:
        """Return each entity paired with its raw table."""
        return [(entity, self.raw(entity)) for entity in entities]

    def landing_files(self) -> DataFrame:
        """Read the landing area archive, one row per file."""
        return self._read(
            "landing_files",
            "file_path STRING, modified_at TIMESTAMP_NTZ, content BINARY",
        )

    def stored_menu_dim(self) -> DataFrame:
        """Read the menu dimension inherited from another system, which may have integrity errors."""
        return self._read("stored_menu_dim", strip_metadata(dimension_schema(MENU)))

    def menu_feed(self) -> DataFrame:
        """Read the pending changes to merge into the inherited menu dimension."""
        ordering_fields = [
            column("change_id", LongType()),
            column("commit_ts", TimestampNTZType()),
        ]
        data_fields = [
            dimension_schema(MENU)[name]
            for name in (*MENU.key, *MENU.dimension.attributes)
        ]
        return self._read(
            "menu_feed",
            strip_metadata([*ordering_fields, *CHANGE_FIELDS, *data_fields]),
        )

    def lineage_edges(self) -> DataFrame:
        """Read the declared column lineage as source-to-target edges."""
        return self._read(
            "lineage_edges",
            "source_table STRING, source_column STRING, target_table STRING, target_column STRING",
        )

    def column_tags(self) -> DataFrame:
        """Read the column sensitivity tags requested by data owners."""
        return self._read(
            "column_tags", "table_name STRING, column_name STRING, tag STRING"
        )

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}.parquet")

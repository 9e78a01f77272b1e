"""Expose a warehouse's tables and feeds as temporary views for SQL queries."""

from pyspark.sql import DataFrame

from tiffin.governance.masking import mask_by_tag
from tiffin.plans.warehouse import EntityTables, Warehouse


def create_views(warehouse: Warehouse, masked: bool = False) -> None:
    """Register temporary views, such as ``menu_clean``, pinned to the current snapshot of each table.

    The ``pending`` views show what the next merge will consume; querying them does not advance the feed.
    With ``masked``, tagged columns are masked.
    """
    for name, tables in warehouse.entities.items():
        for suffix, df in _build_views(tables).items():
            (mask_by_tag(df) if masked else df).createOrReplaceTempView(
                f"{name}_{suffix}"
            )


def _build_views(tables: EntityTables) -> dict[str, DataFrame]:
    views = {
        "files": tables.raw.file_log(),
        "raw": tables.raw.read(),
        "raw_pending": tables.raw.read(after=tables.clean.feed.position),
        "quarantine": tables.clean.quarantined(),
        "clean": tables.clean.read(),
        "changes": tables.clean.changes(),
    }
    if tables.dimension:
        views["changes_pending"] = tables.clean.changes(
            after=tables.dimension.feed.position
        )
        views["dimension"] = tables.dimension.read()
    return views

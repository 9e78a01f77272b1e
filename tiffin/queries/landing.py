"""Queries that inspect landing files and load them into raw tables.

The export stores the landing zone as a table of files. Queries that read a folder unpack that table first.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.model.entities import ADDRESS, CUSTOMER, DELIVERY, ENTITIES, MENU
from tiffin.operators.relational import union_all
from tiffin.plans.raw import OnMalformed, query_landing_files
from tiffin.plans.restore import restore
from tiffin.plans.warehouse import EntityTables
from tiffin.queries import NEXT_LOAD
from tiffin.reports import loads
from tiffin.scratch import new_scratch_path
from tiffin.sources.dataset import Dataset
from tiffin.sources.landing import Landing, is_in_entity_folders


def landing_file_list(
    spark: SparkSession, data_dir: str, prefix: str = "delta/"
) -> DataFrame:
    """List the landing files under a path prefix, with size, checksum and modification time."""
    landing = Landing(spark, new_scratch_path(spark, "landing"))
    landing.unpack(Dataset(spark, data_dir).landing_files())
    return landing.checksums(landing.files(prefix))


def landing_query_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records in the menu landing files with their source file metadata, without loading them."""
    landing = Landing(spark, new_scratch_path(spark, "landing"))
    landing.unpack(
        Dataset(spark, data_dir).landing_files().filter(is_in_entity_folders([MENU]))
    )
    return query_landing_files(landing, MENU)


def landing_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed records that would abort a load, by file and position."""
    landing = Landing(spark, new_scratch_path(spark, "landing"))
    landing.unpack(
        Dataset(spark, data_dir)
        .landing_files()
        .filter(is_in_entity_folders(ENTITIES.values()))
    )
    return landing.bad_records(list(ENTITIES.values()))


def landing_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landing files as already loaded, rewritten, copied or new."""
    dataset = Dataset(spark, data_dir)
    return loads.load_plan(dataset.landing_files(), dataset.raw_tables())


def raw_copy_new_files(
    spark: SparkSession, data_dir: str, run_time: datetime = NEXT_LOAD
) -> DataFrame:
    """Append the new, well-formed address files to the raw table and return the appended rows."""
    landing, warehouse = restore(
        Dataset(spark, data_dir), new_scratch_path(spark, "copy"), [ADDRESS]
    )
    return warehouse["address"].raw.load(landing, run_time).rows


def raw_copy_or_abort(
    spark: SparkSession, data_dir: str, run_time: datetime = NEXT_LOAD
) -> DataFrame:
    """Load each landing folder atomically and report the outcome per folder."""
    landing, warehouse = restore(
        Dataset(spark, data_dir), new_scratch_path(spark, "copy")
    )

    def load_folders(tables: EntityTables) -> DataFrame:
        tables.raw.load(landing, run_time, OnMalformed.ABORT_FOLDER)
        return tables.raw.file_log()

    return loads.folder_loads(union_all(warehouse.for_each(load_folders)))


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary raw customer rows and the total row count, to spot-check a load."""
    return loads.preview(Dataset(spark, data_dir).raw(CUSTOMER))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files loaded into each raw table during the last hour."""
    return loads.load_history(Dataset(spark, data_dir).raw_tables())


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file content that was loaded into a raw table more than once."""
    return loads.resent_files(Dataset(spark, data_dir).raw_tables())


def load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag quantiles for delivery changes, per batch."""
    return loads.lag_quantiles(Dataset(spark, data_dir).raw(DELIVERY), DELIVERY)

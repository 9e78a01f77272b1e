"""The raw layer: landing files ingested into a table as text, each file exactly once."""

from collections.abc import Sequence
from datetime import datetime
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from tiffin.functions.sqltext import is_in, literal
from tiffin.model.schemas import column, raw_schema
from tiffin.model.spec import FILE_MD5, FILE_NAME, FILE_TIME, LOAD_TIME, Entity
from tiffin.operators.relational import aggregate, union_all
from tiffin.scratch import WriteResult, materialize
from tiffin.session import run_concurrently
from tiffin.sources.landing import FILE_FOLDER_EXPR, IS_WELL_FORMED, Landing
from tiffin.sources.store import Commit, Store, Table

_FILE_LOG_SCHEMA = StructType(
    [
        column("file_path", StringType(), "Path in the landing area"),
        column("md5", StringType(), "MD5 of the stored bytes"),
        column("size_bytes", LongType()),
        column("modified_at", TimestampNTZType()),
        column(
            "status",
            StringType(),
            "LOADED, ADOPTED, SKIPPED (loaded before), REJECTED, ABORTED or WITHDRAWN",
        ),
        column("records", LongType()),
        column("bad_records", LongType(), "Records with the wrong number of fields"),
        column("decoding_error", StringType()),
        column("run_ts", TimestampNTZType(), "Time of the load that met the file"),
    ]
)
_IS_INGESTED = "status IN ('LOADED', 'ADOPTED', 'SKIPPED')"
_LISTING_COLUMNS = ["file_path", "size_bytes", "modified_at"]
_PROVENANCE_EXPRS = [f"file_path AS {FILE_NAME}", f"md5 AS {FILE_MD5}"]
_FILE_COUNTS = {
    "loaded": "count_if(status = 'LOADED')",
    "rejected": "count_if(status = 'REJECTED')",
    "records": "coalesce(sum(if(status = 'LOADED', records, 0)), 0)",
}


class OnMalformed(Enum):
    """How a load handles a malformed file."""

    REJECT_FILE = "reject-file"
    """Log the file as REJECTED and load none of its rows."""
    ABORT_FOLDER = "abort-folder"
    """Also abort the other new files in its folder, which are logged as ABORTED and can be loaded later."""
    FAIL = "fail"
    """Raise an error and write nothing."""


class LoadError(RuntimeError):
    """Raised when a load is rejected. The raw table is unchanged."""


class LoadResult(NamedTuple):
    """The rows appended by one load, with file and row counts."""

    rows: DataFrame
    files_loaded: int = 0
    files_rejected: int = 0
    row_count: int = 0


class RawLayer:
    """An entity's raw table and its file ingestion log.

    A file is *new* unless the table already contains its path with the same checksum. A modified file
    is therefore loaded again, as is a copy under another name.
    """

    def __init__(self, store: Store, entity: Entity):
        self.store = store
        self.entity = entity
        store.declare(
            Table(
                "raw",
                raw_schema(entity),
                f"{entity.description}: the records as delivered",
                LOAD_TIME,
            ),
            Table(
                "files",
                _FILE_LOG_SCHEMA,
                f"{entity.description}: what became of each landed file",
            ),
        )

    def read(self, after: datetime | None = None) -> DataFrame:
        """Read the raw table, optionally limited to batches later than ``after``."""
        return self.store.read("raw", after)

    def file_log(self) -> DataFrame:
        """Read the file log, which has one row for each time a file was loaded, skipped, rejected or withdrawn."""
        return self.store.read("files")

    @property
    def latest_batch(self) -> datetime | None:
        return self.store.latest_time("raw")

    def adopt(self, df: DataFrame) -> None:
        """Append externally loaded raw rows and mark their source files as ingested."""
        files = aggregate(
            df.withColumnsRenamed(
                {FILE_NAME: "file_path", FILE_MD5: "md5", LOAD_TIME: "run_ts"}
            ),
            ["file_path", "md5", "run_ts"],
            modified_at=f"max({FILE_TIME})",
            records="count(*)",
            status="'ADOPTED'",
        )
        with self.store.commit() as commit:
            run_concurrently(
                self.store.spark,
                lambda: commit.append("raw", df),
                lambda: commit.append("files", files),
            )

    def load(
        self,
        landing: Landing,
        run_time: datetime,
        on_malformed: OnMalformed = OnMalformed.REJECT_FILE,
        prefixes: Sequence[str] = (),
    ) -> LoadResult:
        """Load the new, well-formed files as one batch with timestamp ``run_time``.

        ``prefixes`` restricts the load to specific files, folders or name prefixes of the entity.
        """
        if invalid_prefixes := [
            prefix
            for prefix in prefixes
            if not prefix.startswith(self.entity.landing_prefixes)
        ]:
            raise ValueError(
                f"{invalid_prefixes} lie outside the folders of {self.entity.name}"
            )
        listing = landing.files(*(prefixes or self.entity.landing_prefixes))
        return self.load_listed(landing, listing, run_time, on_malformed)

    def load_listed(
        self,
        landing: Landing,
        listing: DataFrame,
        run_time: datetime,
        on_malformed: OnMalformed = OnMalformed.REJECT_FILE,
    ) -> LoadResult:
        """Load the new, well-formed files in ``listing`` as one batch with timestamp ``run_time``.

        A loaded or rejected file whose size and modification time match the log is neither opened nor
        logged again, but a rejected one can still abort its folder or fail the load.
        """
        log = self.file_log()
        candidates = listing.join(
            log.filter(f"{_IS_INGESTED} OR status = 'REJECTED'"),
            _LISTING_COLUMNS,
            "left_anti",
        )
        ingested = (
            log.filter(_IS_INGESTED)
            .selectExpr("file_path", "md5", "true AS is_known")
            .distinct()
        )
        inspected = landing.inspect(candidates).join(
            ingested, ["file_path", "md5"], "left"
        )
        status_expr = f"if(is_known, 'SKIPPED', if({IS_WELL_FORMED}, 'LOADED', 'REJECTED')) AS status"
        counted = landing.counted(
            materialize(inspected, "inspection").rows,
            self.entity,
            wanted="is_known IS NULL",
        )
        files = materialize(
            counted.selectExpr("*", status_expr, f"{literal(run_time)} AS run_ts"),
            "verdicts",
        ).rows
        if on_malformed is not OnMalformed.REJECT_FILE:
            files = _enforce_atomic_load(
                files, log.join(listing, _LISTING_COLUMNS, "left_semi"), on_malformed
            )

        def append_records() -> WriteResult:
            records = landing.records(files.filter("status = 'LOADED'"), self.entity)
            return commit.append(
                "raw", records.selectExpr("*", f"{literal(run_time)} AS {LOAD_TIME}")
            )

        with self.store.commit() as commit:
            (_, log_metrics), (rows, raw_metrics) = run_concurrently(
                self.store.spark,
                lambda: commit.append("files", files, **_FILE_COUNTS),
                append_records,
            )
            if raw_metrics["row_count"] != log_metrics["records"]:
                raise LoadError(
                    f"{self.entity.name}: checked {log_metrics['records']} records but read {raw_metrics['row_count']}; "
                    "a file changed during the load"
                )
        return LoadResult(
            rows, log_metrics["loaded"], log_metrics["rejected"], log_metrics["records"]
        )

    def withdraw(
        self, commit: Commit, paths: DataFrame, run_time: datetime
    ) -> tuple[DataFrame, DataFrame]:
        """Log the files ingested from ``paths`` as WITHDRAWN; return the withdrawn rows and the remaining rows.

        A withdrawn file is not loaded again, but a corrected one under the same path is.
        """
        log = self.file_log()
        ingested = (
            log.filter(_IS_INGESTED)
            .join(paths, "file_path", "left_semi")
            .select("file_path", "md5")
            .distinct()
        )
        entries = ingested.selectExpr(
            "*", "'WITHDRAWN' AS status", f"{literal(run_time)} AS run_ts"
        )
        withdrawn = commit.append("files", entries).rows.selectExpr(*_PROVENANCE_EXPRS)
        raw = self.read()
        return raw.join(withdrawn, withdrawn.columns, "left_semi"), self.not_withdrawn(
            raw.join(withdrawn, withdrawn.columns, "left_anti")
        )

    def not_withdrawn(self, df: DataFrame) -> DataFrame:
        """Filter out raw rows that came from withdrawn files."""
        withdrawn = (
            self.file_log()
            .filter("status = 'WITHDRAWN'")
            .selectExpr(*_PROVENANCE_EXPRS)
        )
        return df.join(withdrawn, withdrawn.columns, "left_anti")


def query_landing_files(landing: Landing, entity: Entity) -> DataFrame:
    """Read the records of all the entity's decodable files, regardless of field count, without ingesting them."""
    inspected = materialize(
        landing.inspect(landing.files(*entity.landing_prefixes)), "inspection"
    ).rows
    return landing.records(
        materialize(landing.counted(inspected, entity), "verdicts").rows, entity
    )


def _enforce_atomic_load(
    files: DataFrame, unchanged_files: DataFrame, on_malformed: OnMalformed
) -> DataFrame:
    """Fail on a rejected file, or abort the new files in whichever of the entity's two folders contains it."""
    rejected = union_all([files, unchanged_files]).filter("status = 'REJECTED'")
    rejected_paths = rejected.selectExpr("file_path", f"{FILE_FOLDER_EXPR} AS folder")
    first_bad_files = dict(
        aggregate(rejected_paths, ["folder"], first="min(file_path)").collect()
    )
    if first_bad_files and on_malformed is OnMalformed.FAIL:
        raise LoadError(f"{min(first_bad_files.values())} is malformed")
    is_aborted = f"status = 'LOADED' AND {is_in(FILE_FOLDER_EXPR, first_bad_files)}"
    return files.selectExpr(
        "* EXCEPT (status)", f"if({is_aborted}, 'ABORTED', status) AS status"
    )

"""The landing area: a folder to which source systems deliver CSV files.

Files are UTF-8, and compressed if their name ends in ``.gz`` or ``.bz2``. Records end with a line feed;
the first line is a header and is ignored, as are empty lines. Fields are mapped by position and may be
double-quoted. ``\\N`` and an unquoted empty field are null; ``""`` is the empty string. A file is
*well-formed* if it decodes in this format and every record has the entity's number of fields.

Only Spark's CSV source parses and counts records. It is given exactly the selected files and is never
configured to ignore corrupt or missing input.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tiffin.functions.sqltext import any_of, literal, quoted
from tiffin.model.spec import FILE_MD5, FILE_NAME, FILE_TIME, Entity
from tiffin.operators.relational import aggregate, join_lookup, union_all
from tiffin.scratch import materialize, new_scratch_path
from tiffin.session import run_concurrently, copy_session
from tiffin.sources import file_tasks
from tiffin.sources.folders import Folder

cloudpickle.register_pickle_by_value(file_tasks)

# Spark CSV reader and writer options for the landing format.
CSV_DIALECT = {
    "sep": ",",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SCAN_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    # With column pruning, Spark would not detect records with the wrong number of fields.
    "columnPruning": "false",
    "columnNameOfCorruptRecord": "_misfit",
}

# Spark's parser preallocates space for maxColumns fields. A line's byte length bounds its field count.
# A multiline record is allowed this many extra fields, and one that exceeds the limit fails the job.
_MAX_EXTRA_FIELDS = 1 << 20

# Folders down to this depth, such as delta/menu/2024-03-08, are distributed across tasks for listing.
_LISTING_DEPTH = 3

# The approximate maximum bytes hashed per task, and the cost of opening a file in equivalent bytes read.
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 32 << 10

# The cost of initializing the CSV parser for a file, in equivalent bytes parsed. Spark defaults to 4 MB.
_PARSER_OPEN_COST_BYTES = 256 << 10

# Broadcast file metadata for up to this many files. Above that, use a shuffle hash join, so each task holds
# only its files' metadata and streams the records. Spark's default sort-merge join would sort the records.
_BROADCAST_FILES = 50_000

# The landing folder of a file, such as delta/menu.
FILE_FOLDER_EXPR = "substring_index(file_path, '/', 2)"

# A predicate on the rows returned by ``Landing.counted``.
IS_WELL_FORMED = "decoding_error IS NULL AND bad_records = 0"

_LISTING_SCHEMA = "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
_CHECKSUM_SCHEMA = (
    "file_path STRING, size_bytes BIGINT, md5 STRING, modified_at TIMESTAMP_NTZ"
)
_INSPECTION_SCHEMA = (
    f"{_CHECKSUM_SCHEMA}, decoding_error STRING, "
    "source STRING, is_copy BOOLEAN, is_line_per_record BOOLEAN, body_bytes BIGINT, longest_line BIGINT"
)

# The path is URL-encoded, except that plus signs are literal.
_SCANNED_PATH_EXPR = "url_decode(replace(_metadata.file_path, '+', '%2B'))"

# Strips the quoted fields from a record with the wrong field count, so its delimiters can be counted.
_STRIP_QUOTED_FIELDS_EXPR = (
    r"""regexp_replace(ltrim('\n', _misfit), r'(?<![^,])"(?:[^"]++|"")*+"', '')"""
)


class Landing:
    """A landing folder. Input and output file paths are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def unpack(self, archive_df: DataFrame) -> None:
        """Write rows of ``file_path``, ``modified_at`` and ``content`` as files, from the executors.

        Modification times are preserved on mounted file systems; other storage systems set their own.
        """
        self.folder.make()
        files_df = archive_df.selectExpr("file_path", "modified_at", "content")
        self._run(files_df, file_tasks.put_file, "file_path STRING").write.format(
            "noop"
        ).mode("append").save()

    def files(self, *prefixes: str) -> DataFrame:
        """List the path, size and modification time of files matching any prefix: a file, folder or partial name."""
        root_prefixes = {
            prefix
            for prefix in prefixes
            if not prefix.startswith(tuple(set(prefixes) - {prefix}))
        }
        prefix_literals = ", ".join(map(literal, sorted(root_prefixes)))
        prefix_ids_df = self.spark.range(
            len(root_prefixes), numPartitions=len(root_prefixes)
        )
        entries_df = prefix_ids_df.selectExpr(
            f"array({prefix_literals})[id] AS file_path"
        )
        for _ in range(
            max(1, _LISTING_DEPTH - min(prefix.count("/") for prefix in root_prefixes))
        ):
            listing_df = self._run(
                entries_df, file_tasks.list_entries, _LISTING_SCHEMA, False
            )
            entries_df = listing_df.repartition(
                self.spark.sparkContext.defaultParallelism, "file_path"
            )
        return self._run(entries_df, file_tasks.list_entries, _LISTING_SCHEMA, True)

    def described(self, paths_df: DataFrame) -> DataFrame:
        """Return the path, size and modification time of the files in ``file_path``, without listing any folder."""
        return self._run(
            paths_df.select("file_path"), file_tasks.describe_file, _LISTING_SCHEMA
        )

    def checksums(self, files_df: DataFrame) -> DataFrame:
        """Add the ``md5`` of each file's stored bytes to a file listing."""
        return self._run(
            self._spread(files_df), file_tasks.checksum_file, _CHECKSUM_SCHEMA
        )

    def inspect(self, files_df: DataFrame) -> DataFrame:
        """Add ``md5``, ``decoding_error`` and read metadata to a file listing. Materialize the result before use."""
        scratch_path = Folder(self.spark, new_scratch_path(self.spark, "copies")).path
        return self._run(
            self._spread(files_df),
            file_tasks.inspect_file,
            _INSPECTION_SCHEMA,
            scratch_path,
        )

    def counted(
        self, files_df: DataFrame, entity: Entity, wanted: str = "true"
    ) -> DataFrame:
        """Add ``records`` and ``bad_records`` counts to inspected files, reading only those that match ``wanted``.

        An unclosed quote is reported as the file's ``decoding_error``.
        """
        counts_df = aggregate(
            self._scan(files_df.where(wanted), entity),
            ["file_path"],
            scanned="count_if(NOT _is_end_mark)",
            misfits="count_if(_misfit IS NOT NULL AND NOT _is_end_mark)",
            is_left_open="bool_or(is_copy) AND NOT bool_or(_is_end_mark)",
        )
        return files_df.join(counts_df, "file_path", "left").selectExpr(
            "* EXCEPT (decoding_error, scanned, misfits, is_left_open)",
            "if(is_left_open, 'a quote is never closed', decoding_error) AS decoding_error",
            "if(NOT is_left_open, scanned, 0) AS records",
            "if(NOT is_left_open, misfits, 0) AS bad_records",
        )

    def records(self, files_df: DataFrame, entity: Entity) -> DataFrame:
        """Read the records of counted files with provenance columns. Short records are padded and long ones truncated."""
        records_df = self._scan(files_df.where("records > 0"), entity).where(
            "NOT _is_end_mark"
        )
        provenance_exprs = (
            f"file_path AS {FILE_NAME}",
            f"modified_at AS {FILE_TIME}",
            f"md5 AS {FILE_MD5}",
        )
        return records_df.selectExpr(*map(quoted, entity.raw_fields), *provenance_exprs)

    def bad_records(self, entities: Sequence[Entity]) -> DataFrame:
        """Return the records that would abort a load, by file and position. Record 0 denotes an undecodable file."""
        listing_df = self.files(
            *(prefix for entity in entities for prefix in entity.landing_prefixes)
        )
        inspected_df = materialize(self.inspect(listing_df), "inspection").rows
        steps = [
            partial(
                self._bad_records,
                inspected_df.where(is_in_entity_folders([entity])),
                entity,
            )
            for entity in entities
        ]
        return union_all(run_concurrently(self.spark, *steps))

    def arrivals(self, entity: Entity) -> DataFrame:
        """Stream the ``file_path`` of each new file that Spark's file source discovers, without opening it."""
        for prefix in entity.landing_prefixes:
            self.folder.make(prefix)
        folders = ",".join(prefix.rstrip("/") for prefix in entity.landing_prefixes)
        schema = (
            "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
        )
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(schema)
            .option("maxFileAge", "36500d")
        )
        files_df = reader.load(
            f"{_escape_glob(self.folder.path)}/{{{folders}}}", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            f"substring({_SCANNED_PATH_EXPR}, {len(self.folder.path) + 2}) AS file_path"
        )

    def _bad_records(self, files_df: DataFrame, entity: Entity) -> DataFrame:
        """Locate an entity's bad records by rereading malformed files unsplit, so that record ids are consecutive.

        A file's valid records are aggregated into one row before the shuffle; they are only needed to find its first id.
        """
        malformed_df = materialize(
            self.counted(files_df, entity).where(f"NOT ({IS_WELL_FORMED})"), "malformed"
        ).rows
        records_df = self._scan(
            malformed_df.withColumn("is_line_per_record", lit(False)), entity
        ).where("NOT _is_end_mark")
        field_counts_df = records_df.selectExpr(
            "*",
            "if(_misfit IS NULL, NULL, _row) AS bad_row",
            f"regexp_count({_STRIP_QUOTED_FIELDS_EXPR}, ',') + 1 AS found_fields",
        )
        numbered_df = aggregate(
            field_counts_df,
            ["file_path", "bad_row", "found_fields"],
            first_row="min(_row)",
        ).selectExpr(
            "*",
            "bad_row - min(first_row) OVER (PARTITION BY file_path) + 1 AS record_no",
        )
        undecodable_df = malformed_df.where("decoding_error IS NOT NULL").selectExpr(
            "file_path", "0L AS record_no"
        )
        return union_all(
            [numbered_df.where("record_no > 0"), undecodable_df]
        ).selectExpr(
            "file_path",
            "record_no",
            f"{len(entity.fields)} AS expected_fields",
            "found_fields",
        )

    def _scan(self, files_df: DataFrame, entity: Entity) -> DataFrame:
        """Read inspected, decodable files as strings, keeping the raw text of records with the wrong field count.

        Only the paths and their read settings are collected to the driver, as Spark's file index needs the paths. A file
        with one record per line may be split across tasks. A file whose size changed since inspection fails the job.
        """
        readable_df = files_df.where("decoding_error IS NULL AND body_bytes > 0")
        max_columns_by_mode = defaultdict(dict)
        max_columns_expr = f"least(body_bytes, longest_line + if(is_line_per_record, 0, {_MAX_EXTRA_FIELDS})) + {len(entity.fields)}"
        for source_path, is_multiline, max_columns in readable_df.selectExpr(
            "source", "NOT is_line_per_record", max_columns_expr
        ).collect():
            max_columns_by_mode[is_multiline][_escape_glob(source_path)] = max_columns

        schema = ", ".join(
            f"{quoted(name)} STRING" for name in (*entity.file_fields, "_misfit")
        )
        metadata_exprs = (
            f"{_SCANNED_PATH_EXPR} AS source",
            "_metadata.file_size AS _size",
            "monotonically_increasing_id() AS _row",
        )
        session = _create_small_files_session(self.spark)
        scan_dfs = [
            session.read.options(
                **_SCAN_OPTIONS,
                multiLine=is_multiline,
                maxColumns=max(max_columns_by_path.values()),
            )
            .csv(list(max_columns_by_path), schema)
            .selectExpr("*", *metadata_exprs)
            for is_multiline, max_columns_by_path in max_columns_by_mode.items()
        ]
        # A union inherits the session of its first input, so prepend an empty one to run later steps in the caller's session.
        scan_schema = StructType.fromDDL(
            f"{schema}, source STRING, _size BIGINT, _row BIGINT"
        )
        scan_dfs.insert(0, self.spark.sql("SELECT NULL WHERE false").to(scan_schema))
        file_metadata_df = readable_df.select(
            "source", "file_path", "size_bytes", "modified_at", "md5", "is_copy"
        )
        join_strategy = (
            "broadcast"
            if sum(map(len, max_columns_by_mode.values())) <= _BROADCAST_FILES
            else "shuffle_hash"
        )
        checked_path_expr = "if(is_copy OR _size = size_bytes, file_path, raise_error(source || ' changed while it was read'))"
        return join_lookup(
            union_all(scan_dfs), file_metadata_df.hint(join_strategy), ["source"]
        ).selectExpr(
            "* EXCEPT (file_path)",
            f"{checked_path_expr} AS file_path",
            f"is_copy IS TRUE AND {quoted(entity.file_fields[0])} <=> md5 AS _is_end_mark",
        )

    def _spread(self, files_df: DataFrame) -> DataFrame:
        """Distribute files round-robin, largest first, across a number of partitions based on their total size.

        The listing is materialized first, so a retried task distributes the same files even if more have arrived.
        """
        listing_df, metrics = materialize(
            files_df,
            "listing",
            work=f"coalesce(sum(size_bytes + {_OPEN_COST_BYTES}), 0)",
        )
        bytes_per_task = min(
            max(metrics["work"] // self.spark.sparkContext.defaultParallelism, 1 << 20),
            _TASK_BYTES,
        )
        num_partitions = max(
            1, min(metrics["work"] // bytes_per_task, metrics["row_count"])
        )
        partition_id_expr = f"CAST(((monotonically_increasing_id() & 4294967295) + spark_partition_id()) % {num_partitions} AS INT) AS _turn"
        sorted_df = listing_df.sortWithinPartitions(
            desc("size_bytes"), "file_path"
        ).selectExpr("*", partition_id_expr)
        return sorted_df.repartitionById(num_partitions, "_turn").drop("_turn")

    def _run(self, df: DataFrame, task: Callable, schema: str, *args) -> DataFrame:
        return _map_rows(df, partial(task, self.folder.path, *args), schema)


def is_in_entity_folders(entities: Iterable[Entity]) -> str:
    """Build a SQL predicate that checks whether ``file_path`` is in any of the entities' landing folders."""
    prefixes = [prefix for entity in entities for prefix in entity.landing_prefixes]
    return any_of(f"startswith(file_path, {literal(prefix)})" for prefix in prefixes)


def write_csv(
    df: DataFrame, entity: Entity, path: str, compression: str = "none"
) -> None:
    """Write the entity's source fields to a new folder of files in the landing format."""
    source_fields_df = df.selectExpr(*map(quoted, entity.file_fields))
    source_fields_df.write.options(
        **CSV_DIALECT, header="true", compression=compression
    ).csv(path)


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned for many small files. By default Spark starts a task per file just to look up its size."""
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": _PARSER_OPEN_COST_BYTES,
    }
    return copy_session(spark, defaults)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _map_rows(df: DataFrame, task: Callable, schema: str) -> DataFrame:
    output_schema = StructType.fromDDL(schema)
    return df.mapInArrow(
        partial(file_tasks.per_row, task, to_arrow_schema(output_schema)), output_schema
    )

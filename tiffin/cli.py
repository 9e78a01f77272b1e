"""The command line: load a landing folder, look after a warehouse, or run a ready-made query."""

import argparse
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tiffin.model.entities import ENTITIES
from tiffin.model.legacy import LEGACY_ENTITIES
from tiffin.model.spec import Entity
from tiffin.plans.clean import OnInvalid
from tiffin.plans.raw import OnMalformed
from tiffin.plans.views import create_views
from tiffin.plans.warehouse import EntityTables, ErrorPolicy, Warehouse, run_warehouse
from tiffin.queries.catalog import QUERIES
from tiffin.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    options = _build_parser().parse_args(argv)
    options.action(SparkSession.getActiveSession() or build_session(), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    entities = _select_entities(
        options, LEGACY_ENTITIES if options.legacy_rules else ENTITIES
    )
    error_policy = ErrorPolicy(
        OnMalformed(options.on_malformed),
        OnInvalid(options.on_invalid),
        options.unique_keys,
    )
    paths = options.landing, options.warehouse
    run_warehouse(
        spark, *paths, entities, options.run_time, error_policy, options.prefixes
    ).show(truncate=False)


def _show_status(spark: SparkSession, options: argparse.Namespace) -> None:
    for name, tables in Warehouse(
        spark, options.warehouse, _select_entities(options)
    ).entities.items():
        watermarks = {
            "loaded": tables.raw.latest_batch,
            "clean": tables.clean.feed.position,
        }
        if tables.dimension:
            watermarks["dimension"] = tables.dimension.feed.position
        print(
            f"{name}:",
            ", ".join(
                f"{layer} through {ts or 'nothing'}" for layer, ts in watermarks.items()
            ),
        )


def _reset_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    Warehouse(spark, options.warehouse, _select_entities(options)).for_each(
        EntityTables.reset
    )


def _list_unused_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    for tables in Warehouse(
        spark, options.warehouse, _select_entities(options)
    ).entities.values():
        for path in tables.store.unused_paths():
            print(path)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    create_views(
        Warehouse(spark, options.warehouse, _select_entities(options)), options.masked
    )
    _write_or_show(spark.sql(options.statement), options.output)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(QUERIES[options.name](spark, options.data), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _select_entities(
    options: argparse.Namespace, entities: dict[str, Entity] = ENTITIES
) -> list[Entity]:
    return [entities[name] for name in options.entities or entities]


def _parse_utc_timestamp(text: str) -> datetime:
    ts = datetime.fromisoformat(text)
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_warehouse_command(
        name: str, action, summary: str, needs_entities: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--warehouse", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--entities", nargs="+", choices=ENTITIES, required=needs_entities
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_warehouse_command(
        "run", _run, "load new files and bring all layers up to date"
    )
    run_parser.add_argument(
        "--landing", required=True, help="folder with initial/ and delta/ in it"
    )
    run_parser.add_argument(
        "--prefixes",
        nargs="+",
        default=[""],
        help="load only these files, folders or name prefixes",
    )
    run_parser.add_argument(
        "--run-time",
        type=_parse_utc_timestamp,
        help="ISO time of the batch; UTC unless it has an offset",
    )
    run_parser.add_argument(
        "--on-malformed",
        choices=[policy.value for policy in OnMalformed],
        default="reject-file",
    )
    run_parser.add_argument(
        "--on-invalid",
        choices=[policy.value for policy in OnInvalid],
        default="quarantine",
    )
    run_parser.add_argument(
        "--unique-keys", action="store_true", help="fail if a batch repeats a key"
    )
    run_parser.add_argument(
        "--legacy-rules",
        action="store_true",
        help="merge as the legacy SQL warehouse does",
    )
    add_warehouse_command("status", _show_status, "show how far each layer has come")
    add_warehouse_command(
        "reset", _reset_tables, "empty the tables of some entities", needs_entities=True
    )
    add_warehouse_command(
        "unused", _list_unused_paths, "list the paths that no table uses any more"
    )

    sql_parser = add_warehouse_command(
        "sql",
        _run_sql,
        "run Spark SQL on views such as menu_raw, menu_clean and menu_dimension",
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--masked", action="store_true", help="mask the tagged columns"
    )

    query_parser = subparsers.add_parser(
        "query",
        help="run a ready-made query on exported tables",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}\n      {QUERIES[name].__doc__}" for name in sorted(QUERIES)
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of exported Parquet tables"
    )
    query_parser.set_defaults(action=_run_query)
    for subparser in (sql_parser, query_parser):
        subparser.add_argument(
            "--output",
            help="new folder for the whole result; otherwise its first rows are shown",
        )
    return parser

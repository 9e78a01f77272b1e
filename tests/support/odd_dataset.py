"""Generate a small random dataset dominated by edge cases.

All names, numbers and addresses are synthetic, and some files are deliberately corrupted.
Values are drawn from short lists so that ties, reverted updates, resent records and shared contact details are common.
"""

import gzip
import hashlib
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from tiffin.functions.parsing import ISO_TIME
from tiffin.model.entities import ENTITIES
from tiffin.model.spec import AUDIT_COLUMNS, Entity, Field

TIMESTAMP_TYPE = pa.timestamp("us")

# One batch falls in New York's DST gap, some batches share a day, and some days have no batch.
BATCH_TIMES = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2024, 3, 1, 2),
    datetime(2024, 3, 2, 12),
    datetime(2024, 3, 3, 12),
    datetime(2024, 3, 3, 12, 0, 0, 1),
    datetime(2024, 3, 6, 1, 30),
    datetime(2024, 3, 6, 2, 30),
]
_DIRTY_BATCH_TIMES = BATCH_TIMES[1::2]

_INVALID_NUMBERS = [None, "", "n/a", "1,5", "\t3", "1e40", "٣", "0x1", "3d"]
_INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2023-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-3-1 10:00:00",
    " 2024-03-01",
]
_TEXTS = [
    "a",
    "a",
    "a",
    "b",
    "A",
    "",
    " a ",
    "a\t",
    "é",
    "😀",
    "\uffff",
    'x,"y"\nz',
    "c\\d",
    "e\rf",
]
_FIELD_CHOICES = {
    "state": [
        "Karnataka",
        "Delhi",
        "Delhi",
        "Jammu and Kashmir",
        "New Delhi",
        "560001",
    ],
    "city": ["Bangalore", "Bengaluru", "New Delhi", "Jammu", "Agra"],
    "zipcode": ["560001", "560001", "560001", "560002"],
    "pincode": ["560001", "Delhi", "5600012", None],
    "activeflag": ["Yes", "Yes", "No"],
    "openstatus": ["Open", "Closed", "open", None],
    "availability": ["true", "TRUE", "False", " true", "yes", None],
    "deliverystatus": [
        "Delivered",
        "Delivered",
        "Delivered",
        "Assigned",
        "delivered",
        "(none)",
        None,
    ],
    "estimatedtime": ["20 mins", "35 mins", "050 mins", "1000 mins", "soon", None],
    "itemname": ["Plain Dal", "Hot Dal ", "Sweet Lassi", "", "Naan"],
    "category": ["Curries", "Curries  ", "Drinks", " ", None],
    "vehicletype": ["Bike", "Van"],
}
_ID_RANGES = {
    "locationid": 6,
    "deliveryagentid": 8,
    "orderid": 2,
    "restaurantid": 12,
    "customerid": 60,
}


def write(output_dir: Path, seed: int, rows_per_batch: int = 25) -> None:
    """Write all tables as Parquet files. Every table is empty when ``rows_per_batch`` is 0."""
    rng, files = random.Random(seed), []
    for entity in ENTITIES.values():
        landed_files = _generate_landed_files(rng, entity) if rows_per_batch else []
        files.extend(landed_files)
        columns = {
            name: TIMESTAMP_TYPE if name.endswith("_ts") else pa.string()
            for name in (*entity.raw_fields, *AUDIT_COLUMNS)
        }
        _write_parquet(
            output_dir,
            f"raw_{entity.name}",
            columns,
            _generate_raw_rows(rng, entity, rows_per_batch, landed_files),
        )
    _write_parquet(
        output_dir,
        "landing_files",
        {
            "file_path": pa.string(),
            "modified_at": TIMESTAMP_TYPE,
            "content": pa.binary(),
        },
        files,
    )
    _write_menu_history(output_dir, rng, rows_per_batch * 8)
    _write_lineage(output_dir, rng, rows_per_batch * 2)


def csv_text(records: list[list[str | None]]) -> str:
    """Serialize records in the landing CSV format, without adding a header."""

    def format_field(value: str | None) -> str:
        if value is None:
            return "\\N"
        return (
            '"' + value.replace('"', '""') + '"'
            if value == "" or set(value) & set(',"\n')
            else value
        )

    return "".join(",".join(map(format_field, record)) + "\n" for record in records)


def _write_parquet(
    output_dir: Path, table_name: str, columns: dict[str, pa.DataType], rows: list
) -> None:
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(table, output_dir / f"{table_name}.parquet")


def _random_value(
    rng: random.Random, entity: Entity, field: Field, day: str, is_dirty: bool
) -> str | None:
    should_corrupt = (
        is_dirty or not (field.required or field.strict)
    ) and rng.random() < 0.06
    if field.raw in ("mobile", "email"):
        number = rng.randrange(70)
        return rng.choice(
            [f"m{number}", f"m{number}", f" M{number} ", f"İ{number}", " ", None]
        )
    if field.raw == "customerid" or field.data_type == LongType():
        number = rng.randint(1, _ID_RANGES.get(field.raw, 20))
        representations = [str(number)] * 12 + [
            f"00{number}",
            f" {number}.0 ",
            f"+{number - 1}.5",
            f"{number}0e-1",
        ]
        return rng.choice(_INVALID_NUMBERS if should_corrupt else representations)
    if isinstance(field.data_type, DecimalType):
        amounts = ["4.5", "4.50", "4.495", "0", "-1.005", ".5", "99.6", "1.2e2", "2500"]
        return rng.choice(_INVALID_NUMBERS if should_corrupt else amounts)
    if field.data_type == DateType():
        return rng.choice(["1990-01-31", "1990-02-30", "1990-1-1", "1000-01-01", None])
    if isinstance(field.data_type, TimestampType | TimestampNTZType):
        return (
            rng.choice(_INVALID_TIMESTAMPS)
            if should_corrupt
            else _random_timestamp_string(rng, entity, field, day)
        )
    if should_corrupt:
        return (
            "é" * (field.max_length + rng.randrange(2))
            if is_dirty and field.max_length
            else None
        )
    return rng.choice(_FIELD_CHOICES.get(field.raw, _TEXTS))


def _random_timestamp_string(
    rng: random.Random, entity: Entity, field: Field, day: str
) -> str | None:
    early_times = ["02:30:00", "12:00:00", "12:20:00"]
    late_times = ["12:20:00", "12:59:59", "16:00:00"]
    time_str = rng.choice(late_times if field.raw == "deliverydate" else early_times)
    if not field.required and rng.random() < 0.2:
        return None
    if field.reader is ISO_TIME:
        return rng.choice(
            [
                day,
                f"{day} {time_str}",
                f"{day}T{time_str}.123456789Z",
                f"{day}T{time_str}+05:30",
            ]
        )
    separator = "T" if entity.name in ("customer", "address") else " "
    return (
        day
        + separator
        + time_str
        + ("" if entity.name == "location" else rng.choice(["", "", ".5", ".1234567"]))
    )


def _generate_records(
    rng: random.Random, entity: Entity, count: int, is_dirty: bool, history: list[list]
) -> list[list]:
    """Generate a mix of new records and records resent from ``history``, either unchanged or with one field updated."""
    records = []
    for _ in range(count):
        day = rng.choice(["2023-03-12", "2024-03-03", "2024-03-05"])
        record = [
            _random_value(rng, entity, field, day, is_dirty) for field in entity.fields
        ]
        if history and rng.random() < 0.6:
            changed_index = rng.randrange(1, len(record) + 2)
            record = [
                record[i] if i == changed_index else old
                for i, old in enumerate(rng.choice(history))
            ]
        records.append(record)
        if not is_dirty:
            history.append(record)
    return records


def _generate_raw_rows(
    rng: random.Random, entity: Entity, rows_per_batch: int, landed_files: list[tuple]
) -> list[list]:
    source_files = [
        (f"delta/{entity.folder}/{name}.csv", checksum)
        for name in "xyZ"
        for checksum in ("aa", "bb")
    ]
    if landed_files:
        (loaded_path, _, content), (rewritten_path, _, _) = landed_files[:2]
        source_files += [
            (loaded_path, hashlib.md5(content).hexdigest()),
            (rewritten_path, "cc"),
        ]
    rows, history = [], []
    for batch_ts in BATCH_TIMES[rng.randrange(2) :]:
        for record in _generate_records(
            rng, entity, rows_per_batch, batch_ts in _DIRTY_BATCH_TIMES, history
        ):
            path, checksum = rng.choice(source_files)
            if (
                entity.name == "address"
                and record[entity.raw_fields.index("state")] == "560001"
            ):
                path = rng.choice([path, "delta/customer-address/swapped.csv"])
            row = [
                *record,
                path,
                batch_ts - timedelta(hours=rng.randrange(2)),
                checksum,
                batch_ts,
            ]
            rows.extend([row] * rng.choice([1, 1, 1, 2]))
    rng.shuffle(rows)
    return rows


def _generate_landed_files(rng: random.Random, entity: Entity) -> list[tuple]:
    def make_body() -> bytes:
        null_marker = rng.choice(["\\N", "", '"\\N"'])
        return (
            csv_text(_generate_records(rng, entity, 4, True, []))
            .replace("\\N", null_marker)
            .encode()
        )

    header = b"any,header\n"
    loaded_content = header + make_body()
    well_formed_files = {
        "loaded.csv": loaded_content,
        "rewritten.csv": header + make_body(),
        "copy of+loaded 100%.csv": loaded_content,
        "deep/day=1/packed.csv.gz": gzip.compress(header + make_body())
        + gzip.compress(make_body()),
        "gaps [1].txt": header + b"\n" + make_body() + b"\n\n" + make_body()[:-1],
        "_hidden.csv": header + make_body(),
        "at 02:00.csv": header + make_body(),
        "open quote in header.csv": b'"any,header\n' + make_body(),
        "header only.csv": header,
        "empty.csv": b"",
    }
    malformed_files = {
        "short.csv": header + make_body() + b' \n"a,b",\n',
        "long.csv": header + make_body()[:-1] + b",\n" + make_body(),
        "cut off.csv.gz": gzip.compress(header + make_body())[:-9],
        "not packed.csv.gz": header + make_body(),
        "latin.csv": header + b"\xe9" + make_body(),
        "open quote.csv": header + make_body() + b'"1,',
    }
    contents = {
        f"delta/{entity.folder}/{name}": content
        for name, content in well_formed_files.items()
    }
    contents[f"initial/{entity.folder}/first.csv"] = header + make_body()
    contents[f"delta/{entity.folder}-old/stray.csv"] = header + make_body()
    for name in rng.sample(sorted(malformed_files), rng.choice([0, 2, 4])):
        contents[
            f"{rng.choice(['initial', 'initial', 'delta'])}/{entity.folder}/{name}"
        ] = malformed_files[name]
    return [
        (
            path,
            datetime(2024, 3, 8) - timedelta(microseconds=rng.randrange(10**13)),
            content,
        )
        for path, content in contents.items()
    ]


def _write_menu_history(output_dir: Path, rng: random.Random, count: int) -> None:
    image_columns = {
        "menu_id": pa.int64(),
        "restaurant_id_fk": pa.int64(),
        "item_name": pa.string(),
        "description": pa.string(),
        "price": pa.decimal128(10, 2),
        "category": pa.string(),
        "availability": pa.bool_(),
        "item_type": pa.string(),
    }
    row_images = [
        (1, "ab", "c", Decimal("0.50"), "Rice", True, "Veg"),
        (1, "a", "bc", Decimal("0.50"), "Rice", True, "Veg"),
        (1, "ab", "c", Decimal("-7.00"), "", False, "Veg"),
        (1, "ab", "c", Decimal("-7.00"), None, False, "Veg"),
    ]

    def random_timestamp() -> datetime:
        return datetime(2024, rng.randint(1, 2), 1) + timedelta(
            minutes=10 * rng.randint(-6, 12)
        )

    versions, changes = [], []
    for change_id in range(count):
        end_ts = rng.choice([None, random_timestamp()])
        is_current = (end_ts is None) != (rng.random() < 0.2)
        menu_id = rng.choice([1, rng.randint(2, 50), rng.randint(2, 50)])
        version = (
            rng.choice([None, 7]),
            menu_id,
            *rng.choice(row_images),
            random_timestamp(),
            end_ts,
            is_current,
        )
        versions += [version] * rng.choice([1, 1, 2])
        action = rng.choice(
            ["INSERT", "INSERT", "INSERT", "DELETE", "DELETE", "insert"]
        )
        change = (
            change_id,
            rng.choice(BATCH_TIMES),
            action,
            rng.random() < 0.6,
            rng.randint(30, 60),
        )
        changes += [(*change, *rng.choice(row_images))] * rng.choice([1, 1, 2])
    scd_columns = {
        "eff_start_date": TIMESTAMP_TYPE,
        "eff_end_date": TIMESTAMP_TYPE,
        "is_current": pa.bool_(),
    }
    _write_parquet(
        output_dir,
        "stored_menu_dim",
        {"menu_dim_hk": pa.int64(), **image_columns, **scd_columns},
        versions,
    )
    cdc_columns = {
        "change_id": pa.int64(),
        "commit_ts": TIMESTAMP_TYPE,
        "change_action": pa.string(),
        "is_update": pa.bool_(),
    }
    _write_parquet(output_dir, "menu_feed", {**cdc_columns, **image_columns}, changes)


def _write_lineage(output_dir: Path, rng: random.Random, count: int) -> None:
    tables = ["clean.restaurant_location", *(f"mart.t{i}" for i in range(count))]
    edges = [
        (source, "a", target, "a")
        for source, target in zip(tables[: count // 2], tables[1:])
    ]
    tags = []
    for _ in range(count):
        source = rng.randrange(count)
        target = min(
            source + rng.choice([0, 1, 2, 3, -2] if source > count // 2 else [0, 1, 2]),
            count,
        )
        edge = (
            tables[source],
            rng.choice(["a", "b", None]),
            tables[target],
            rng.choice(["a", "b", "A"]),
        )
        edges += [edge] * rng.choice([1, 2])
        table, column = rng.choice(
            [(tables[source], "a"), (tables[target], "b"), ("stage.restaurant", "name")]
        )
        tags.append(
            (
                table,
                column,
                rng.choice(["PII", "PRICE", "SENSITIVE", "EMAIL", "pii", None]),
            )
        )
    if count:
        edges += [
            ("stage.menu", "price", "clean.menu", column)
            for column in ("price", "cost", None)
        ]
        tags += [
            ("stage.restaurant", "latitude", "PRICE"),
            ("stage.restaurant", "locality", "SENSITIVE"),
        ]
    edge_columns = ["source_table", "source_column", "target_table", "target_column"]
    _write_parquet(
        output_dir, "lineage_edges", dict.fromkeys(edge_columns, pa.string()), edges
    )
    _write_parquet(
        output_dir,
        "column_tags",
        dict.fromkeys(["table_name", "column_name", "tag"], pa.string()),
        tags,
    )

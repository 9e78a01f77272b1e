"""Reference implementation of landing file parsing and ingestion, processing one file and field at a time."""

import gzip
import hashlib
import re
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa

from tests.support.results import Database
from tiffin.model.entities import ENTITIES
from tiffin.model.spec import Entity
from tiffin.queries import NEXT_LOAD

_CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*+)"|([^",\n][^,\n]*|))(,|\n|\Z)')


@dataclass
class LandedFile:
    entity: Entity
    path: str
    modified_at: datetime
    md5: str
    is_new: bool
    records: list[list[str | None]] | None

    @property
    def is_well_formed(self) -> bool:
        return self.records is not None and all(
            len(record) == len(self.entity.fields) for record in self.records
        )

    def rows(self, **extra_columns) -> list[dict]:
        """Return the records as dicts, null-padded or truncated to the entity's fields, with audit columns added."""
        names = self.entity.file_fields
        audit = {
            "_stg_file_name": self.path,
            "_stg_file_load_ts": self.modified_at,
            "_stg_file_md5": self.md5,
            **extra_columns,
        }
        return [
            {**dict.fromkeys(names), **dict(zip(names, record)), **audit}
            for record in self.records or []
        ]


def parse_file(path: str, content: bytes) -> list[list[str | None]] | None:
    """Parse a CSV file into records, skipping the header. Return None if it cannot be decoded or parsed."""
    try:
        text = (gzip.decompress(content) if path.endswith(".gz") else content).decode()
    except (OSError, EOFError, UnicodeDecodeError):
        return None
    text = text.partition("\n")[2]
    position = 0
    records = []
    record = []
    while position < len(text) or record:
        field_match = _CSV_FIELD_PATTERN.match(text, position)
        if field_match is None:
            return None
        position = field_match.end()
        if record or field_match[0] != "\n":
            value = (
                field_match[2] or None
                if field_match[1] is None
                else field_match[1].replace('""', '"')
            )
            record.append(None if value == "\\N" else value)
        if record and field_match[3] != ",":
            records.append(record)
            record = []
    return records


def read_landed_files(database: Database, entity: Entity) -> list[LandedFile]:
    loaded_files = {
        (row["_stg_file_name"], row["_stg_file_md5"])
        for row in database.run(f"FROM raw_{entity.name}")
    }
    files = []
    for row in database.run("SELECT * FROM landing_files"):
        path = row["file_path"]
        md5 = hashlib.md5(row["content"]).hexdigest()
        if path.startswith(entity.landing_prefixes):
            records = parse_file(path, row["content"])
            files.append(
                LandedFile(
                    entity,
                    path,
                    row["modified_at"],
                    md5,
                    (path, md5) not in loaded_files,
                    records,
                )
            )
    return files


def expected_appended_rows(
    database: Database, entity: Entity, get_load_time=lambda path: NEXT_LOAD
) -> list[dict]:
    """Return the rows that new, well-formed files append to the entity's raw table."""
    files = [
        file
        for file in read_landed_files(database, entity)
        if file.is_new and file.is_well_formed
    ]
    return [
        row
        for file in files
        for row in file.rows(_copy_data_ts=get_load_time(file.path))
    ]


def simulate_next_load(data_dir: str, get_load_time=lambda path: NEXT_LOAD) -> Database:
    """Return a database over the dataset with rows from new files appended to each raw table."""
    database = Database(data_dir)
    for entity in ENTITIES.values():
        if rows := expected_appended_rows(database, entity, get_load_time):
            database.connection.register("appended", pa.Table.from_pylist(rows))
            database.connection.execute(
                f"""CREATE TABLE loaded_{entity.name} AS FROM raw_{entity.name};
                    INSERT INTO loaded_{entity.name} BY NAME FROM appended;
                    CREATE OR REPLACE VIEW raw_{entity.name} AS FROM loaded_{entity.name}"""
            )
    return database

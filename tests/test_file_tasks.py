"""Test file inspection against a reference model of the format, using arbitrary and corrupt input."""

import bz2
import gzip
import hashlib
import re
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.landing_model import parse_file
from tests.support.odd_dataset import csv_text
from tiffin.sources import file_tasks

FIELD_COUNT = 2

_field_values = st.none() | st.text(' ,"\\N\né', max_size=4)
_well_formed_csv = st.lists(
    st.lists(_field_values, min_size=FIELD_COUNT, max_size=FIELD_COUNT), max_size=6
).map(csv_text)
csv_bodies = _well_formed_csv | st.text(',,"\n\na ', max_size=14)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Yield a landing folder, with a read buffer so small that most records cross a buffer boundary."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(file_tasks, "_BUFFER_BYTES", 5)
        yield tmp_path_factory.mktemp("landing")


def run_file_inspection(folder, name: str, content: bytes) -> dict:
    (folder / name).write_bytes(content)
    (row,) = file_tasks.inspect_file(
        f"file:{folder}", f"file:{folder}/copies", name, len(content), datetime.min
    )
    return dict(
        zip(
            [
                "md5",
                "time",
                "error",
                "source",
                "is_copy",
                "is_line_per_record",
                "bytes",
                "line",
            ],
            row[2:],
        )
    )


@settings(max_examples=600, deadline=None, database=None)
@given(body=csv_bodies, is_packed=st.booleans())
def test_file_inspection_matches_reference_model(folder, body, is_packed):
    csv_bytes = f"header\n{body}".encode()
    name, content = (
        ("a.csv.gz", gzip.compress(csv_bytes)) if is_packed else ("a.csv", csv_bytes)
    )
    metadata = run_file_inspection(folder, name, content)
    records = parse_file(name, content)

    assert (metadata["md5"], metadata["error"]) == (
        hashlib.md5(content).hexdigest(),
        None,
    )
    assert metadata["bytes"] == len(body.encode())
    assert metadata["line"] == max(map(len, body.encode().split(b"\n"))) + bool(body)
    assert metadata["is_copy"] == (body.count('"') % 2 == 1)
    if metadata["is_copy"]:
        assert (
            Path(metadata["source"].removeprefix("file:")).read_bytes()
            == csv_bytes + f"\n{metadata['md5']}\n".encode()
        )
    if records is not None and body == csv_text(records):
        # A record containing only spaces also rules out line-based reading, because Spark would drop it in that mode.
        assert metadata["is_line_per_record"] == (
            len(records) == body.count("\n") and not re.search("(?m)^ +$", body)
        )


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("latin header.csv", b"\xe9\n1,2\n"),
        ("cut character.csv", "h\n1,é".encode()[:-1]),
        ("wrong checksum.csv.gz", gzip.compress(b"h\n1,2\n", mtime=0)[:-8] + bytes(8)),
        ("cut off.csv.bz2", bz2.compress(b"h\n1,2\n")[:-4]),
        ("plain.csv.bz2", b"h\n1,2\n"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_undecodable_files_report_error_and_checksum(folder, name, content):
    metadata = run_file_inspection(folder, name, content)
    assert metadata["error"] and metadata["md5"] == hashlib.md5(content).hexdigest()


def test_storage_error_is_not_treated_as_malformed_file(folder):
    with pytest.raises(FileNotFoundError):
        list(
            file_tasks.inspect_file(
                f"file:{folder}", f"file:{folder}", "gone.csv", 0, datetime.min
            )
        )

"""Versioned manifest files that record which folders make up a store's tables."""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from datetime import datetime

from tiffin.sources.folders import Folder

_SUBFOLDER = "_manifests"


@dataclass
class Manifest:
    """A snapshot of a store's state.

    ``folders`` maps each table to its folders, and each folder of a feed to its latest timestamp. When
    some of a folder's files are replaced, its entry is replaced by entries for the remaining files.
    ``version`` counts commits and ``generation`` counts resets.
    """

    version: int = 0
    generation: int = 0
    declarations: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, dict[str, datetime | None]] = field(default_factory=dict)
    positions: dict[str, datetime] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, root: Folder) -> "Manifest":
        """Load the latest published manifest, or return an empty one if there is none."""
        latest_path = next(list_manifest_paths(root), None)
        if latest_path is None:
            return cls()
        manifest = cls(**json.loads(root.read_text(latest_path)))
        manifest.folders = {
            table: _parse_timestamps(folders)
            for table, folders in manifest.folders.items()
        }
        manifest.positions = _parse_timestamps(manifest.positions)
        return manifest

    def publish(self, root: Folder) -> None:
        """Publish this manifest as the next version. Fails if another writer has already published that version."""
        self.version += 1
        manifest_json = json.dumps(asdict(self), default=datetime.isoformat)
        padded_version = f"{self.version:010d}"
        root.publish_text(
            f"{_SUBFOLDER}/{padded_version[:6]}/{padded_version[6:8]}/{padded_version}.json",
            manifest_json,
        )


def list_manifest_paths(root: Folder, parent_path: str = _SUBFOLDER) -> Iterator[str]:
    """Yield the paths of a store's manifests, newest first.

    Manifests are sharded into nested folders of 100, so finding the newest takes three small listings.
    """
    names = root.names(parent_path)[::-1]
    for subfolder in filter(str.isdigit, names):
        yield from list_manifest_paths(root, f"{parent_path}/{subfolder}")
    yield from (f"{parent_path}/{name}" for name in names if name.endswith(".json"))


def _parse_timestamps(
    iso_timestamps: dict[str, str | None],
) -> dict[str, datetime | None]:
    return {
        name: value and datetime.fromisoformat(value)
        for name, value in iso_timestamps.items()
    }

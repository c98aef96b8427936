"""Versioned output folders, so an interrupted write never corrupts existing data.

Overwriting a Parquet or CSV folder deletes the old data before the new data exists. Instead, each
write goes to a new folder and is committed by creating an empty marker file last. Readers ignore
folders without the marker. This needs no atomic rename, so it also works on object stores.
Each output supports one writer at a time. Nothing is deleted, since a reader may still be using
an old version; `find_superseded_paths` lists what a retention policy may remove.
"""

import itertools
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from gridfence.sources.location import Location

COMMIT_MARKER = "_COMMITTED"
# Checkpoint folder next to a streaming job's outputs. Spark handles its cleanup.
CHECKPOINT = "checkpoint"
# Commit metadata key listing the earlier files or partitions that an incremental write replaces.
RETIRED = "retired"

_NOTES, _CLOSED = "_NOTES", "_CLOSED"
_VERSION_FOLDER_PATTERN = re.compile(
    r"v(?P<number>\d+)(?P<added>-added)?(-batch-(?P<batch_id>\d+))?"
)


@dataclass(frozen=True)
class Version:
    """A single write: incremental if `added` is true, otherwise a full overwrite."""

    number: int
    added: bool
    batch_id: int | None
    folder: Location

    @property
    def name(self) -> str:
        """The name of the version folder."""
        return self.folder.path.rpartition("/")[2]

    @cached_property
    def notes(self) -> dict:
        """The commit metadata stored with this version."""
        file = self.folder / _NOTES
        return json.loads(file.read_bytes()) if file.exists() else {}


class VersionLog:
    """The version history of one output."""

    def __init__(self, root: Location) -> None:
        self.root = root

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return (
            version
            for version in self._started()
            if (version.folder / COMMIT_MARKER).exists()
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    def close(self) -> None:
        """Mark this output as closed, meaning no job will read it again."""
        if self.root.exists():
            (self.root / _CLOSED).write_bytes(b"")

    def superseded(self) -> list[Location]:
        """Return version folders before the last full overwrite, plus paths retired since then."""
        if (self.root / _CLOSED).exists():
            return [version.folder for version in self._started()]
        base = next(
            (version.number for version in self.newest_first() if not version.added), 0
        )
        newer = itertools.takewhile(
            lambda version: version.number > base, self.newest_first()
        )
        retired = [
            self.root / path
            for version in newer
            for path in version.notes.get(RETIRED, [])
        ]
        overwritten = [
            version.folder for version in self._started() if version.number < base
        ]
        return overwritten + [path for path in retired if path.exists()]

    @contextmanager
    def commit(
        self,
        added: bool = False,
        batch_id: int | None = None,
        notes: dict | None = None,
    ) -> Iterator[Version]:
        """Yield the next version to write to, and commit it if the block succeeds.

        `notes` is saved as commit metadata on exit, including any changes made inside the block.
        """
        number = max((version.number for version in self._started()), default=0) + 1
        name = f"v{number:06d}" + ("-added" if added else "")
        name += "" if batch_id is None else f"-batch-{batch_id}"
        version = Version(number, added, batch_id, self.root / name)
        yield version
        if notes:
            (version.folder / _NOTES).write_bytes(json.dumps(notes).encode())
        (version.folder / COMMIT_MARKER).make_empty_file()

    def _started(self) -> list[Version]:
        versions = [
            Version(
                number=int(match["number"]),
                added=bool(match["added"]),
                batch_id=int(match["batch_id"]) if match["batch_id"] else None,
                folder=self.root / match.string,
            )
            for match in map(_VERSION_FOLDER_PATTERN.fullmatch, self.root.names())
            if match
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)


def find_superseded_paths(root: Location) -> Iterator[Location]:
    """Recursively yield the output folders and files under `root` that no future job will read."""
    yield from VersionLog(root).superseded()
    for name in root.names():
        if (
            not _VERSION_FOLDER_PATTERN.fullmatch(name)
            and name != CHECKPOINT
            and (root / name).is_folder()
        ):
            yield from find_superseded_paths(root / name)

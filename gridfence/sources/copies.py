"""Overwrite files in parallel on executors to avoid routing all data through the driver."""

import logging
import posixpath
import shutil
from collections.abc import Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

from gridfence.sources.location import Location

log = logging.getLogger(__name__)


def overwrite_files(file_pairs: Sequence[tuple[Location, Location]]) -> None:
    """Overwrite each existing target with its source, using one task per (source, target) pair.

    Tasks access the filesystem through Arrow. If it is only reachable through the session's Hadoop
    configuration, the driver logs a warning and copies the files itself.
    """
    if not file_pairs:
        return
    sc = file_pairs[0][0].spark.sparkContext
    uris = [(source.stored_uri(), target.stored_uri()) for source, target in file_pairs]
    errors = sc.parallelize(uris, len(uris)).map(_try_overwrite_file).collect()
    for (source, target), error in zip(file_pairs, errors):
        if error is not None:
            log.warning(
                "no task could write %s, so the session does: %s", target.path, error
            )
            source.copy_into(target)


def _try_overwrite_file(uris: tuple[str, str]) -> str | None:
    """Copy a file and its checksum file, if any. Return an error message, or None on success."""
    try:
        (fs, source), (_, target) = map(FileSystem.from_uri, uris)
        _copy_file(fs, source, target)
        if fs.get_file_info(_checksum_path(source)).type == FileType.File:
            _copy_file(fs, _checksum_path(source), _checksum_path(target))
    except (OSError, pa.ArrowException) as error:
        return str(error)
    return None


def _copy_file(fs: FileSystem, source: str, target: str) -> None:
    with fs.open_input_stream(source, compression=None) as input_stream:
        with fs.open_output_stream(target, compression=None) as output_stream:
            shutil.copyfileobj(input_stream, output_stream)


def _checksum_path(path: str) -> str:
    """Return the path of the hidden `.crc` file Hadoop uses to verify local filesystem reads."""
    directory, filename = posixpath.split(path)
    return posixpath.join(directory, f".{filename}.crc")

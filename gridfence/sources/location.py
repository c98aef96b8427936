"""Path operations for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# IDs and coordinates have too high a cardinality for dictionary encoding. These options halve
# the file size compared with the defaults.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class Location:
    """A file or folder, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        file_system, path = self.resolve()
        return file_system.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden names in this folder, or an empty list if it is missing."""
        file_system, path = self.resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Yield (path, size, modification time) for each non-hidden file at or under this path."""
        file_system, path = self.resolve()
        for entry in file_system.listStatus(path) if file_system.exists(path) else []:
            entry_path = entry.getPath().toString()
            if entry_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if entry.isDirectory():
                yield from Location(self.spark, entry_path).files()
            else:
                yield entry_path, entry.getLen(), entry.getModificationTime()

    def store(self, df: DataFrame, **options: str) -> DataFrame:
        """Write `df` to a new Parquet folder at this path and read it back."""
        df.write.options(**_PARQUET_OPTIONS, **options).parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def make_folder(self) -> None:
        """Create this folder and its parents, if they don't exist."""
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def make_empty_file(self) -> None:
        """Create an empty file, failing if it already exists."""
        file_system, path = self.resolve()
        file_system.create(path, False).close()

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        file_system, path = self.resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to this file, overwriting it if it exists."""
        file_system, path = self.resolve()
        with closing(file_system.create(path, True)) as stream:
            stream.write(content)

    def copy_into(self, target: Location) -> None:
        """Copy this file over `target` without loading it into memory."""
        (source_fs, source_path), (target_fs, target_path) = (
            self.resolve(),
            target.resolve(),
        )
        with closing(source_fs.open(source_path)) as source:
            with closing(target_fs.create(target_path, True)) as sink:
                source.transferTo(sink)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder, failing if `target` already exists."""
        file_system, path = self.resolve()
        _, target_path = target.resolve()
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"can't move {self.path} to {target.path}")

    def stored_uri(self) -> str:
        """Return the fully qualified URI of this existing file, resolving any mount points."""
        file_system, path = self.resolve()
        return file_system.resolvePath(path).toUri().toASCIIString()

    def resolve(self):
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

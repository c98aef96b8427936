"""Input tables that combine stored rows with input that has not been ingested yet."""

import functools
import hashlib
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from gridfence.operators.skew import broadcast_if_small
from gridfence.operators.updates import MODIFIED_COLUMN, MERGED_UPLOAD_ID_COLUMN
from gridfence.sources.inputs import check_input, read_stored_schema
from gridfence.sources.location import Location
from gridfence.sources.tables import Table
from gridfence.sources.versions import RETIRED, Version

Transform = Callable[[DataFrame], DataFrame]

_COVERED, _SOURCE = "covered", "source"


class InputFiles:
    """The files in `<data_dir>/<name>.parquet`. The listing is cached on first access."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._name = name
        self._root = Location(spark, f"{data_dir}/{name}.parquet")

    @functools.cached_property
    def parts(self) -> dict[str, str]:
        """File paths keyed by a fingerprint of relative path, size and modification time."""
        return {
            f"{path.rpartition(f'/{self._name}.parquet')[2]} {size} {mtime}": path
            for path, size, mtime in self._root.files()
        }

    def read(self, fingerprints: set[str]) -> DataFrame:
        """Read the given files using the declared types, keeping any undeclared columns."""
        reader = self._spark.read.schema(self._schema)
        if fingerprints == set(self.parts):
            return reader.parquet(self._root.path)
        return reader.option("basePath", self._root.path).parquet(
            *map(self.parts.get, fingerprints)
        )

    @functools.cached_property
    def _schema(self):
        schema = read_stored_schema(self._spark, self._data_dir, self._name)
        check_input(self._name, schema)
        return schema


class SuppliedInput:
    """A caller-supplied DataFrame, treated as one part and fingerprinted by its input file paths.

    A DataFrame with no input files gets a random fingerprint, so it always counts as new input.
    """

    def __init__(self, df: DataFrame) -> None:
        self._rows = df
        source_id = " ".join(sorted(df.inputFiles())) or uuid.uuid4().hex
        self.parts = [hashlib.sha256(source_id.encode()).hexdigest()]

    def read(self, fingerprints: set[str]) -> DataFrame:
        """Return the whole DataFrame, ignoring `fingerprints`."""
        return self._rows


class InputTable(Table):
    """A table of stored rows plus rows with a new `key` from unprocessed input files.

    Input files are never modified. A job's first write copies their rows and marks the files as
    processed, so later jobs read only the files that have arrived since.

    Incoming keys are checked against stored keys once, until either side changes. Instances for
    the same table can share the resulting query through `query_cache`. No rows are cached.
    """

    def __init__(
        self,
        root: Location,
        source: InputFiles | SuppliedInput,
        key: str,
        query_cache: dict | None = None,
    ) -> None:
        super().__init__(root)
        self._source, self._key = source, key
        self._compared = {} if query_cache is None else query_cache

    def arrivals(self) -> DataFrame | None:
        """Return input rows that aren't stored yet, or None if all input files are processed."""
        return self._arrivals(self._live_versions())

    def arrival_origins(self) -> set[str]:
        """Return the fingerprints of the input files that `arrivals` reads."""
        return self._uncovered(self._live_versions())

    def stored_origins(self) -> set[str]:
        """Return an ID for each input file and each overwrite that has contributed stored rows."""
        versions = self.versions.newest_first()
        return {
            origin for version in versions for origin in version.notes.get(_COVERED, [])
        }

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table, mark the current input as processed and return the written rows."""
        origins = [*sorted(self._source.parts), uuid.uuid4().hex]
        return self._commit(df, notes={_COVERED: origins})

    def update(self, row_filter: Transform, transform: Transform, source: str) -> None:
        """Apply `transform` to new input rows and to stored files with rows matching `row_filter`.

        This is a copy-on-write update: `transform` must leave non-matching rows unchanged, and
        files with no matches are not rewritten. `source` identifies the origin of the new values
        for `updates_after`. `transform` may add `MODIFIED_COLUMN` and `MERGED_UPLOAD_ID_COLUMN`,
        which are exposed only by `updates_after`.
        """
        self._compact_if_due()
        live_versions = self._live_versions()
        dfs, retired_files = [self._arrivals(live_versions)], []
        if live_versions:
            stored_df = self._scan(live_versions)
            with_file_df = stored_df.withColumn(
                "_file", substring_index("_metadata.file_path", "/", -2)
            )
            retired_files = [
                name
                for (name,) in row_filter(with_file_df)
                .select("_file")
                .distinct()
                .collect()
            ]
            paths = [(self.versions.root / name).path for name in retired_files]
            dfs.insert(0, self._spark.read.schema(stored_df.schema).parquet(*paths))
        notes = {
            RETIRED: retired_files,
            _COVERED: sorted(self._uncovered(live_versions)),
            _SOURCE: source,
        }
        self._commit(transform(_union_by_name(dfs)), added=True, notes=notes)

    def updates_after(self, number: int) -> Iterator[tuple[int, str, DataFrame]]:
        """Yield (version, source, written rows) per update after version `number`, oldest first."""
        newer = [
            version
            for version in self.versions.newest_first()
            if version.number > number
        ]
        for version in reversed(newer):
            if _SOURCE in version.notes:
                yield version.number, version.notes[_SOURCE], super()._scan([version])

    def _commit(
        self,
        df: DataFrame,
        added: bool = False,
        batch_id: int | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        notes = notes if added or notes else {_COVERED: sorted(self._source.parts)}
        return super()._commit(df, added, batch_id, notes)

    def _scan(self, versions: list[Version]) -> DataFrame:
        return super()._scan(versions).drop(MODIFIED_COLUMN, MERGED_UPLOAD_ID_COLUMN)

    def _combine(self, versions: list[Version]) -> DataFrame:
        return _union_by_name(
            [self._scan(versions) if versions else None, self._arrivals(versions)]
        )

    def _paths(self, versions: list[Version]) -> list[str]:
        retired_files = {
            name for version in versions for name in version.notes.get(RETIRED, [])
        }
        files = (
            f"{version.name}/{file}"
            for version in versions
            for file in version.folder.names()
        )
        return [
            (self.versions.root / name).path
            for name in files
            if name not in retired_files
        ]

    def _uncovered(self, versions: list[Version]) -> set[str]:
        processed = (version.notes.get(_COVERED, []) for version in versions)
        return set(self._source.parts).difference(*processed)

    def _arrivals(self, versions: list[Version]) -> DataFrame | None:
        unprocessed = self._uncovered(versions)
        if not versions:
            return self._source.read(unprocessed)
        if not unprocessed:
            return None
        cache_key = (
            tuple(version.name for version in versions),
            frozenset(self._source.parts),
        )
        if cache_key not in self._compared:
            self._compared.clear()
            self._compared[cache_key] = self._not_stored(
                self._source.read(unprocessed), versions
            )
        return self._compared[cache_key]

    def _not_stored(self, incoming_df: DataFrame, versions: list[Version]) -> DataFrame:
        """Return incoming rows with a new key, omitting the anti join if all keys are new."""
        key = col(self._key)
        # IDs mostly increase, so Parquet min/max statistics skip nearly all stored rows.
        min_key, max_key = incoming_df.agg(F.min(key), F.max(key)).first()
        stored_keys_df = (
            self._scan(versions).filter(key.between(min_key, max_key)).select(key)
        )
        stored_keys_df = broadcast_if_small(stored_keys_df)
        if incoming_df.join(stored_keys_df, self._key, "left_semi").isEmpty():
            return incoming_df
        return incoming_df.join(stored_keys_df, self._key, "left_anti").select(
            incoming_df["*"]
        )


def _union_by_name(dfs: list[DataFrame | None]) -> DataFrame:
    present_dfs = [df for df in dfs if df is not None]
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), present_dfs
    )

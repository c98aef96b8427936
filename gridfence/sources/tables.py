"""Versioned Parquet tables with atomic overwrite, append and upsert."""

import itertools
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, zeroifnull
from pyspark.sql.types import StructType

from gridfence.sources.inputs import create_literal_df
from gridfence.sources.location import Location
from gridfence.sources.versions import RETIRED, Version, VersionLog

WITHDRAWN = "withdrawn"

# Compact a table once it has this many live versions and they make up at least a quarter of all
# its writes. This keeps the rewrite cost proportional to the total number of rows appended.
COMPACT_AFTER = 16

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


class Table:
    """A table consisting of its latest overwrite plus all subsequent appends.

    With a `schema`, a table that was never written reads as empty. Without one, it uses the schema
    of the latest write, and columns missing from older rows are null. Streaming jobs pass a
    `batch_id` with each write to make replays idempotent. Setting `sorted_by` sorts each file by
    that column and uses small Parquet pages, so filters on it skip most non-matching rows.
    """

    def __init__(
        self, root: Location, schema: str | None = None, sorted_by: str | None = None
    ) -> None:
        self.versions = VersionLog(root)
        self._spark = root.spark
        self._schema = schema
        self._sorted_by = sorted_by

    @property
    def last_batch_id(self) -> int | None:
        """The ID of the last committed batch, or None if there is none."""
        last_batch = self._last_batch()
        return last_batch.batch_id if last_batch else None

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if there is none."""
        latest = self.versions.latest()
        return latest.number if latest else 0

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot before the given streaming batch."""
        return self._combine(self._live_versions(before_batch))

    def last_appended(self) -> DataFrame:
        """Return the rows written by the latest append."""
        appended = (
            version for version in self.versions.newest_first() if version.added
        )
        return self._scan(list(itertools.islice(appended, 1)))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._commit(df)

    def append(
        self, df: DataFrame, batch_id: int | None = None, notes: dict | None = None
    ) -> DataFrame:
        """Append `df`, with optional commit metadata in `notes`, and return the written rows."""
        if batch_id is not None and self.holds_batch(batch_id):
            # Stateful operators commit their state only when the batch is fully consumed.
            df.write.format("noop").mode("append").save()
            return self._scan([self._last_batch()])
        self._compact_if_due()
        return self._commit(df, added=True, batch_id=batch_id, notes=notes)

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether a streaming batch is already committed, meaning it is being replayed."""
        last_batch = self._last_batch()
        if last_batch and last_batch.batch_id > batch_id:
            raise RuntimeError(
                f"{self.versions.root.path} already holds batch {last_batch.batch_id}, so batch "
                f"{batch_id} comes from another stream checkpoint"
            )
        return last_batch is not None and last_batch.batch_id == batch_id

    def _last_batch(self) -> Version | None:
        batches = (v for v in self.versions.newest_first() if v.batch_id is not None)
        return next(batches, None)

    def _compact_if_due(self) -> None:
        live_versions = self._live_versions()
        if live_versions and len(live_versions) >= max(
            COMPACT_AFTER, live_versions[0].number // 4
        ):
            self._commit(self._combine(live_versions))

    def _commit(
        self,
        df: DataFrame,
        added: bool = False,
        batch_id: int | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        with self.versions.commit(added, batch_id, notes) as version:
            output_df = self._as_stored(df, version)
            if self._sorted_by is None:
                return version.folder.store(output_df)
            sorted_df = output_df.sortWithinPartitions(self._sorted_by)
            return version.folder.store(sorted_df, **_SMALL_PAGE_OPTIONS)

    def _live_versions(self, before_batch: int | None = None) -> list[Version]:
        versions = self.versions.newest_first()
        if before_batch is not None and self.holds_batch(before_batch):
            replayed = self._last_batch()
            versions = (
                version for version in versions if version.number < replayed.number
            )
        live_versions = []
        for version in versions:
            live_versions.append(version)
            if not version.added:
                break
        return live_versions

    def _scan(self, versions: list[Version]) -> DataFrame:
        if versions:
            schema = (
                self._schema or self._spark.read.parquet(versions[0].folder.path).schema
            )
            return self._spark.read.schema(schema).parquet(*self._paths(versions))
        if self._schema is None:
            raise FileNotFoundError(f"no table is stored at {self.versions.root.path}")
        return create_literal_df(self._spark, [], self._schema)

    def _paths(self, versions: list[Version]) -> list[str]:
        return [version.folder.path for version in versions]

    def _as_stored(self, df: DataFrame, version: Version) -> DataFrame:
        return df.to(StructType.fromDDL(self._schema)) if self._schema else df

    def _combine(self, versions: list[Version]) -> DataFrame:
        return self._scan(versions)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Upserts are appended, then deduplicated on read or compaction. For each key, the row with the
    highest `newest_by` values is kept, with ties broken by the latest write.
    """

    def __init__(
        self,
        root: Location,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        sorted_by: str | None = None,
    ) -> None:
        super().__init__(
            root, f"{schema}, {WITHDRAWN} boolean, written_in bigint", sorted_by
        )
        self._key = key
        self._newest_by = newest_by

    def read_where(
        self, condition: Column, before_batch: int | None = None
    ) -> DataFrame:
        """Read the table with `condition` pushed down to the scan, before upserts are merged.

        If the condition holds for a row, it must hold for all later rows with the same key.
        """
        return self._combine(self._live_versions(before_batch), condition)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert `df`, which must have unique keys. Rows with `withdrawn` true are tombstones."""
        return self.append(df, batch_id).drop(WITHDRAWN, "written_in")

    def add_counts(
        self, increments_df: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Increment the stored counts, given one row per key. New keys start from 0."""
        count_cols = [name for name in increments_df.columns if name not in self._key]
        packed_df = increments_df.select(
            *self._key, struct(*count_cols).alias("_increment")
        )
        sums = {name: zeroifnull(name) + col("_increment")[name] for name in count_cols}
        joined_df = self.read(before_batch=batch_id).join(
            packed_df, list(self._key), "right"
        )
        return self.upsert(joined_df.withColumns(sums), batch_id)

    def _as_stored(self, df: DataFrame, version: Version) -> DataFrame:
        is_deleted = col(WITHDRAWN) if WITHDRAWN in df.columns else lit(False)
        versioned_df = df.withColumns(
            {WITHDRAWN: is_deleted, "written_in": lit(version.number)}
        )
        return super()._as_stored(versioned_df, version)

    def _combine(
        self, versions: list[Version], condition: Column | None = None
    ) -> DataFrame:
        df = (
            self._scan(versions)
            if condition is None
            else self._scan(versions).filter(condition)
        )
        if len(versions) > 1:
            newest_first = map(desc, [*self._newest_by, "written_in"])
            row_number = F.row_number().over(
                Window.partitionBy(*self._key).orderBy(*newest_first)
            )
            df = df.withColumn("_age", row_number).filter(col("_age") == 1)
        return df.filter(~col(WITHDRAWN)).drop(WITHDRAWN, "written_in", "_age")


class DatePartitionedTable:
    """A date-partitioned table with dynamic partition overwrite semantics."""

    def __init__(self, root: Location, schema: str, date_column: str) -> None:
        self.versions = VersionLog(root)
        self._spark = root.spark
        self._schema = schema
        self._date_column = date_column

    def replace_dates(self, df: DataFrame, dates: Iterable[date] = ()) -> None:
        """Overwrite the date partitions present in `df`, and clear any others listed in `dates`."""
        partitioned_df = df.withColumn("day", col(self._date_column)).hint(
            "rebalance", "day"
        )
        previous_versions = self._writes_by_day()
        notes = {}
        with self.versions.commit(added=True, notes=notes) as version:
            partitioned_df.write.partitionBy("day").parquet(version.folder.path)
            for day in dates:
                (version.folder / f"day={day.isoformat()}").make_folder()
            overwritten = previous_versions.keys() & version.folder.names()
            notes[RETIRED] = sorted(
                f"{previous_versions[day].name}/{day}" for day in overwritten
            )

    def read(self) -> DataFrame:
        """Read the latest version of each date partition."""
        paths = [
            (version.folder / day).path
            for day, version in self._writes_by_day().items()
        ]
        if not paths:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _writes_by_day(self) -> dict[str, Version]:
        latest_versions: dict[str, Version] = {}
        for version in self.versions.newest_first():
            for day in version.folder.names():
                latest_versions.setdefault(day, version)
        return latest_versions

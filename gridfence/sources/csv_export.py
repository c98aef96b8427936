"""Sorted CSV exports with UTF-8 encoding, CRLF, minimal quoting and a header even when empty."""

import itertools
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    encode,
    lit,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.types import StringType, StructType

from gridfence.functions.text import csv_record
from gridfence.sources.copies import overwrite_files
from gridfence.sources.inputs import create_literal_df
from gridfence.sources.location import Location
from gridfence.sources.scratch import temporary_folder

LINE_END = "\r\n"

_BYTE_PRESERVING_ENCODING = "ISO-8859-1"
_PART_FILE_PATTERN = re.compile(r"part-[0-9]+\.csv")


class CsvExport:
    """A CSV export in a fixed folder, overwritten on each run.

    Tasks write ranges of the sorted records in parallel to `part-00000.csv`, `part-00001.csv`
    and so on. Only the first part has a header, so concatenating the parts in name order gives
    the full CSV. A small export has one part. Existing parts are overwritten only after the new
    ones are complete. Parts that are no longer needed are truncated, never deleted.
    """

    def __init__(self, root: Location) -> None:
        self._root = root
        self._spark = root.spark

    def current(self) -> Location:
        """Return the export folder."""
        return self._root

    def replace(
        self, df: DataFrame, headers: Mapping[str, str], order_by: Sequence[str]
    ) -> None:
        """Export rows sorted by `order_by`. `headers` maps each exported column to its header."""
        self.replace_sections(
            df, headers, order_by, self._spark.sql("SELECT 1").select()
        )

    def replace_sections(
        self,
        df: DataFrame,
        headers: Mapping[str, str],
        order_by: Sequence[str],
        sections: DataFrame,
    ) -> None:
        """Export one CSV per value of the single column in `sections`, each in a subfolder."""
        writer = _sorted_lines(df, headers, order_by, sections).write.partitionBy(
            *sections.columns
        )
        with temporary_folder(self._root) as temp_dir:
            staging = temp_dir / "lines"
            writer.text(staging.path, compression="none", lineSep=LINE_END)
            prefixes = tuple(f"{column}=" for column in sections.columns)
            names = {*staging.names(), *self._root.names()}
            subfolders = [
                (staging / name, self._root / name)
                for name in names
                if name.startswith(prefixes)
            ]
            _commit_part_files([(staging, self._root), *subfolders])

    def read(self, schema: str) -> DataFrame:
        """Read the current export, adding a 1-based `row_no` in file order."""
        fields = StructType.fromDDL(schema)
        parts = _parts(self._root)
        paths = [(self._root / part).path for part in parts] or self._root.path
        # Use a byte-preserving encoding so the parser doesn't strip a BOM at the start of a part.
        records_df = (
            self._spark.read.schema(
                ", ".join(f"{name} string" for name in fields.names)
            )
            .csv(
                paths,
                multiLine=True,
                escape='"',
                lineSep=LINE_END,
                encoding=_BYTE_PRESERVING_ENCODING,
            )
            .select(
                *[
                    encode(name, _BYTE_PRESERVING_ENCODING).cast("string").alias(name)
                    for name in fields.names
                ],
                col("_metadata.file_name").alias("part"),
                monotonically_increasing_id().alias("place"),
            )
        )
        part_row_number = row_number().over(Window.partitionBy("part").orderBy("place"))
        return (
            records_df.join(_part_offsets(records_df, parts), "part")
            .withColumn("row_no", col("start") + part_row_number - 1)
            .filter(col("row_no") > 0)
            .fillna(
                "", [field.name for field in fields if field.dataType == StringType()]
            )
            .select(
                "row_no",
                *[col(field.name).try_cast(field.dataType) for field in fields],
            )
        )


def _part_offsets(records_df: DataFrame, parts: list[str]) -> DataFrame:
    """Return the starting record offset of each part file, counting the header as record 0."""
    counts_df = records_df.groupBy("part").agg(count("place"))
    row_counts = dict(counts_df.collect()) if len(parts) > 1 else {}
    offsets = itertools.accumulate(
        (row_counts.get(part, 0) for part in parts), initial=0
    )
    offset_rows = [
        {"part": part, "start": offset} for part, offset in zip(parts, offsets)
    ]
    return create_literal_df(
        records_df.sparkSession, offset_rows, "part string, start bigint"
    )


def _sorted_lines(
    df: DataFrame,
    headers: Mapping[str, str],
    order_by: Sequence[str],
    sections: DataFrame,
) -> DataFrame:
    """Return each section's header followed by its sorted CSV records in a `line` column."""
    headers_df = sections.withColumns(
        {"is_record": lit(False), "line": csv_record(*map(lit, headers.values()))}
    )
    records_df = df.select(
        *sections.columns,
        *order_by,
        lit(True).alias("is_record"),
        csv_record(*map(col, headers)).alias("line"),
    )
    return (
        records_df.unionByName(headers_df, allowMissingColumns=True)
        .orderBy(*sections.columns, "is_record", *order_by)
        .select(*sections.columns, "line")
    )


def _parts(folder: Location) -> list[str]:
    return [name for name in folder.names() if _PART_FILE_PATTERN.fullmatch(name)]


def _commit_part_files(folder_pairs: Sequence[tuple[Location, Location]]) -> None:
    """Publish staged text files to their target folders with deterministic part file names."""
    to_overwrite, to_move, to_truncate = [], [], []
    for staging, target_dir in folder_pairs:
        files = [name for name in staging.names() if name.endswith(".txt")]
        new_parts = {
            f"part-{index:05d}.csv": staging / name for index, name in enumerate(files)
        }
        old_parts = set(_parts(target_dir))
        target_dir.make_folder()
        for part, file in new_parts.items():
            (to_overwrite if part in old_parts else to_move).append(
                (file, target_dir / part)
            )
        to_truncate += [target_dir / part for part in old_parts - new_parts.keys()]
    overwrite_files(to_overwrite)
    for target in to_truncate:
        target.write_bytes(b"")
    for file, target in to_move:
        file.move_to(target)

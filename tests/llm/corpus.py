"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

# Column names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "added bad base_spans batch block child component count digest dimensions document file "
    "fingerprint held_out host ids is_bad keep keep_id kept lang_pred length offset order page "
    "path piece place position purity rank row row_key rows rule score segment segments shard size "
    "slot spans start template tokens value verdict _metadata _salt"
).split() + ["odd.name"]

_SYLLABLES = {
    "en": "th e an d ing wh ou er ly st".split(),
    "de": "sch ein ü ung ge keit ä ch tz ß".split(),
    "ru": "на по ст ов ый ко ли за".split(),
}


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of synthetic words that resemble the given language."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        + rng.choice([" "] * 8 + [", ", ".\n"])
        for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1), "en"),
    (1, generate_text(1), "en"),
    (1, generate_text(2), "en"),
    (2, generate_text(1).upper(), None),
    (3, generate_text(3, lang="de"), "de"),
    (4, generate_text(3, lang="de").upper(), "de"),
    (5, generate_text(5, 2000), "en"),
    (6, generate_text(5, 2000) + "end", "en"),
    (7, None, "en"),
    (8, "", "en"),
    (9, " \t\n\r\x0b\x0c", None),
    (10, "12 345 -- ?", "de"),
    (11, "x", "en"),
    (12, generate_text(12, 40_000), "en"),
    (13, "ab" * 20_000 + " " + "7" * 30_000, None),
    (
        14,
        "\ufeff😀 Éa\u00a0İß\x00 write to jo@mail.example.org, or 10.0.0.1 "
        + generate_text(14),
        "en",
    ),
    (15, generate_text(15, lang="de"), "de"),
    (15, generate_text(15, lang="de"), "de"),
    (None, generate_text(16), "en"),
    (None, generate_text(16), "en"),
    (None, generate_text(17, lang="ru"), "ru"),
    (None, None, None),
    (-(2**63), "it's  they're 'll\u2003 <|endoftext|> cafe\u0301 漢字  ", "en"),
    (2**63 - 1, generate_text(18), "en"),
]


def make_arrow_table(
    table_name: str, records: list[tuple], clashing: bool = False
) -> pa.Table:
    """Build a corpus table in Arrow, adding dummy `COLLIDING_COLUMNS` if `clashing` is set."""
    schema = pa.schema(SCHEMAS[table_name])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )
    for column in COLLIDING_COLUMNS if clashing else []:
        table = table.append_column(column, pa.repeat("junk", len(table)))
    return table


def make_dataframe(
    spark: SparkSession,
    records: list[tuple],
    table_name: str = "documents",
    clashing: bool = True,
) -> DataFrame:
    """Build a DataFrame from the records of a corpus table."""
    return spark.createDataFrame(make_arrow_table(table_name, records, clashing))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to Parquet with colliding columns. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, []), True),
            folder / f"{name}.parquet",
        )
    return str(folder)


def stored(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read a corpus table as tuples, selecting only the columns in `SCHEMAS`."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(SCHEMAS[table_name])
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_records(records) -> list[tuple]:
    """Sort records in the same order as `rows`, with nulls first."""
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )

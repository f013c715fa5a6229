"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook import llm

# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_COLUMNS = (
    *(
        "key",
        "found",
        "Fields",
        "lookup_key",
        "row",
        "part",
        "position",
        "stretch",
        "about",
        "block",
        "node",
        "label",
    ),
    *(
        "draw",
        "good",
        "views",
        "copy",
        "document",
        "removed",
        "rank",
        "length",
        "count",
        "_salt",
        "_lines",
        "lines",
    ),
    *("line", "digest", "locator", "speaker", "place", "weight", "a.b", "c d"),
)


def make_df(spark, rows, schema, num_partitions=3):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from (doc_id, text[, source, lang]) tuples and add ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        make_df(
            spark,
            rows,
            "doc_id long, text string, source string, lang string",
            num_partitions,
        )
    )


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def preserves_clashing_columns(rows):
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def generate_text(rng, num_words, vocab_size=5000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows():
    """Return rows covering nulls in each column; empty, blank, unusual and very long texts; and duplicate IDs and rows."""
    rng = random.Random(5)
    duplicate_row = (9006, generate_text(rng, 60), "b", "en")
    return [
        (9000, None, "a", None),
        (9001, "", None, "en"),
        (9002, " \t\r\n\v\f", "a", "en"),
        (9003, "\n".join(generate_text(rng, 20) for _ in range(1500)), "b", "en"),
        (9004, "ÉCOLE École   छात्र 😀 \x00 <|endoftext|> it's  two\r\n", "", "hi"),
        (9005, "x" * 5000, "a", "en"),
        duplicate_row,
        duplicate_row,
        (9006, generate_text(rng, 7), None, None),
        (None, generate_text(rng, 30), "a", "en"),
        (None, None, None, None),
    ]


def run_reference_sql(query_name, data_dir):
    """Run the reference SQL for ``query_name`` in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.execute(
            (Path(llm.__file__).parent / "sql" / f"{query_name}.sql").read_text()
        )
        return [
            dict(zip([column[0] for column in result.description], row))
            for row in result.fetchall()
        ]

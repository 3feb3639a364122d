"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\n",
    "x",
    "12345 !!!",
    "I'm  sure  they've  gone,\x0b\x1c 'll  \n\n  x \x85 y　 z  ",
    "naïve café 😀😀 日本語のテキスト İstanbul ǅ \x00 é",
    "<|endoftext|> stays text",
    "o" * 20_000,
    "-" * 3_001 + " " * 777 + "end",
    "one two three\n" * 5_000,
]
# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "fields score ids n_tokens lines keep bitmap n_lines item place offset sequence_id id digest class found findings"
    " owner list vector n_words kept position parent node spans predicted lang_pred decoded"
).split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ka lo mi nu pe ra si to vu ze ba de fi go hu",
) -> str:
    """Generate a text of random words, each with two to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_document_table(rows: list[tuple]) -> pa.Table:
    """Build a documents table from (doc_id, text) tuples, optionally followed by lang and source."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Return the result of `make_document_table` as a DataFrame with at most three partitions."""
    return spark.createDataFrame(make_document_table(rows)).coalesce(3)


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Build rows for the edge-case texts, plus a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, rows[5], (rows[5][0], "another text"), (None, "no id"), (None, None)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def write_table(data_dir: Path, name: str, table: pa.Table) -> None:
    """Write an input table to ``data_dir`` as Parquet."""
    pq.write_table(table, data_dir / f"{name}.parquet")


def to_sorted_tuples(rows) -> list:
    """Convert rows to tuples, sorted deterministically by their values."""
    return sorted(map(tuple, rows), key=repr)

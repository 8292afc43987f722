"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stoplake.operators.frames import local_frame

_SYLLABLES = (
    "ba",
    "ko",
    "ri",
    "sten",
    "mu",
    "lé",
    "vor",
    "ni",
    "tha",
    "pel",
    "zu",
    "ñor",
)
_VOCABULARY = [
    "".join(
        _SYLLABLES[word_id // 12**power % 12]
        for power in range(5)
        if word_id >= 12**power or not power
    )
    for word_id in range(30_000)
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(2, len(_VOCABULARY) + 2))
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "anchor block content copies count draw fingerprint identity keep key length licenses offset part payload "
    "position quality_score record row secrets shard size slot target votes weight words _section"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies, as in natural language."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)
    return " ".join(
        f"{' '.join(words[start : start + 11]).capitalize()}."
        for start in range(0, num_words, 11)
    )


def words_of(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Nulls in every column, blank texts, duplicate rows and IDs, extreme IDs, special characters and a very long text.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\v\f", "a"),
    (4, generate_text(4, 60), "b"),
    (4, generate_text(4, 60), "b"),
    (5, generate_text(5, 40), None),
    (5, generate_text(6, 40), "é"),
    (None, generate_text(7, 50), "a"),
    (None, None, None),
    (-(2**63), "one", ""),
    (2**63 - 1, "🚗\0 İ ß\x1c\x85 " + "x" * 5_000, "B"),
    (6, generate_text(8, 220_000), "a"),
]


def make_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, source) rows, plus dummy columns to catch name collisions."""
    docs_df = local_frame(spark, rows, "doc_id long, text string, source string")
    return docs_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b"], F.lit("extra"))
    )


def make_docs_df_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return local_frame(spark, enumerate(texts), "doc_id long, text string")


def connect_corpus_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the corpus tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark", "labels"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def write_corpus(
    spark: SparkSession,
    folder,
    rows: Sequence[Sequence],
    benchmark_texts: Sequence[str | None] = (),
) -> str:
    """Write documents, pages with the same texts, a benchmark and empty labels to ``folder`` and return its path."""
    docs_df = make_docs_df(spark, rows)
    tables = {
        "documents": docs_df,
        "pages": docs_df.withColumnsRenamed(
            {"doc_id": "page_id", "text": "html", "source": "url"}
        ),
        "benchmark": make_docs_df_from_texts(spark, benchmark_texts).withColumnRenamed(
            "doc_id", "item_id"
        ),
        "labels": local_frame(spark, [], "doc_id long, quality int"),
    }
    for name, df in tables.items():
        duckdb.from_arrow(df.toArrow()).write_parquet(f"{folder}/{name}.parquet")
    return str(folder)

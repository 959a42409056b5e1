"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key size count content digest copy lane position number shard score block node leader n_words hit_words"
    " target draw host cell a.b`c"
).split()
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pa", "ri"],
    "bb": ["sch", "ung", "ört", "zei", "wer", "ach"],
    "cc": ["да", "ни", "ко", "ру", "ше", "лю"],
}


def words_of(text: str | None, fold_case: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return [
        word.decode() for word in (encoded.lower() if fold_case else encoded).split()
    ]


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, very long texts and words, duplicates, and null, negative, huge or shared IDs."""
    rng = random.Random(7)
    shared_text = generate_text(rng, 60)
    other_text = generate_text(rng, 40)
    long_text = generate_text(rng, 200_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, shared_text),
        (4, shared_text),
        (None, shared_text),
        (None, None),
        (None, generate_text(rng, 30)),
        (-5, f"{other_text}\n\n{shared_text.upper()}"),
        (6, long_text),
        (7, f"start {long_text}"),
        (8, "x" * 300_000),
        (9, other_text),
        (9, generate_text(rng, 50, "cc")),
        (10, "no\u00a0break É é \x00 nul \x1f 😀 " * 9),
        (11, "again " * 500),
        (2**62, f"{shared_text}\tagain  " + "again " * 20),
    ]


def make_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id BIGINT, text STRING", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            create_map(lit("kept"), lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def has_no_python_operators(df: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|Arrow|RDD", df._jdf.queryExecution().executedPlan().toString()
    )

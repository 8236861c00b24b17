"""Small synthetic datasets for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.session import create_local_df

SYLLABLES = {
    "north": "th he in er an re nd at on nt ha es".split(),
    "south": "ci ón ad ñ os ue ll rr ja ez í co".split(),
    "east": "ка ли мо ру ст ви да не по то ый ше".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 34 ...",
    "same same same same same same same same same same same same",
    "Ünï\u00a0cödé İ ß 漢字 😀 e\u0301 \u2028 \x00 \x1c\x85 end",
    "A line\nA line\n\n \n \nA line\r\nA line",
    "a" * 5000,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """row key found score count word hash host path rule verdict spans terms ids n_words held_out section node
    digest quality kept contaminated duplicate revealed identified leads repeats wrapper lot _lane""".split()


def words(count: int, seed: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, language: str = "north") -> str:
    return " ".join(words(count, seed, language))


def documents(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_local_df(spark, records, "doc_id bigint, text string").coalesce(3)
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        ),
    )


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Number `texts` from 0 and append edge-case texts, a very long text, a duplicate row and a row with a null ID."""
    records = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(30_000, seed=-1)])
    )
    return [*records, records[0], (None, "no id at all")]


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    """Sort records by their first field, nulls last."""
    return sorted(
        map(tuple, records), key=lambda record: (record[0] is None, record[0])
    )

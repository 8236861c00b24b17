"""Reader for the manually maintained file that maps funds to a category and a tracking index."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.files import StoragePath
from fundlake.functions.symbols import code_of_dotted, index_symbol
from fundlake.schemas import LANDING_SCHEMAS
from fundlake.session import create_local_df

try:
    import yaml
except ImportError:
    yaml = None

log = logging.getLogger(__name__)

# Default category ("unclassified") for funds that are not in the file.
UNCLASSIFIED = "未分类"

_ENTRY_FIELDS = ("code", "name", "tracking_index")


def read_classification_file(spark: SparkSession, path: str) -> DataFrame:
    """Read YAML of the form `category: {mapping: [{code, name, tracking_index}]}`, one row per category.

    Malformed mappings and entries are skipped. A missing file returns no rows. Invalid YAML
    raises an error, so that a typo cannot leave every fund unclassified.
    """
    file = StoragePath(spark, path)
    if not file.exists():
        log.warning(
            "There is no classification at %s, so every fund is unclassified.", path
        )
        return create_local_df(spark, [], LANDING_SCHEMAS["classification"])
    if yaml is None:
        raise ImportError(
            "Reading the classification from YAML needs the PyYAML package."
        )
    document = yaml.safe_load(file.read_text())
    categories = document.items() if isinstance(document, dict) else []
    rows = [
        (position, str(name), _entries(body))
        for position, (name, body) in enumerate(categories)
    ]
    return create_local_df(spark, rows, LANDING_SCHEMAS["classification"])


def flatten(classification: DataFrame) -> DataFrame:
    """Return one row per classified symbol, using its last entry in the file.

    `index_symbol` is the join key for index bars. `entries` and `categories` expose duplicates and conflicts.
    """
    entries = classification.select(
        "category_pos", "etf_type", F.posexplode("mapping").alias("pos", "entry")
    )
    per_symbol = (
        entries.filter("entry.code <> ''")
        .groupBy(F.expr("entry.code AS symbol"))
        .agg(
            F.expr(
                "max_by(struct(etf_type, entry.tracking_index), struct(category_pos, pos)) AS last"
            ),
            F.expr("count(*) AS entries"),
            F.expr("CAST(size(collect_set(etf_type)) AS bigint) AS categories"),
        )
    )
    return per_symbol.select(
        "symbol",
        "last.etf_type",
        F.expr("coalesce(last.tracking_index, '') AS tracking_index"),
        index_symbol(code_of_dotted(F.expr("nullif(last.tracking_index, '')"))).alias(
            "index_symbol"
        ),
        "entries",
        "categories",
    )


def with_category(df: DataFrame, classification: DataFrame) -> DataFrame:
    """Add each `symbol`'s `etf_type`, `tracking_index` and `index_symbol`, with defaults if it has no entry."""
    lookup = flatten(classification).drop("entries", "categories")
    return df.join(lookup, "symbol", "left").fillna(
        {"etf_type": UNCLASSIFIED, "tracking_index": ""}
    )


def _entries(category: Any) -> list[dict[str, str]]:
    match category:
        case {"mapping": [*entries]}:
            return [
                {
                    field: entry[field]
                    for field in _ENTRY_FIELDS
                    if isinstance(entry.get(field), str)
                }
                for entry in entries
                if isinstance(entry, dict)
            ]
        case _:
            return []

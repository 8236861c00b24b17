"""Run each operator on its full input table in a data folder, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.byte_pairs import BytePairCodec, read_ranks, round_trip
from fundlake.llm.decontamination import find_overlap
from fundlake.llm.entities import ENTITY_KINDS
from fundlake.llm.extraction import extract_main_text
from fundlake.llm.filter_audit import audit_filters
from fundlake.llm.jaccard_join import cluster_near_duplicates
from fundlake.llm.language import fit_languages, identify_languages
from fundlake.llm.lattice import read_pieces
from fundlake.llm.licenses import scan_licenses
from fundlake.llm.likelihood import score_documents
from fundlake.llm.privacy import find_sensitive_spans
from fundlake.llm.quality import classify_quality
from fundlake.llm.sharding import Sharding, assign_shards
from fundlake.llm.tasks import tokenizer_file
from fundlake.llm.url_filter import RULE_SCHEMA, apply_url_rules
from fundlake.session import create_local_df

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_multilingual_codec() -> BytePairCodec:
    return BytePairCodec(read_ranks(tokenizer_file(RANKS_FILE)))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the longest rule in `URL_RULES` that matches its URL."""
    return apply_url_rules(
        read_table(spark, folder, "pages"),
        create_local_df(spark, URL_RULES, RULE_SCHEMA),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a subword model, with one in seven documents held out from training."""
    pieces = read_pieces(tokenizer_file(PIECES_FILE))
    return score_documents(
        read_table(spark, folder, "documents"), pieces, held_out=_is_in_fold(2, of=7)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or reject each document using rules learned from the labels, and report which rule rejected it."""
    classified = classify_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of PII and sensitive terms in each document, formatted as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_sensitive_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's effective licence and all its notices, formatted as `license:start:end`."""
    notices = F.transform(
        "notices",
        lambda notice: F.concat_ws(":", notice.license, notice.start, notice.end),
    )
    return scan_licenses(read_table(spark, folder, "documents")).withColumn(
        "notices", F.array_join(notices, ",")
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    return round_trip(
        read_table(spark, folder, "documents"), load_multilingual_codec()
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarise the matching benchmark items."""
    overlap = find_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with one in three documents held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(1, of=3)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    n_switches = F.greatest(F.size("segments") - 1, F.lit(0)).cast("bigint")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        n_switches.alias("n_switches"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page using wrapper induction on the pages themselves."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return cluster_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, partitioned by language, source and log length.

    The `law` column records that shards are balanced by bytes. Changing the shard count moves every boundary,
    so `grown_shard` is null.
    """
    sharding = Sharding(("lang", "source", F.log1p("n_chars")), shards=8)
    return assign_shards(read_table(spark, folder, "documents"), sharding).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per source, what each of the five filters removes at each step of all 120 orderings."""
    return audit_filters(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold` in a deterministic split into `of` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

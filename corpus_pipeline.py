"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

Each stage is checkpointed to Parquet and read back by the next, so losing an executor reruns at most one stage's tasks.

Every stage accepts arbitrary rows. The first stage drops null and empty texts. Later stages pass them through
unchanged, except that empty texts count as duplicates of each other and encode to no tokens. The second stage
removes duplicate rows. Rows are never dropped for a null id, language or source, texts are not truncated, and empty
input produces empty output. Extra columns are preserved up to the last stage, regardless of their names.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import build_session
from fundlake.files import StoragePath
from fundlake.llm.byte_pairs import encode
from fundlake.llm.decontamination import drop_contaminated
from fundlake.llm.jaccard_join import drop_near_duplicates
from fundlake.llm.language import fit_languages, filter_by_language
from fundlake.llm.privacy import redact_documents
from fundlake.llm.queries import load_multilingual_codec, read_table
from fundlake.scratch import ScratchDir
from fundlake.warehouse.layout import isolated_commit_options


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no majority language, and fill in missing languages."""
    return filter_by_language(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, then recompute `n_chars`."""
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as (doc_id, n_tokens, ids)."""
    return encode(docs, load_multilingual_codec())


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", remove_personal_data),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes to a subdirectory of `output_dir`, which defaults to a scratch directory that lasts until the
    application ends. A rerun with the same `output_dir` resumes after the last completed stage, provided the input
    files are unchanged. Existing results are never overwritten.
    """
    if output_dir:
        _check_input_manifest(spark, sf_dir, output_dir)
    output_dir = output_dir or ScratchDir(spark).path
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = StoragePath(spark, f"{output_dir}/{name}")
        if not stage_dir.count_children("_SUCCESS"):
            if stage_dir.count_children("[^_.]*"):
                raise FileExistsError(
                    f"{output_dir}/{name} holds part of a result. Remove that folder and run again."
                )
            stage(spark, docs, sf_dir).write.options(
                **isolated_commit_options()
            ).parquet(f"{output_dir}/{name}", "append")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _check_input_manifest(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Record a hash of the input file paths, sizes and mtimes, or raise if existing results do not match it."""
    input_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    files = spark.read.load(input_paths, "binaryFile", recursiveFileLookup=True)
    digest = str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )
    manifest = StoragePath(spark, f"{output_dir}/_input")
    if not any(
        StoragePath(spark, f"{output_dir}/{name}").exists() for name, _ in STAGES
    ):
        manifest.write_text(digest)
    elif not manifest.exists() or manifest.read_text() != digest:
        raise FileExistsError(f"{output_dir} holds the results of another input.")


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a training corpus.")
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder to which each stage writes its result"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args()
    tokens = run(build_session(args.master), args.data, args.output)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

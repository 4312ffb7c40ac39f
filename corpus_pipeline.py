"""Pipeline from raw documents to token ids. Each stage consumes the full output of the previous one.

A stage takes the session, the documents and the directory containing the other tables. Every stage except the last
preserves its input columns, regardless of their names. Texts are never truncated, and empty input gives empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwinnow.llm.byte_bpe import Tokenizer, round_trip
from tabwinnow.llm.decontamination import drop_leaks
from tabwinnow.llm.exact_dedup import drop_exact_duplicates
from tabwinnow.llm.jaccard_join import drop_near_duplicates
from tabwinnow.llm.language_id import fit_language_model, filter_by_language
from tabwinnow.llm.queries import read_documents, read_table
from tabwinnow.plans.job import Input, Job, JobResult
from tabwinnow.session import build_session
from tabwinnow.sources.storage import Folder, RunFolder
from tabwinnow.sources.workspace import shared_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, empty or has no letters, or whose language is uncertain.

    The language model is fitted on rows that have a ``lang``. If there are none, every text with a letter is kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the row with the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster rows by Jaccard similarity of five-word shingles (threshold 0.8) and keep the smallest id per cluster.

    Null text is treated as empty, null ids sort last, and identical rows are kept once.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table. Null and empty texts never match."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether it decodes losslessly. Null and empty texts have no tokens."""
    return round_trip(docs, Tokenizer.read()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.col("text").cast("binary")).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared folder and deleted once the next one is written.
    """
    shared_dir = Folder(spark, shared_folder(spark))
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = RunFolder(shared_dir, "corpus")
        docs = stage_dir.write_table(name, stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.discard()
        previous_dir = stage_dir
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output: str) -> JobResult:
    """Like :func:`run`, but checkpoint every stage in ``output`` so an interrupted job can resume.

    Reports the row count after each stage.
    """
    inputs = {
        name: Input(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")
    }
    job = Job(spark, output, "corpus_pipeline", **inputs)
    docs = read_documents(spark, sf_dir)
    row_counts = {}
    for name, stage in STAGES:
        docs = job.stage(name, partial(stage, spark, docs, sf_dir))
        row_counts[name] = docs.count()
    return job.finish(**row_counts)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder, or that of a stopped run")
    args = parser.parse_args()
    print(
        json.dumps(
            run_resumable(
                build_session("corpus pipeline"), args.tables, args.output
            ).report,
            indent=2,
        )
    )


if __name__ == "__main__":
    main()

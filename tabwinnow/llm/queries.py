"""Queries that run the corpus operators on full tables. Each takes a SparkSession and the table directory."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwinnow.llm import corpus, pii, spans
from tabwinnow.llm.byte_bpe import Tokenizer, round_trip
from tabwinnow.llm.decontamination import find_leaks
from tabwinnow.llm.exact_dedup import find_copies
from tabwinnow.llm.jaccard_join import link_similar
from tabwinnow.llm.language_id import fit_language_model, identify_languages
from tabwinnow.llm.lm_scoring import fit_ngram_model, score_texts
from tabwinnow.llm.secret_scan import PATTERNS as SECRET_PATTERNS
from tabwinnow.llm.secret_scan import find_secrets
from tabwinnow.llm.span_tagger import fit_tagger
from tabwinnow.llm.token_counts import count_tokens
from tabwinnow.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    sort_longest_first,
)
from tabwinnow.sources.tables import repartition_small_input

SITE_RULES = (
    Rule.for_site("net", "/", BLOCK),
    Rule.for_site("example.net", "/en/", ALLOW),
    Rule.for_site("example.com", "/de/", BLOCK),
    Rule.for_site("org", "/fr/", ALLOW),
)

# Host blocklist for gambling, pharmacy, adult, spam and advertising sites. Applies only when no site rule matches.
UNWANTED_HOSTS = (
    "*casino*",
    "*-bets.*",
    "*-pills.*",
    "*porn*",
    "*.xxx",
    "*.adult-*",
    "*.spam-*",
    "*.ads.*",
    "*.ads-*",
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents for compute-heavy work, repartitioning small inputs (a few megabytes) across all cores."""
    return repartition_small_input(
        read_table(spark, sf_dir, "documents"), "doc_id", f"{sf_dir}/documents.parquet"
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Rows with a null id belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _span_report(spans_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return per-kind counts and a digest of each row's pattern-matched spans, plus a formatted list of all spans."""
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return spans_df.select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(spans.format_spans(pattern_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, after whitespace normalisation."""
    return find_copies(read_table(spark, sf_dir, "documents"))


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and neighbour count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return link_similar(read_documents(spark, sf_dir))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = corpus.texts(read_documents(spark, sf_dir), "lang")
    held_out = _in_fold(4, 2)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the credentials and high-entropy strings in each document."""
    return _span_report(
        find_secrets(read_table(spark, sf_dir, "documents")), SECRET_PATTERNS
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    return count_tokens(read_documents(spark, sf_dir))


def lm_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model. A fifth are ``held_out`` from training."""
    docs = corpus.texts(read_documents(spark, sf_dir))
    held_out = _in_fold(5, 1)
    model = fit_ngram_model(docs.filter(~held_out))
    train_tokens = F.lit(model.scorer.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII in each document, using regex patterns and a tagger trained on their matches."""
    docs = read_documents(spark, sf_dir)
    tagger = fit_tagger(pii.label_by_patterns(docs), pii.PII_KINDS)
    return _span_report(pii.find_pii(docs, tagger), pii.PII_KINDS)


def byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and of the decoded bytes."""
    return round_trip(read_documents(spark, sf_dir), Tokenizer.read()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing benchmark passages, with the matched items and the highest per-item match fraction."""
    return find_leaks(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join("leaks.item_id", ",").alias("items"),
        F.coalesce(F.array_max("leaks.share"), F.lit(0.0)).alias("largest_share"),
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's verdict, with the longest matching site ``rule`` or else the ``host_glob`` that blocks it."""
    host_rules = [
        rule for glob in UNWANTED_HOSTS for rule in Rule.for_hosts(glob, BLOCK)
    ]
    verdicts_df = apply_url_rules(
        read_table(spark, sf_dir, "pages"), sort_longest_first(SITE_RULES) + host_rules
    )
    is_site_rule = verdicts_df.rule.isin([rule.name for rule in SITE_RULES])
    return verdicts_df.withColumns(
        {
            "rule": F.when(is_site_rule, verdicts_df.rule),
            "host_glob": F.when(~is_site_rule, verdicts_df.rule),
        }
    )

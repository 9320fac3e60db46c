"""Queries that run each operator with its production settings on a directory of corpus tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark` (item_id, text) and
`pages` (page_id, url), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, size, when

from tillhouse.llm.decontamination import measure_contamination
from tillhouse.llm.jaccard import find_near_duplicate_groups
from tillhouse.llm.language_model import score_texts, train_language_model
from tillhouse.llm.mixing import MixtureLevel, mix_sources
from tillhouse.llm.pseudonyms import pseudonymize
from tillhouse.llm.quality_rules import RULES, apply_cascade, plan_cascade
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import score_toxicity, train_toxicity
from tillhouse.llm.url_filter import Rule, filter_urls
from tillhouse.operators.rows import repartition_if_small

CONTEXT_TOKENS = 512

SECRET_CONF_KEY = "spark.tillhouse.pseudonym.secret"
# For trial runs only: anyone can reverse pseudonyms generated with this secret.
DEMO_SECRET = "trial run"

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Training mixture configuration. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4", "src5"),
    "news": ("src6", "src7", "src8", "src9", "src10"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.25, "news": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def get_pseudonym_secret(spark: SparkSession) -> str:
    return spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET)


def mix_by_recipe(docs: DataFrame) -> DataFrame:
    """Resample `docs` by the mixture weights, targeting the input token count with at most two epochs per document."""
    domains = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = [
        MixtureLevel(coalesce(*domains, lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, others=0.05),
        MixtureLevel("source"),
    ]
    return mix_sources(docs, levels, max_epochs=2)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    path = (
        f"{tokenizer_dir or 'file://' + os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    counts = count_tokens(_read_texts(spark, data_dir), path)
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of documents linked by Jaccard similarity of at least 0.9 on 3-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, similarity=0.9
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six of seven folds."""
    docs = _read_texts(spark, data_dir)
    held_out = _fold_id(7) == 2
    scores = score_texts(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 10-gram overlap with benchmark items and its number of near-matching items."""
    return measure_contamination(
        _read_texts(spark, data_dir), table(spark, data_dir, "benchmark"), slop=1
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized, along with the replaced spans."""
    pseudonymized_docs = pseudonymize(
        _read_texts(spark, data_dir), get_pseudonym_secret(spark)
    )
    return pseudonymized_docs.withColumn("n_replaced", size("pii_spans").cast("bigint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to similarity to rule-labeled URLs."""
    classified_pages = filter_urls(
        table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "allow_probability"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per document for each epoch in which it is sampled."""
    return mix_by_recipe(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on the labels of four of five folds."""
    docs = _read_texts(spark, data_dir)
    held_out = _fold_id(5) == 0
    model = train_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out))
    scored_docs = score_toxicity(docs, model, "score")
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes the quality rules."""
    docs = _read_texts(spark, data_dir)
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_docs = apply_cascade(
        docs, plan_cascade(docs, report=metric_names), report=metric_names
    )
    base_failed = RULES["too_short"](col) | RULES["repeated_phrases"](col)
    return evaluated_docs.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )

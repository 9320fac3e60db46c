"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, pseudonymize and mix.

Each stage takes the previous stage's output and the directory containing `labels` and `benchmark`. Nulls, empty
texts and duplicate rows are handled as described in each operator's docstring. Other columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.llm.columns import unique_column_name
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.pseudonyms import pseudonymize
from tillhouse.llm.queries import mix_by_recipe, get_pseudonym_secret, table
from tillhouse.llm.toxicity import score_toxicity, train_toxicity
from tillhouse.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on `labels` and keep documents with a toxicity score below 0.5."""
    score_col = unique_column_name(docs, "toxicity")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, table(spark, sf_dir, "labels")), score_col
    )
    return scored_df.filter(col(score_col) < 0.5).drop(score_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of near-duplicates (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"), window_words=10)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms without dropping any documents."""
    spans_col = unique_column_name(docs, "pii_spans")
    return pseudonymize(docs, get_pseudonym_secret(spark), spans=spans_col).drop(
        spans_col
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents to match the target weights, returning one row per sampled document and `epoch`."""
    return mix_by_recipe(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

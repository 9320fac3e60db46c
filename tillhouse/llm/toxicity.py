"""Linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, "Baselines and Bigrams", 2012) weakens regularization for discriminative n-grams
and strengthens it for the rest. N-grams are extracted from the UTF-8 bytes of the lowercased text, so they need
no tokenizer and generalize to inflected and compound words in any language.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    ln,
    pmod,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    apply_text_udf,
)
from tillhouse.llm.logistic import fit_logistic
from tillhouse.operators.joins import size_aware_lookup_join
from tillhouse.storage.scratch import materialize_with_metrics, short_lived_scratch

GRAM_LENGTHS = (4, 5, 6)

_HASH_BITS = 23
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
# Normalize ASCII punctuation and whitespace to a space.
_BYTE_NORMALIZATION = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
# The regression is fitted on random shards of about this many examples, and the shards' weights are averaged.
_EXAMPLES_PER_SHARD = 10_000


class ToxicityModel(NamedTuple):
    """Sorted hashes of the selected n-grams, their weights scaled by log-count ratio, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_ngrams: int = 16_384,
    l2_penalty: float = 10.0,
) -> ToxicityModel:
    """Train a classifier on the (doc_id, text) rows that have a (doc_id, toxic) label of 0 or 1.

    At most `max_examples` labels are sampled by hash of `doc_id`. The model selects up to `max_ngrams` n-grams
    whose counts differ most significantly between the classes, and `l2_penalty` weights the squared L2 norm
    against the summed log loss. Null ids and labels are ignored, and conflicting labels resolve to toxic. If no
    n-gram is discriminative, the model is intercept-only and predicts the toxic class prior, smoothed with
    pseudocounts of one toxic and two clean examples so that an unlabeled corpus is classified as clean.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) AS label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with short_lived_scratch(docs.sparkSession):
        labeled_docs = size_aware_lookup_join(
            docs.select("doc_id", "text"), sampled_labels, "doc_id", "inner"
        )
        return _fit(labeled_docs, max_ngrams, l2_penalty)


def _fit(labeled_docs: DataFrame, max_ngrams: int, l2_penalty: float) -> ToxicityModel:
    examples, metrics = materialize_with_metrics(
        labeled_docs, all=count("*"), toxic=count_if(col("label") == 1)
    )
    has_both_classes = 0 < metrics["toxic"] < metrics["all"]
    ngrams, ratios = (
        _log_count_ratios(examples, max_ngrams)
        if has_both_classes
        else (np.zeros(0, np.int64), np.zeros(0))
    )
    if not len(ngrams):
        return ToxicityModel(
            ngrams,
            ratios,
            math.log((metrics["toxic"] + 1) / (metrics["all"] - metrics["toxic"] + 2)),
        )

    def extract_scaled_features(batches: Batches) -> Batches:
        for batch in batches:
            row_idx, col_idx, values = _extract_features(batch["text"], ngrams)
            row_lengths = np.bincount(row_idx, minlength=len(batch))
            index_lists = to_list_array(row_lengths, col_idx.astype(np.int32))
            value_lists = to_list_array(
                row_lengths, (values * ratios[col_idx]).astype(np.float32)
            )
            yield batch.select(["shard", "label"]).append_column(
                "columns", index_lists
            ).append_column("values", value_lists)

    def fit_shard(shard: pa.Table) -> pa.Table:
        col_idx, values = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("columns", "values")
        )
        row_idx = pc.list_parent_indices(shard["columns"]).to_numpy()
        coefficients = fit_logistic(
            row_idx, col_idx, values, shard["label"].to_numpy(), len(ngrams), l2_penalty
        )
        return pa.table({"examples": [len(shard)], "fitted": [coefficients]})

    sharded = examples.withColumn(
        "shard",
        pmod(xxhash64("doc_id"), lit(metrics["all"] // _EXAMPLES_PER_SHARD + 1)),
    )
    shard_fits = (
        map_text_batches(
            sharded,
            extract_scaled_features,
            "shard bigint, label int, columns array<int>, values array<float>",
        )
        .groupBy("shard")
        .applyInArrow(fit_shard, "examples bigint, fitted array<double>")
        .collect()
    )
    mean_coefs = np.average(
        [fit.fitted for fit in shard_fits],
        axis=0,
        weights=[fit.examples for fit in shard_fits],
    )
    return ToxicityModel(ngrams, mean_coefs[:-1] * ratios, mean_coefs[-1])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add the probability that each row's full `text` is toxic, without a shuffle.

    The score depends only on the text; null and empty texts are scored by the intercept alone. All rows are
    preserved, and `output_col` is overwritten if it already exists.
    """

    def predict_proba(texts: pa.Array) -> np.ndarray:
        row_idx, col_idx, values = _extract_features(texts, model.grams)
        margin = model.intercept + np.bincount(
            row_idx, values * model.weights[col_idx], len(texts)
        )
        return np.exp(-np.logaddexp(0, -margin))

    return docs.withColumn(
        output_col, apply_text_udf(docs, col("text"), predict_proba, "double")
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Concatenate space-padded texts and return their offsets and, per n-gram length, the hash at each position."""
    padded = [
        b" " + text + b" " * 8
        for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    ]
    normalized = _BYTE_NORMALIZATION.take(
        np.frombuffer(b"".join([*padded, b" " * 8]), np.uint8)
    )
    windows = np.ndarray(len(normalized) - 8, "<u8", normalized, strides=(1,)).copy()
    hashes_by_length = []
    for length in GRAM_LENGTHS:
        hashes = windows & ((1 << 8 * length) - 1)
        hashes *= _GOLDEN_RATIO
        hashes >>= 64 - _HASH_BITS
        hashes_by_length.append(hashes.view(np.int64))
    return lengths_to_offsets([len(text) for text in padded]), hashes_by_length


def _log_count_ratios(
    examples: DataFrame, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by G-test, with ln P(n-gram | toxic) - ln P(n-gram | clean) by document frequency."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        clean, toxic = counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
        for batch in batches:
            offsets, hashes_by_length = _hash_ngrams(batch["text"])
            for label, (start, end) in zip(
                batch["label"].to_pylist(), pairwise(offsets), strict=True
            ):
                # NumPy increments a repeated index only once, so this counts documents rather than occurrences.
                counts[label][
                    np.concatenate([hashes[start:end] for hashes in hashes_by_length])
                ] += 1
        ngrams = np.flatnonzero(clean | toxic)
        yield pa.record_batch(
            {"gram": ngrams, "toxic": toxic[ngrams], "clean": clean[ngrams]}
        )

    sum_exprs = {name: F.sum(name) for name in ("toxic", "clean")}
    partial_counts = map_text_batches(
        examples, count_doc_frequencies, "gram bigint, toxic int, clean int"
    )
    counts, totals = materialize_with_metrics(
        partial_counts.groupBy("gram").agg(
            *(expr.alias(name) for name, expr in sum_exprs.items())
        ),
        **sum_exprs,
    )
    class_shares = {name: totals[name] / sum(totals.values()) for name in sum_exprs}
    expected = {
        name: (col("toxic") + col("clean")) * share
        for name, share in class_shares.items()
    }
    g_statistic = 2 * sum(
        col(name) * ln(greatest(name, lit(1)) / expected[name]) for name in sum_exprs
    )
    log_ratio = ln(
        (col("toxic") / class_shares["toxic"] + 2)
        / (col("clean") / class_shares["clean"] + 2)
    )
    top_ngrams = (
        counts.filter(g_statistic > _CHI_SQUARED_THRESHOLD)
        .orderBy(g_statistic.desc(), "gram")
        .limit(max_ngrams)
    )
    ratio_by_ngram = dict(sorted(top_ngrams.select("gram", log_ratio).collect()))
    return np.fromiter(ratio_by_ngram, np.int64), np.fromiter(
        ratio_by_ngram.values(), np.float64
    )


def _extract_features(
    texts: pa.Array, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (row, column, value) log-scaled counts, length-normalized as long texts match more by chance."""
    offsets, hashes_by_length = _hash_ngrams(texts)
    in_vocab = np.zeros(1 << _HASH_BITS, bool)
    packed_keys = []
    in_vocab[ngrams] = True
    for hashes in hashes_by_length:
        positions = np.flatnonzero(in_vocab.take(hashes))
        row_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
        )
        packed_keys.append(row_idx << 32 | np.searchsorted(ngrams, hashes[positions]))
    keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    byte_lengths = pc.binary_length(texts).to_numpy()
    scale = np.where(byte_lengths > 0, (0.125 + byte_lengths / 1500) ** -0.25, 0)
    return keys >> 32, keys & 0xFFFFFFFF, (1 + np.log(counts)) * scale[keys >> 32]

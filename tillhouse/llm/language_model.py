"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

The model uses a class-based hierarchical softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001): a
token belongs to one of 16 frequency classes, then one of 16 subclasses, and so on, until its class contains a single
word or less than 1/65,536 of all tokens. Within that class, probability is divided by word count. Each softmax is a
log-linear model over the preceding n-grams and skip-grams, with weights hashed into one fixed-size table.

With all weights zero the model is the add-one unigram model, so a score is the exact unigram score plus a gain.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    to_list_array,
    map_text_batches,
    mix64,
    lengths_to_offsets,
    split_words,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Backward offsets of each feature's context words: bigram, trigram, and skip-grams that skip one and two words.
FEATURES = ((1,), (1, 2), (2,), (3,))

_FAN_OUT, _LEVELS = 16, 4
_FIRST_NODE = lengths_to_offsets(_FAN_OUT ** np.arange(_LEVELS))
_END_TOKEN = np.uint64(0)
_MINIBATCH_SIZE = 4096
_ROWS_PER_SHARD = 1024
_TASKS_PER_GROUP = 1024


class WordClasses(NamedTuple):
    """Sorted hashes of the most frequent words, with an extra entry in `cell` and `log_count` for all other words.

    The base-16 digits of `cell` give a word's class at each level. `bias` holds each node's unigram log-probabilities.
    """

    words: np.ndarray
    cell: np.ndarray
    log_count: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: exact word counts, which stay distributed, and the fixed-size arrays broadcast to every task."""

    counts: DataFrame
    train_tokens: int
    vocabulary: int
    classes: WordClasses
    weights: np.ndarray


class _SoftmaxExamples(NamedTuple):
    """One example per softmax evaluation: its text index, tree node, target child and each feature's weight row."""

    owner: np.ndarray
    node: np.ndarray
    child: np.ndarray
    rows: np.ndarray


def train_language_model(
    docs: DataFrame,
    rounds: int = 2,
    table_bits: int = 18,
    min_share: float = 2**-20,
    learning_rate: float = 0.25,
) -> LanguageModel:
    """Train on the words of each `text` plus an end token. ASCII letters are lowercased and null is treated as empty.

    One epoch is split into `rounds`. In each round, every task runs AdaGrad on its texts starting from the broadcast
    weights, and Spark averages the weight deltas (McDonald et al., NAACL 2010). Words below `min_share` of all tokens
    are too rare to model individually and form one class. This bounds the data collected and broadcast regardless of
    corpus size: at most 1 / `min_share` words and 2 ** `table_bits` weight rows. An empty corpus makes all scores 0.
    """
    texts = docs.select("text")
    counts, metrics = materialize_with_metrics(
        map_text_batches(texts, _count_words, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        vocabulary=count("*"),
    )
    n_tokens = metrics["tokens"] or 0
    vocab_size = metrics["vocabulary"]
    frequent_counts = counts.filter(col("count") >= min_share * n_tokens).toArrow()
    sorted_counts = frequent_counts.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    classes = _build_frequency_classes(sorted_counts, n_tokens + vocab_size + 1)
    weights = np.zeros((1 << table_bits, _FAN_OUT), np.float32)
    for round_idx in range(rounds):
        round_texts = texts.filter(pmod(xxhash64("text"), lit(rounds)) == round_idx)
        weights = weights + _average_weight_deltas(
            round_texts, classes, weights, learning_rate
        )
    return LanguageModel(counts, n_tokens, vocab_size, classes, weights)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `n_tokens`, `n_known`, `train_tokens` and two log10 probabilities for each (doc_id, text) row.

    `base_score` comes from the add-one unigram model and `score` from `model`. A null or empty text has only the end
    token. Every row is scored independently, regardless of its id or any duplicates. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.classes, model.weights)
    )

    def score_batches(batches: Batches) -> Batches:
        classes, weights = broadcast_model.value
        for batch in batches:
            text_idx, words, vocab_idx = _tokens(batch["text"], classes)
            examples = _build_examples(
                text_idx, words, classes.cell[vocab_idx], classes, len(weights)
            )
            gain = np.zeros(len(batch))
            for minibatch in _split_minibatches(examples):
                exp_logits, sum_exp = _softmax(minibatch, classes, weights)
                log_ratio = (
                    np.log(
                        exp_logits[np.arange(len(sum_exp)), minibatch.child] / sum_exp
                    )
                    - classes.bias[minibatch.node, minibatch.child]
                )
                np.add.at(
                    gain, minibatch.owner, log_ratio.astype(np.float64) / np.log(10)
                )
            is_rare = vocab_idx == len(classes.words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.bincount(text_idx),
                    "log_counts": np.bincount(text_idx, classes.log_count[vocab_idx]),
                    "gain": gain,
                    "rare": to_list_array(
                        np.bincount(text_idx[is_rare], minlength=len(batch)),
                        words[is_rare].view(np.int64),
                    ),
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens bigint, log_counts double, gain double, rare array<bigint>"
    texts = docs.select("doc_id", "text")
    scored = materialize(
        map_text_batches(texts, score_batches, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_counts = (
        lookup_join(
            scored.select("row", explode("rare").alias("word")),
            model.counts,
            "word",
            "inner",
        )
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    smoothed_total = model.train_tokens + model.vocabulary + 1
    base_score = f"log_counts + coalesce(rare_log_counts, 0) - n_tokens * log10({smoothed_total})"
    return scored.join(rare_counts, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - size(rare) + coalesce(rare_known, 0) AS n_known",
        f"{model.train_tokens}L AS train_tokens",
        f"{base_score} AS base_score",
        f"{base_score} + gain AS score",
    )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        _, codes, hashes = split_words(batch["text"])
        words = np.append(hashes, _END_TOKEN)
        counts = np.append(np.bincount(codes, minlength=len(hashes)), len(batch))
        yield pa.record_batch({"word": words.view(np.int64), "count": counts}).filter(
            counts > 0
        )


def _build_frequency_classes(
    sorted_counts: pa.Table, smoothed_total: int
) -> WordClasses:
    """Bin the words, most frequent first, into classes of equal probability. All other words share the last class."""
    words = sorted_counts["word"].to_numpy().view(np.uint64)
    smoothed_counts = sorted_counts["count"].to_numpy() + 1
    n_leaves = _FAN_OUT**_LEVELS
    leaf_idx = np.append(
        lengths_to_offsets(smoothed_counts)[:-1] / smoothed_total * (n_leaves - 1),
        n_leaves - 1,
    ).astype(np.int32)
    subtree_counts = np.bincount(
        leaf_idx,
        np.append(smoothed_counts, smoothed_total - smoothed_counts.sum()),
        n_leaves,
    )
    bias = []
    for _ in range(_LEVELS):
        child_counts = subtree_counts.reshape(-1, _FAN_OUT)
        subtree_counts = child_counts.sum(axis=1)
        probs = child_counts / subtree_counts.clip(1)[:, None]
        bias.insert(
            0, np.log(probs, out=np.full(probs.shape, -np.inf), where=probs > 0)
        )
    order = np.append(np.argsort(words), len(words))
    log_count = np.append(np.log10(smoothed_counts), 0)
    return WordClasses(
        words[order[:-1]],
        leaf_idx[order],
        log_count[order],
        np.concatenate(bias).astype(np.float32),
    )


def _tokens(
    texts: pa.Array, classes: WordClasses
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and index into `classes` of each token, including end tokens."""
    text_idx, codes, hashes = split_words(texts)
    lengths = np.bincount(text_idx, minlength=len(texts))
    hashes = np.append(hashes, _END_TOKEN)
    codes = np.insert(codes, np.cumsum(lengths), len(hashes) - 1)
    vocab_idx = np.searchsorted(classes.words, hashes)
    vocab_idx[vocab_idx == np.searchsorted(classes.words, hashes, "right")] = len(
        classes.words
    )
    return (
        np.repeat(np.arange(len(texts)), lengths + 1),
        hashes[codes],
        vocab_idx[codes],
    )


def _build_examples(
    text_idx: np.ndarray,
    words: np.ndarray,
    leaf_idx: np.ndarray,
    classes: WordClasses,
    table_rows: int,
) -> _SoftmaxExamples:
    """Build a batch's sparse design matrix. Nodes with a single child need no softmax and are skipped."""
    position = (
        np.arange(len(text_idx)) - lengths_to_offsets(np.bincount(text_idx))[text_idx]
    )
    contexts = np.empty((len(FEATURES), len(text_idx)), np.uint32)
    for feature_idx, distances in enumerate(FEATURES):
        context = np.uint64(feature_idx + 1)
        for distance in distances:
            context = mix64(context + np.roll(words, distance) * (position >= distance))
        contexts[feature_idx] = context
    shifts = 4 * np.arange(_LEVELS, 0, -1, dtype=np.int32)
    nodes = (leaf_idx[:, None] >> shifts) + _FIRST_NODE[:-1].astype(np.int32)
    token_idx, level = np.nonzero((np.isfinite(classes.bias).sum(axis=1) > 1)[nodes])
    node = nodes[token_idx, level]
    salt = mix64(np.arange(len(classes.bias), dtype=np.uint64)).astype(np.uint32)
    rows = (contexts.take(token_idx, axis=1) ^ salt[node]) & (table_rows - 1)
    return _SoftmaxExamples(
        text_idx[token_idx],
        node,
        (leaf_idx[token_idx] >> (shifts - 4)[level]) & 15,
        rows,
    )


def _split_minibatches(examples: _SoftmaxExamples) -> list[_SoftmaxExamples]:
    offsets = range(0, len(examples.node), _MINIBATCH_SIZE)
    return [
        _SoftmaxExamples(
            *(values[..., start : start + _MINIBATCH_SIZE] for values in examples)
        )
        for start in offsets
    ]


def _softmax(
    examples: _SoftmaxExamples, classes: WordClasses, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's unnormalized child probabilities and their sum."""
    logits = classes.bias.take(examples.node, axis=0)
    for rows in examples.rows:
        logits += weights.take(rows, axis=0)
    exp_logits = np.exp(logits, out=logits)
    return exp_logits, np.einsum("ij->i", exp_logits)


def _adagrad_step(
    examples: _SoftmaxExamples,
    classes: WordClasses,
    weights: np.ndarray,
    accumulator: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one AdaGrad minibatch update with a per-row step size. `accumulator` sums each row's squared gradients."""
    gradient, sum_exp = _softmax(examples, classes, weights)
    gradient *= (-1 / sum_exp)[:, None]
    gradient[np.arange(len(sum_exp)), examples.child] += 1
    squared_norms = np.einsum("ij,ij->i", gradient, gradient)
    for rows in examples.rows.astype(np.int64):
        old_sum = accumulator.take(rows)
        np.add.at(accumulator, rows, squared_norms)
        new_sum = accumulator.take(rows)
        # Damp the step to avoid overshooting when many examples in a minibatch update the same row.
        step_size = 1 / (np.sqrt(new_sum) / learning_rate + (new_sum - old_sum))
        _scatter_add_rows(weights, rows, np.einsum("ij,i->ij", gradient, step_size))


def _scatter_add_rows(
    weights: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Scatter-add faster than `np.add.at` by writing each row's last update as a block and only the rest element-wise."""
    update_idx = np.arange(len(rows), dtype=np.int16)
    last_update_idx = np.empty(len(weights), np.int16)
    last_update_idx.put(rows, update_idx)
    row_dtype = f"V{weights[0].nbytes}"
    weights.view(row_dtype).put(
        rows, (weights.take(rows, axis=0) + updates).view(row_dtype)
    )
    remaining_idx = np.flatnonzero(last_update_idx.take(rows) != update_idx)
    # Viewing as complex64 packs two adjacent weights into one element.
    weight_pairs = weights.view(np.complex64)
    update_pairs = updates.take(remaining_idx, axis=0).view(np.complex64)
    np.add.at(
        weight_pairs.ravel(),
        (
            rows[remaining_idx, None] * weight_pairs.shape[1]
            + np.arange(weight_pairs.shape[1])
        ).ravel(),
        update_pairs.ravel(),
    )


def _average_weight_deltas(
    texts: DataFrame, classes: WordClasses, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Train on each partition independently and average the weight deltas, weighted by token count."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast((classes, weights))
    n_shards = max(1, len(weights) // _ROWS_PER_SHARD)
    schema = "shard bigint, tokens bigint, change binary"

    def train_partition(batches: Batches) -> Batches:
        classes, initial_weights = broadcast_model.value
        local_weights = initial_weights.copy()
        accumulator = np.full(len(initial_weights), 4, np.float32)
        n_tokens = 0
        for batch in batches:
            text_idx, words, vocab_idx = _tokens(batch["text"], classes)
            n_tokens += len(text_idx)
            for minibatch in _split_minibatches(
                _build_examples(
                    text_idx,
                    words,
                    classes.cell[vocab_idx],
                    classes,
                    len(local_weights),
                )
            ):
                _adagrad_step(
                    minibatch, classes, local_weights, accumulator, learning_rate
                )
        if n_tokens:
            deltas = [
                shard.tobytes()
                for shard in np.split(
                    (local_weights - initial_weights).astype(np.float16), n_shards
                )
            ]
            yield pa.record_batch(
                {
                    "shard": np.arange(n_shards),
                    "tokens": [n_tokens] * n_shards,
                    "change": deltas,
                }
            )

    def average_shard(deltas: pa.Table) -> pa.Table:
        token_counts = deltas["tokens"].to_numpy()
        mean_delta = (token_counts / token_counts.sum()).astype(
            np.float32
        ) @ _decode_weight_deltas(deltas).reshape(len(deltas), -1)
        encoded_delta = mean_delta.astype(np.float16).tobytes()
        return pa.table(
            {
                "shard": deltas["shard"][:1],
                "tokens": [token_counts.sum()],
                "change": [encoded_delta],
            }
        )

    mean_deltas = (
        map_text_batches(texts, train_partition, schema)
        .withColumn("tasks", floor(spark_partition_id() / _TASKS_PER_GROUP))
        .groupBy("shard", "tasks")
        .applyInArrow(average_shard, schema)
        .groupBy("shard")
        .applyInArrow(average_shard, schema)
        .toArrow()
    )
    broadcast_model.destroy()
    return (
        _decode_weight_deltas(mean_deltas.sort_by("shard")).reshape(weights.shape)
        if len(mean_deltas)
        else np.zeros_like(weights)
    )


def _decode_weight_deltas(deltas: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(deltas["change"].to_pylist()), np.float16).astype(
        np.float32
    )

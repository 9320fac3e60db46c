"""Utilities for processing Arrow batches of text with NumPy inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from xxhash import xxh3_64_intdigest

from tillhouse.llm.columns import null_to_empty
from tillhouse.storage.files import HadoopFiles
from tillhouse.storage.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of about this size.
_SLICE_BYTES = 2 * 1024 * 1024


@cache
def _distribute_package(context: SparkContext, spark: SparkSession) -> None:
    """Ship this package to the executors via shared storage, so it does not need to be installed on them."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    path = HadoopFiles(spark).qualified(f"{new_scratch_path(spark)}.zip")
    HadoopFiles(spark).create(path, buffer.getvalue())
    context.addPyFile(path)


def ensure_package_on_workers(df: DataFrame) -> DataFrame:
    """Make this package importable on the session's Python workers and return `df` unchanged."""
    _distribute_package(df.sparkSession.sparkContext, df.sparkSession)
    return df


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive their tasks and would otherwise hold memory later tasks need."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _slice_bounds(texts: pa.Array) -> Iterable[tuple[int, int]]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return pairwise(
        [
            *np.unique(end_offsets // _SLICE_BYTES, return_index=True)[1].tolist(),
            len(texts),
        ]
    )


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition in small Arrow batches, replacing null `text` values with empty strings."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(
            batch[start:end]
            for batch in batches
            for start, end in _slice_bounds(batch["text"])
        )
        release_memory()

    return (
        ensure_package_on_workers(df)
        .withColumn("text", make_valid_utf8(null_to_empty("text")))
        .mapInArrow(process_partition, schema)
    )


def apply_text_udf(
    df: DataFrame,
    text: Column,
    func: Callable[[pa.Array], np.ndarray],
    return_type: str,
) -> Column:
    """Return a column for `df` that applies `func` to small slices of `text`, treating nulls as empty strings."""
    ensure_package_on_workers(df)

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [func(texts[start:end]) for start, end in _slice_bounds(texts)]
            )
        )

    return text_udf(make_valid_utf8(null_to_empty(text)))


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words in input order: word `i` belongs to text `owner[i]` and has hash `hashes[codes[i]]`."""

    owner: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Lowercase ASCII letters, split on ASCII whitespace and compute a 64-bit hash for each distinct word."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    return TokenizedBatch(
        pc.list_parent_indices(token_lists).to_numpy()[is_non_empty],
        encoded.indices.to_numpy()[is_non_empty],
        np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )

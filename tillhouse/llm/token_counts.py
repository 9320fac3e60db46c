"""Exact token counting with a finite-state transducer, without materializing the tokens.

Texts are split into short fixed-size chunks regardless of token boundaries. Chunks are processed in parallel, each
producing a map from its possible entry states to the exit state and token count. Map composition is associative,
so a prefix scan gives the running total after every chunk in a logarithmic number of steps (Mytkowicz et al.,
"Data-Parallel Finite-State Machines", 2014). One long text therefore takes no more steps than many short ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from tillhouse.llm.batches import lengths_to_offsets, apply_text_udf
from tillhouse.llm.columns import null_to_empty
from tillhouse.llm.transducer import END, START, Transducer, read_tokenizer
from tillhouse.storage.files import HadoopFiles

# Prime, so that chunks of a periodic text start at every phase and their state maps are complete after one period.
_CHUNK_BYTES = 127
_CHUNKS_PER_SCAN = 4096

MAX_TABLE_CELLS = 1 << 24


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add `n_bytes` and `n_tokens` using a byte-level BPE tokenizer loaded from a JSON file, without a shuffle.

    No BOS or EOS token is added, and a special token in the text counts as one. Null and empty texts have zero tokens.
    Every row, including duplicates, is kept and counted in full. Existing columns with the output names are overwritten.
    A worker resets its transition table once it exceeds `MAX_TABLE_CELLS`, which does not affect the counts.
    """
    spark = docs.sparkSession
    definition = HadoopFiles(spark).read_text(tokenizer_path)
    read_tokenizer(definition)
    definition_bc = spark.sparkContext.broadcast(definition)
    n_tokens = apply_text_udf(
        docs,
        col(text),
        lambda texts: count_tokens_per_text(
            _compile_transducer(definition_bc.value), texts
        ),
        "bigint",
    )
    return docs.withColumns(
        {
            "n_bytes": octet_length(null_to_empty(text)).cast("bigint"),
            "n_tokens": n_tokens,
        }
    )


@lru_cache(maxsize=1)
def _compile_transducer(definition: str) -> Transducer:
    return Transducer(*read_tokenizer(definition))


def count_tokens_per_text(transducer: Transducer, texts: pa.Array) -> np.ndarray:
    """Return the token count of each text. Texts are padded to a chunk boundary with at least one `END` byte."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    chunk_counts = [len(text) // _CHUNK_BYTES + 1 for text in encoded]
    padded = b"".join(
        text.ljust(n_chunks * _CHUNK_BYTES, END)
        for text, n_chunks in zip(encoded, chunk_counts, strict=True)
    )
    chunks = np.frombuffer(padded, np.uint8).reshape(-1, _CHUNK_BYTES)
    totals, state = [np.zeros(1, np.int64)], START
    for offset in range(0, len(chunks), _CHUNKS_PER_SCAN):
        if transducer.cells > MAX_TABLE_CELLS:
            state = transducer.keep_only(state)
        entry_states, next_slots, tokens = _build_state_maps(
            transducer, state, chunks[offset : offset + _CHUNKS_PER_SCAN]
        )
        compose_prefixes(next_slots, tokens)
        totals.append(totals[-1][-1] + tokens[:, 0])
        state = int(entry_states[-1, next_slots[-1, 0]])
    return np.diff(np.concatenate(totals)[lengths_to_offsets(chunk_counts)])


def _build_state_maps(
    transducer: Transducer, state: int, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each chunk's state transition map, returned as (entry_states, next_slots, tokens).

    From `entry_states[c, s]`, chunk `c` emits `tokens[c, s]` tokens and exits in `entry_states[c + 1, next_slots[c, s]]`.
    Each map is seeded with the start state and extended with every exit state of the previous map. The transducer's
    state no longer depends on earlier input once the next word starts, so maps typically have two entries.
    """
    entry_states = np.full((len(chunks) + 1, 1), START, np.int32)
    entry_states[0] = state
    next_slots, tokens = [], []
    pending = np.arange(len(chunks))
    while len(pending):
        exit_states, emitted_counts = transducer.run(
            entry_states[pending, -1], chunks[pending]
        )
        entry_states = np.pad(entry_states, [(0, 0), (0, 1)])
        entry_states[pending + 1, -1] = exit_states
        slots = (entry_states[pending + 1] == exit_states[:, None]).argmax(axis=1)
        for table, values in ((next_slots, slots), (tokens, emitted_counts)):
            table.append(np.zeros(len(chunks), np.int64))
            table[-1][pending] = values
        pending = pending[(slots == len(next_slots)) & (pending + 1 < len(chunks))] + 1
    return entry_states, np.stack(next_slots, axis=1), np.stack(tokens, axis=1)


def compose_prefixes(next_slots: np.ndarray, tokens: np.ndarray) -> None:
    """Compose the chunks' state maps with an in-place inclusive prefix scan, doubling the stride at each step."""
    stride = 1
    while stride < len(next_slots):
        intermediate_slots = next_slots[:-stride]
        tokens[stride:] = tokens[:-stride] + np.take_along_axis(
            tokens[stride:], intermediate_slots, axis=1
        )
        next_slots[stride:] = np.take_along_axis(
            next_slots[stride:], intermediate_slots, axis=1
        )
        stride *= 2

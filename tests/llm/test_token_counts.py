"""Token counts match the reference implementation in the Hugging Face `tokenizers` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import executed_plan, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_df,
    make_docs_df,
    random_text,
)
from tillhouse.llm import queries, token_counts
from tillhouse.llm.token_counts import (
    compose_prefixes,
    count_tokens_per_text,
    count_tokens,
)
from tillhouse.llm.transducer import Transducer, read_tokenizer

FRAGMENTS = [
    *"'srelvtmd  \n\t<|>1!a\x00\x1c\x85\xa0é中😀",
    "'ll",
    "<|end",
    "<|endoftext|>",
    " the",
    "ing",
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def machine(path):
    return Transducer(*read_tokenizer(path.read_text()))


@pytest.fixture(scope="module")
def by_library(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=150
        ).map("".join)
    )
)
def test_counts_match_reference_for_arbitrary_text(machine, by_library, texts):
    assert count_tokens_per_text(
        machine, pa.array(texts, pa.string())
    ).tolist() == by_library(texts)


def test_counts_match_reference_when_transducer_states_never_converge(
    machine, by_library
):
    texts = [
        "a" * 30_000,
        "x" + "=" * 30_001,
        " " * 9000 + "a",
        "ab" * 9000,
        "'" * 999,
        "中" * 5000,
        "7" * 4000,
    ]
    assert count_tokens_per_text(machine, pa.array(texts)).tolist() == by_library(texts)


def test_counts_match_reference_when_transition_table_is_evicted_mid_text(
    machine, by_library, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_TABLE_CELLS", 0)
    texts = [random_text(0, 300_000, vocabulary=300)]
    assert count_tokens_per_text(machine, pa.array(texts)).tolist() == by_library(texts)


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(0)
    transitions = rng.integers(0, 3, (37, 3))
    counts = rng.integers(0, 9, (37, 3))
    prefixes = transitions.copy(), counts.copy()
    compose_prefixes(*prefixes)
    state, total = np.arange(3), np.zeros(3, int)
    for chunk in range(37):
        state, total = transitions[chunk, state], total + counts[chunk, state]
        assert (prefixes[0][chunk] == state).all() and (
            prefixes[1][chunk] == total
        ).all()


def test_handles_edge_case_rows(spark, path, by_library):
    edge_cases = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice é"),
        (3, "twice é"),
        (4, random_text(1, 600_000, vocabulary=300)),
    ]
    result = count_tokens(
        add_conflicting_columns(make_df(spark, edge_cases), "n_tokens"), str(path)
    )
    expected = [
        (doc_id, len((text or "").encode()), *by_library([text]))
        for doc_id, text in edge_cases
    ]
    assert rows(result, "doc_id", "n_bytes", "n_tokens") == expected
    assert_conflicting_columns_preserved(result)
    assert "Exchange" not in executed_plan(result)
    assert count_tokens(make_docs_df(spark, []), str(path)).collect() == []


def test_rejects_non_byte_level_tokenizers(spark, path):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_docs_df(spark, []), str(path.with_name("word_bpe_49k.json")))


def test_counts_match_reference_for_sample_documents(spark, sample_data, by_library):
    data_dir = str(sample_data / "sf0.01")
    doc_ids, texts = zip(
        *rows(queries.table(spark, data_dir, "documents"), "doc_id", "text"),
        strict=True,
    )
    expected = [
        (doc_id, count, count > 512)
        for doc_id, count in zip(doc_ids, by_library(texts), strict=True)
    ]
    assert (
        rows(queries.token_counts(spark, data_dir), "doc_id", "n_tokens", "over_limit")
        == expected
    )

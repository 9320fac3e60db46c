"""Test the effect of each corpus pipeline stage. The toxic word and email address are synthetic."""

import pytest

import corpus_pipeline
from tests.comparing import rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_df,
    random_text,
)
from tillhouse.llm.queries import table
from tillhouse.storage.scratch import materialize

LEAK = random_text(999, 12)
ADDRESS = "ann@example.org"


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(texts):
        docs = [(doc_id, text, "en", "src0") for doc_id, text in texts.items()]
        tables = {
            "documents": add_conflicting_columns(
                make_df(
                    spark,
                    docs,
                    "doc_id bigint, text string, lang string, source string",
                ),
                "toxicity",
            ),
            "labels": make_df(
                spark,
                [(doc_id, int(doc_id % 4 == 0)) for doc_id in texts if doc_id < 200],
                "doc_id bigint, toxic int",
            ),
            "benchmark": make_df(spark, [(1, LEAK)], "item_id bigint, text string"),
        }
        for table_name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_affects_only_targeted_documents(spark, corpus):
    texts = {
        doc_id: random_text(doc_id, 60) + " zorblak" * (doc_id % 4 == 0)
        for doc_id in range(201)
    }
    texts |= {
        201: texts[1],
        202: texts[1] + " more",
        203: f"{random_text(203, 60)} {LEAK}",
    }
    texts |= {204: f"to {ADDRESS}", 205: None, 206: ""}
    data_dir = corpus(texts)
    docs, removed_ids = table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.columns == docs.columns + ["epoch"] * (name == "mixing")
        removed_ids[name] = [
            doc_id
            for (doc_id,) in rows(
                docs.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ]
        docs = output_df
    assert list(removed_ids.values()) == [
        list(range(0, 201, 4)),
        [201, 202],
        [203],
        [],
        [],
    ]
    assert [
        doc_id for doc_id, text in rows(docs, "doc_id", "text") if text != texts[doc_id]
    ] == [204]
    assert_conflicting_columns_preserved(docs)


def test_handles_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus({})).collect() == []

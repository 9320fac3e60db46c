"""Round-trip tests for chat formatting and parsing. All conversations are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import col

from tests.comparing import executed_plan, rows
from tests.llm.corpus import add_conflicting_columns, make_df, random_text
from tillhouse.llm.chat import INSTRUCT, Template, chat_digests, format_chats

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
HEADER_TEMPLATE = Template(
    begin="",
    frames={
        role: (f"<|start|>{role}\n", "<|end|>\n") for role in ("user", "assistant")
    },
    other_roles=("<|other|>", "<|says|>", "<|end|>\n"),
    markers=("<|start|>", "<|end|>", "<|other|>", "<|says|>"),
)


def parse_chats(chats_df, template=INSTRUCT):
    parsed_rows = chats_df.select(
        "conv_id", "part", template.parse(col("formatted"))
    ).collect()
    return {
        (conv_id, part): [tuple(turn) for turn in turns]
        for conv_id, part, turns in parsed_rows
    }


def digests(turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


def test_only_conflicting_content_is_escaped(spark):
    turns = [
        (1, 0, "system", "a < b && [x]"),
        (1, 1, "user", "say </s> & <b>"),
        (1, 2, "assistant", "😀 &#60; &"),
    ]
    chats_df = format_chats(make_df(spark, turns, TURNS_SCHEMA))
    (chat,) = chats_df.collect()
    assert (
        chat.formatted
        == "<s><<SYS>>\na < b && [x]\n<</SYS>>\n\n[INST] say &#60;/s> & <b> [/INST] 😀 &#38;#60; &</s>"
    )
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["😀 &#38;#60; &"]
    assert "Python" not in executed_plan(chats_df)


def test_adversarial_turns_round_trip_with_each_template(spark):
    rng = random.Random(0)
    for template in (INSTRUCT, HEADER_TEMPLATE):
        delimiters = [
            delimiter for pair in template.frames.values() for delimiter in pair
        ]
        fragments = [
            *template.markers,
            *delimiters,
            *"<[&#; \n\r|>]a😀\\$%",
            "&#60;",
            "&#38;",
            "&#91;",
            "60;",
            "/s>",
        ]

        def generate_fuzz_text(fragments=fragments):
            return "".join(rng.choices(fragments, k=rng.randrange(6)))

        chats = [
            [
                (
                    rng.choice([*template.frames, generate_fuzz_text()]),
                    generate_fuzz_text(),
                )
                for _ in range(5)
            ]
            for _ in range(300)
        ]
        turns = [
            (conv_id, i, *turn)
            for conv_id, chat in enumerate(chats)
            for i, turn in enumerate(chat)
        ]
        formatted_df = format_chats(make_df(spark, turns, TURNS_SCHEMA), template)
        assert parse_chats(formatted_df, template) == {
            (conv_id, 0): chat for conv_id, chat in enumerate(chats)
        }
        assert [row[1:5] for row in rows(chat_digests(formatted_df, template))] == list(
            map(digests, chats)
        )


def test_parse_returns_null_for_malformed_chats(spark):
    malformed_chats = [
        "[INST] a [/INST]",
        "<s>[INST] a",
        "<s>[INST] a </s> [/INST]",
        "<s> a</s>tail",
        "<s>[INST] a</s>",
    ]
    texts_df = make_df(spark, enumerate(malformed_chats))
    assert rows(texts_df.select(INSTRUCT.parse(col("text")).isNull())) == [
        (True,)
    ] * len(malformed_chats)


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 200_000)
    turns = [
        (1, None, "user", "last"),
        (1, 7000, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None, 0, "assistant", long_text),
    ]
    assert parse_chats(
        format_chats(
            add_conflicting_columns(
                make_df(spark, turns, TURNS_SCHEMA), "part", "pieces", "formatted"
            )
        )
    ) == {
        (1, 0): [
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("", ""),
            ("user", "last"),
        ],
        (None, 0): [("assistant", long_text)],
    }
    assert chat_digests(format_chats(make_df(spark, [], TURNS_SCHEMA))).collect() == []


def test_long_conversation_is_split_into_parts(spark):
    chat = [(("assistant", "user")[i // 10 % 2], f"turn {i // 10}") for i in range(100)]
    turns = [(None, i // 10, *turn) for i, turn in enumerate(chat)] + [
        (2, 0, "user", "short")
    ]
    formatted_df = format_chats(make_df(spark, turns, TURNS_SCHEMA), turns_per_part=8)
    expected_parts = {(None, part): chat[8 * part : 8 * part + 8] for part in range(13)}
    assert parse_chats(formatted_df) == {**expected_parts, (2, 0): [("user", "short")]}
    assert rows(chat_digests(formatted_df))[0][1:5] == digests(chat)

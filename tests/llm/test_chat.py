"""Tests for chat layout detection, formatting and round-trip parsing. All turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import lit

from rehearsal.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    format_records,
    compute_round_trip_digests,
)
from rehearsal.llm.chat_layouts import (
    ChatLayout,
    TurnMapping,
    normalize_chat_records,
    fingerprint,
)
from tests.support import collect_dicts, make_df, collect_sorted_tuples

RECORD_SCHEMA = "conv_id bigint, turn bigint, record string"
EXCHANGE = [("user", "Hi?"), ("assistant", "Ho.")]


def records(spark, rows):
    return make_df(
        spark,
        RECORD_SCHEMA,
        [(conv_id, turn, json.dumps(record)) for conv_id, turn, record in rows],
    )


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_detects_layout_from_field_paths(spark):
    parts = [
        {"type": "text", "text": "a"},
        {"type": "image"},
        {"type": "text", "text": "b"},
    ]
    cases = [
        (
            {"messages": [{"role": r, "content": t} for r, t in EXCHANGE]},
            "messages",
            EXCHANGE,
        ),
        (
            {
                "messages": [{"content": parts, "role": "user"}, {"role": "tool"}],
                "system": "s",
            },
            "messages",
            [("system", "s"), ("user", "a\n\nb"), ("tool", "")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Hi?"},
                    {"from": "gpt", "value": "Ho."},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        (
            {"instruction": "Hi?", "input": "", "output": "Ho.", "text": ""},
            "instruction",
            EXCHANGE,
        ),
        ({"completion": "Ho.", "prompt": "Hi?", "meta": {"id": 1}}, "prompt", EXCHANGE),
        (
            {"question": "6x7", "answer": 42},
            "question",
            [("user", "6x7"), ("assistant", "42")],
        ),
        ({"role": "user", "text": None}, "turn", [("user", "")]),
        ({"prompt": "Hi?", "answer": "Ho."}, None, None),
        ({"prompt": {"text": "Hi?"}}, None, None),
        ({"messages": []}, None, None),
        ([1], None, None),
        ("text", None, None),
        (None, None, None),
    ]
    df = records(spark, [(n, 0, case[0]) for n, case in enumerate(cases)])
    df = df.union(make_df(spark, RECORD_SCHEMA, [(98, 0, "{no json"), (99, 0, None)]))
    conflicting_cols = dict.fromkeys(
        ["paths", "layout", "turns", "fingerprint"], lit(0)
    )
    actual = collect_dicts(
        normalize_chat_records(df.withColumns(conflicting_cols)).orderBy("conv_id")
    )
    expected = [case[1:] for case in cases] + [(None, None)] * 2
    assert [
        (row["layout"], to_role_text_pairs(row["turns"])) for row in actual
    ] == expected
    assert actual[4]["paths"] == ["completion", "meta.id", "prompt"]
    assert actual[4]["fingerprint"] == fingerprint(["prompt", "completion"])


def test_custom_layout_reads_struct_columns(spark):
    mappings = TurnMapping(("ticket.asked",), "user"), TurnMapping(
        ("body",), "assistant", each="replies"
    )
    df = spark.range(1).selectExpr(
        "named_struct('ticket', named_struct('asked', 'Hi?'),"
        " 'replies', array(named_struct('body', 'Ho.'))) AS mail"
    )
    (row,) = collect_dicts(
        normalize_chat_records(
            df, "mail", [ChatLayout("desk", mappings, ("ticket.asked",))]
        )
    )
    assert (row["layout"], to_role_text_pairs(row["turns"])) == ("desk", EXCHANGE)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[go|", "[say]", "[end]\n")]
)
def test_turns_with_delimiters_and_escapes_round_trip(spark, template):
    rng = random.Random(4)
    fragments = [
        template.opening,
        template.middle,
        template.closing,
        *"\\\\<[/\n😀 $",
        "turn>",
        "$1",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(200)
    ]
    conversations.append(
        [("assistant", "long </turn> " * 100_000), ("assistant", "end")]
    )
    rows = [
        (
            conv_id,
            i,
            {"messages": [{"role": r, "content": t} for r, t in turns[i : i + 2]]},
        )
        for conv_id, turns in enumerate(conversations)
        for i in range(0, len(turns), 2)
    ]
    rng.shuffle(rows)
    formatted_df = format_conversations(
        normalize_chat_records(records(spark, rows)), template
    )
    digests = collect_dicts(
        compute_round_trip_digests(formatted_df, template).orderBy("conv_id")
    )
    for row, turns in zip(digests, conversations, strict=True):
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(loss_text))
        assert row["turns_sha256"] == hashlib.sha256(turns_text.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss_text.encode()).hexdigest()


def test_handles_ties_nulls_duplicates_and_unmapped_records(spark):
    def make_turn(role, text):
        return {"role": role, "text": text}

    rows = [
        (1, None, make_turn("a", "last")),
        (1, 0, make_turn("b", "y")),
        (1, 0, make_turn("b", "x")),
    ]
    rows += [(None, 0, make_turn("assistant", "<text>"))] * 2 + [(1, 1, {}), (2, 0, {})]
    turns_df = normalize_chat_records(records(spark, rows)).withColumns(
        {"text": lit(1), "at": lit(1)}
    )
    actual = {
        row["conv_id"]: row for row in collect_dicts(format_conversations(turns_df))
    }
    assert {
        conv_id: (row["text"], row["n_unmapped"]) for conv_id, row in actual.items()
    } == {
        1: ("<turn>b<text>x</turn><turn>b<text>y</turn><turn>a<text>last</turn>", 1),
        2: ("", 1),
        None: (r"<turn>assistant<text><\text></turn>" * 2, 0),
    }
    assert actual[None]["loss_spans"] == [
        {"start": 21, "end": 28},
        {"start": 56, "end": 63},
    ]
    assert format_conversations(normalize_chat_records(records(spark, []))).count() == 0


def test_formats_long_conversation_in_parts_without_python_udfs(spark):
    rows = [(1, n, {"role": "user", "text": str(n)}) for n in range(250)]
    turns_df = normalize_chat_records(records(spark, rows))
    parts_df = format_conversations(turns_df, part_turns=100)
    full_df = format_conversations(turns_df)
    texts = [text for _, text in collect_sorted_tuples(parts_df, "part", "text")]
    assert len(texts) == 3 and collect_sorted_tuples(full_df, "text") == [
        ("".join(texts),)
    ]
    assert (
        "Python"
        not in compute_round_trip_digests(full_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "Exchange"
        not in format_records(turns_df)._jdf.queryExecution().executedPlan().toString()
    )

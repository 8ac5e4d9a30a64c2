"""Test chat layout detection, escaping and loss masking. All turns are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from liftcast.llm import chat_layouts
from liftcast.llm.chat_layouts import (
    MessageListSpec,
    MessageSpec,
    Single,
    group_turns_by_conversation,
    with_canonical_turns,
)
from liftcast.llm.chat_template import (
    ChatTemplate,
    format_chats,
    format_turns,
    extract_loss_text,
)
from liftcast.llm.queries import chat_digests
from tests.compare import get_query_plan, collect_dicts, collect_tuples
from tests.llm.brute_force import compute_chat_digest
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, with_conflicting_columns

EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Yo")]
CONTENT_PARTS = [
    {"type": "text", "text": "H"},
    {"type": "image"},
    {"type": "text", "text": "i"},
]
CASES = [
    ({"prompt": "Hi", "response": "Yo"}, "prompt_response", EXPECTED_TURNS),
    (
        {"response": "Yo", "meta": {"prompt": [1]}, "prompt": "Hi", "system": None},
        "prompt_response",
        EXPECTED_TURNS,
    ),
    (
        {"prompt": "Hi", "completion": "Yo", "system": "Be"},
        "system_prompt_completion",
        [("system", "Be"), *EXPECTED_TURNS],
    ),
    ({"instruction": "Hi", "output": "Yo"}, "instruction", EXPECTED_TURNS),
    (
        {"instruction": "Hi", "input": "", "output": "Yo"},
        "instruction_input",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "A", "input": "B", "output": 7},
        "instruction_input",
        [("user", "A\n\nB"), ("assistant", "7")],
    ),
    (
        {"messages": [{"role": "tool", "content": None, "name": "x"}]},
        "messages",
        [("tool", "")],
    ),
    (
        {"messages": [{"role": "user", "content": CONTENT_PARTS}]},
        "message_parts",
        EXPECTED_TURNS[:1],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yo"},
            ]
        },
        "speakers",
        EXPECTED_TURNS,
    ),
    ({"prompt": "Hi", "output": "Yo"}, None, None),
    ({"messages": []}, None, None),
    ([1], None, None),
]


def make_json_records_df(spark, json_strings):
    return spark.createDataFrame(
        list(enumerate(json_strings)), "conv_id bigint, record string"
    ).coalesce(1)


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def to_conversation_records(turns_df):
    return group_turns_by_conversation(turns_df).select(
        "conv_id", F.to_json(F.struct("turns")).alias("record")
    )


def to_single_turn_records(turns_df):
    return turns_df.fillna("", ["role", "text"]).withColumn(
        "record", F.struct("role", "text")
    )


def test_detects_layout_from_record_fields(spark):
    json_strings = [
        *(json.dumps(record) for record, _, _ in CASES),
        None,
        "",
        '{"prompt": "cut',
    ]
    actual = collect_dicts(
        format_chats(
            with_conflicting_columns(make_json_records_df(spark, json_strings))
        ).orderBy("conv_id")
    )
    expected = [(layout, turns) for _, layout, turns in CASES] + [(None, None)] * 3
    assert [
        (row["layout"], to_role_text_pairs(row["turns"])) for row in actual
    ] == expected
    assert (
        actual[0]["fingerprint"] == actual[1]["fingerprint"] != actual[2]["fingerprint"]
    )
    assert [actual[0]["formatted"], actual[-1]["formatted"]] == [
        "<s>user<|sep|>Hi</s><s>assistant<|sep|>Yo</s>",
        None,
    ]
    expected_problems = [
        None,
        *[chat_layouts.UNKNOWN_LAYOUT] * 3,
        chat_layouts.NO_RECORD,
        *[chat_layouts.JSON_PARSE_ERROR] * 2,
    ]
    assert [row["problem"] for row in actual[-7:]] == expected_problems


def test_struct_records_match_json_records_without_json_conversion(spark, tmp_path):
    schema = """prompt string, response string, completion string, system string, instruction string, input string,
        output string, meta struct<prompt: array<int>>, conversations array<struct<from: string, value: string>>,
        messages array<struct<role: string, content: array<struct<type: string, text: string>>>>"""
    json_df = make_json_records_df(
        spark, [*(json.dumps(record) for record, _, _ in CASES[:6] + CASES[7:10]), None]
    )
    json_df.withColumn("record", F.from_json("record", schema)).write.parquet(
        str(tmp_path / "typed")
    )
    typed_df = format_chats(spark.read.parquet(str(tmp_path / "typed")))
    assert collect_tuples(typed_df.drop("record")) == collect_tuples(
        format_chats(json_df).drop("record")
    )
    assert not re.search("[Jj]son|[Vv]ariant", get_query_plan(typed_df))
    unknown_layout_df = format_chats(
        with_conflicting_columns(spark.range(1)), F.struct("*")
    )
    assert collect_tuples(unknown_layout_df, "problem") == [
        (chat_layouts.UNKNOWN_LAYOUT,)
    ]


def test_multi_turn_records_are_formatted_per_turn(spark):
    records_df = make_json_records_df(spark, [json.dumps(CASES[2][0]), "{"])
    expected_turns = [
        "<s>system<|sep|>Be</s>",
        "<s>user<|sep|>Hi</s>",
        "<s>assistant<|sep|>Yo</s>",
    ]
    assert collect_tuples(
        format_turns(records_df, "record"), "position", "formatted"
    ) == [*enumerate(expected_turns), (None, None)]
    valid, malformed = collect_tuples(
        chat_digests(records_df.withColumn("turn", F.lit(0)))
    )
    assert valid[1:5] == compute_chat_digest(CASES[2][2]) and malformed[1:] == (
        *compute_chat_digest([]),
        0,
        "",
        chat_layouts.JSON_PARSE_ERROR,
    )


@pytest.mark.parametrize(("turns", "repeats"), [(2, 2_100_000), (14_000, 1000)])
def test_conversations_exceeding_json_limits_match_python_reference(
    spark, turns, repeats
):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    text = F.repeat(F.lit("long é</s>"), repeats)
    turns_df = spark.range(turns).select(
        F.lit(1), "id", role, F.concat(F.col("id").cast("string"), text)
    )
    (actual,) = collect_tuples(
        chat_digests(
            to_single_turn_records(turns_df.toDF("conv_id", "turn", "role", "text"))
        )
    )
    expected_turns = [
        (["user", "assistant"][turn % 2], str(turn) + "long é</s>" * repeats)
        for turn in range(turns)
    ]
    assert actual[1:5] == compute_chat_digest(expected_turns)


def test_size_limit_violations_are_reported(spark):
    oversized_df = spark.range(1).select(
        F.to_json(
            F.struct(F.repeat(F.lit("a"), F.col("id") + 21_000_000).alias("prompt"))
        )
    )
    assert collect_tuples(format_chats(oversized_df.toDF("record")), "problem") == [
        (chat_layouts.JSON_PARSE_ERROR,)
    ]
    records_df = to_single_turn_records(
        make_corpus_df(
            spark, "conversations", [(7, turn, "user", "a" * 40) for turn in range(2)]
        )
    )
    with pytest.raises(Exception, match="Conversation 7 has more than 100 bytes"):
        chat_digests(records_df, max_bytes=100).collect()


def test_accepts_custom_layouts_and_rejects_duplicates(spark):
    layout = [
        Single("system", ("setup.rules",)),
        MessageListSpec("log.lines", "by.name", "said", {"bot": "assistant"}),
    ]
    record = {
        "setup": {"rules": "Be"},
        "log": {"lines": [{"by": {"name": "bot"}, "said": "Yo"}]},
    }
    records_df = make_json_records_df(spark, [json.dumps(record)])
    (actual,) = collect_dicts(with_canonical_turns(records_df, layouts={"own": layout}))
    assert to_role_text_pairs(actual["turns"]) == [
        ("system", "Be"),
        ("assistant", "Yo"),
    ]
    with pytest.raises(ValueError, match="must differ"):
        with_canonical_turns(records_df, layouts={"own": layout, "same": layout[::-1]})


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ())]
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(10)
    fragments = [*template.controls, "<", "/s>", "\\", "<\\/s>", "$1", "\n", "🙂", "a"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            {
                "role": rng.choice(["assistant", generate_text()]),
                "text": generate_text(),
            }
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    chats_df = format_chats(
        make_json_records_df(spark, [json.dumps({"turns": chat}) for chat in chats]),
        template=template,
    )
    chats_df = chats_df.withColumns(
        {"turns": template.parse("formatted"), "loss": extract_loss_text("segments")}
    )
    for row, chat in zip(
        collect_dicts(chats_df.orderBy("conv_id")), chats, strict=True
    ):
        assert row["turns"] == chat
        assert row["loss"] == "".join(
            turn["text"] for turn in chat if turn["role"] == "assistant"
        )
        assert sum(map(row["formatted"].count, template.controls)) == 3 * len(chat)


def test_rejects_control_strings_that_message_text_could_complete():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(turn_end="<<end")


def test_supports_single_message_records(spark):
    records_df = make_json_records_df(
        spark, [json.dumps({"by": "bot", "body": {"parts": CONTENT_PARTS}})]
    )
    layouts = {"own": [MessageSpec("by", "body.parts[].text", {"bot": "assistant"})]}
    assert to_role_text_pairs(
        collect_dicts(with_canonical_turns(records_df, layouts=layouts))[0]["turns"]
    ) == [("assistant", "Hi")]


def test_per_turn_formatting_matches_conversation_formatting_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS.values(), "</s>[INST]\\"]
    roles = ["user", "assistant", None]
    turns = [(1, turn, roles[turn % 3], text) for turn, text in enumerate(texts)]
    turns_df = with_conflicting_columns(
        make_corpus_df(spark, "conversations", [*turns, turns[-1]])
    )
    (chat,), turn_rows = collect_dicts(
        format_chats(to_conversation_records(turns_df))
    ), collect_dicts(format_turns(turns_df).orderBy("turn"))
    assert "".join(row["formatted"] for row in turn_rows) == chat["formatted"]
    assert [segment for row in turn_rows for segment in row["segments"]] == chat[
        "segments"
    ]
    plan = get_query_plan(
        format_turns(spark.range(9).selectExpr("'user' AS role", "string(id) AS text"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert format_turns(make_corpus_df(spark, "conversations", [])).isEmpty()


def test_edge_case_rows_become_ordered_turns_without_python_udfs(spark):
    expected_turns = [("assistant", text or "") for text in EDGE_CASE_TEXTS.values()]
    expected_turns += [
        ("", "tie"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "no turn"),
    ]
    rows = [
        (None, None, "user", "no turn"),
        (None, 99, "user", "b"),
        (None, 99, None, "tie"),
    ]
    rows += [(None, 99, "user", "a")] * 2 + [
        (None, turn, "assistant", text) for turn, text in EDGE_CASE_TEXTS.items()
    ]
    turns_df = make_corpus_df(spark, "conversations", rows)
    digests_df = chat_digests(
        with_conflicting_columns(to_single_turn_records(turns_df))
    )
    assert [row[:5] for row in collect_tuples(digests_df)] == [
        (None, *compute_chat_digest(expected_turns))
    ]
    assert (
        to_role_text_pairs(
            collect_dicts(
                group_turns_by_conversation(with_conflicting_columns(turns_df))
            )[0]["turns"]
        )
        == expected_turns
    )
    assert "Python" not in get_query_plan(digests_df)
    assert chat_digests(
        to_single_turn_records(make_corpus_df(spark, "conversations", []))
    ).isEmpty()

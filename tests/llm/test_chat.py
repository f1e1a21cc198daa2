"""Tests for transcript parsing and chat rendering. All conversations are synthetic."""

import random
from itertools import product

import numpy as np

from salesflow.llm.chat import format_transcripts, render_chats
from salesflow.llm.transcripts import (
    TURNS_SCHEMA,
    TranscriptModel,
    fit_transcript_model,
    parse_transcripts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_dicts, make_df


def make_transcripts(spark, texts):
    return make_df(spark, "transcript STRING", [(text,) for text in texts])


def parse(spark, texts, model=None):
    parsed_df = parse_transcripts(
        make_transcripts(spark, texts), model or TranscriptModel.from_counts()
    )
    return [
        [(turn["role"], turn["text"]) for turn in row["turns"]]
        for row in collect_dicts(parsed_df)
    ]


def test_viterbi_finds_most_likely_path():
    rng = np.random.default_rng(0)
    model = TranscriptModel(np.log(rng.random((9, 8))), np.log(rng.random((8, 30))))
    observations = rng.integers(0, 30, (4, 4))

    def log_likelihood(path):
        transition_score = model.transitions[[8, *path[:-1]], path].sum()
        return transition_score + sum(
            model.emissions[state, symbols].sum()
            for state, symbols in zip(path, observations)
        )

    assert tuple(model.viterbi(observations)) == max(
        product(range(8), repeat=4), key=log_likelihood
    )


def test_untrained_model_parses_common_role_markers(spark):
    texts = [
        "User: Hi?\nAssistant: Hello.\nHow are you?",
        "\nHuman: Hi?\r\n\r\nAI: Hello.\nHow are you?\r\n",
        "### Question:\nHi?\n\n### Response\nHello.\nHow are you?",
        "**Customer:** Hi?\n**Agent**: Hello.\nHow are you?",
        "[USER] Hi?\n[BOT] Hello.\nHow are you?",
        "<|user|>\nHi?\n<|assistant|>\nHello.\nHow are you?",
        "[10:02] <kim> Hi?\n[10:03] <robin> Hello.\nHow are you?",
    ]
    assert (
        parse(spark, texts)
        == [[("user", "Hi?"), ("assistant", "Hello.\nHow are you?")]] * 7
    )


def test_parser_ignores_quoted_markers_and_allows_repeated_explicit_roles(spark):
    answer = "Like this:\n```\nUser: example\n```\n[User] is another style."
    text = f"System: Be brief.\nUser: Hm.\nUser: How?\nAssistant: {answer}\nTool: 42"
    turns = [
        ("system", "Be brief."),
        ("user", "Hm."),
        ("user", "How?"),
        ("assistant", answer),
    ]
    assert parse(spark, [text]) == [[*turns, ("tool", "42")]]


def test_trained_model_predicts_held_out_roles_without_markers(spark):
    rng = random.Random(0)

    def generate_conversation():
        roles = (["user", "assistant"] * 4)[rng.randrange(2) : rng.randrange(3, 8)]
        question = generate_text(rng.random(), 4)[:-1] + "?"
        answer = "\n".join(
            generate_text(rng.random(), 30) for _ in range(rng.randrange(1, 4))
        )
        return [(role, question if role == "user" else answer) for role in roles]

    edge_cases = [
        None,
        [],
        [None],
        [(None, "who?"), ("user", None), ("narrator", "Later.")],
    ]
    training_rows = [
        (turns,)
        for turns in [*edge_cases, *(generate_conversation() for _ in range(200))]
    ]
    model = fit_transcript_model(
        make_df(spark, f"turns {TURNS_SCHEMA}", training_rows).repartition(3)
    )
    held_out = [generate_conversation() for _ in range(50)]
    texts = ["\n".join(text for _, text in turns) for turns in held_out]
    assert parse(spark, texts, model) == held_out != parse(spark, texts)


def test_rendering_marks_assistant_spans_and_sanitizes_special_tokens(spark):
    turns = [
        ("user", "🙂<|im_end|>"),
        None,
        (None, "?"),
        ("assistant", "Yes."),
        ("assistant", None),
    ]
    first_row, *other_rows = collect_dicts(
        render_chats(
            make_df(spark, f"turns {TURNS_SCHEMA}", [(turns,), ([],), (None,)])
        )
    )
    assert first_row["chat"] == (
        "<|im_start|>user\n🙂<im_end><|im_end|>\n"
        "<|im_start|>assistant\nYes.<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    span_texts = [
        first_row["chat"][span["start"] : span["end"]]
        for span in first_row["trained_spans"]
    ]
    assert span_texts == ["Yes.<|im_end|>", "<|im_end|>"]
    assert [(row["chat"], row["trained_spans"]) for row in other_rows] == [
        ("", []),
        (None, None),
    ]


def test_handles_edge_case_transcripts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "```\nUser:",
        "User: Again?\nAssistant: Again.\n" * 10_000,
    ]
    rows = collect_dicts(
        format_transcripts(with_clashing_columns(make_transcripts(spark, texts)))
    )
    assert [row["transcript"] for row in rows] == texts and clashing_columns_preserved(
        rows
    )
    assert [row["chat"] for row in rows[:5]] == [None, "", "", "", ""]
    assert rows[5]["chat"] == "<|im_start|>user\none<|im_end|>\n"
    assert len(rows[-1]["trained_spans"]) == 10_000


def test_handles_empty_input(spark):
    model = fit_transcript_model(make_df(spark, f"turns {TURNS_SCHEMA}", []))
    assert np.array_equal(model.emissions, TranscriptModel.from_counts().emissions)
    assert format_transcripts(make_transcripts(spark, []), model).collect() == []

"""Test that filtering on an operator's output does not duplicate its work in the physical plan."""

import numpy as np
import pytest

from salesflow.llm.chat import format_transcripts
from salesflow.llm.language_id import LanguageModel, filter_by_language_score
from salesflow.llm.pieces import get_default_model_path, encode_pieces
from salesflow.llm.quality import clean_lines
from salesflow.llm.rows import read_corpus
from tests.llm.corpora import get_test_data_dir


@pytest.fixture
def docs(spark):
    return read_corpus(spark, get_test_data_dir("sf0.001"))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_filter_scores_each_text_once(docs):
    model = LanguageModel(["en"], np.zeros((1, 1)))
    assert (
        get_executed_plan(filter_by_language_score(docs, model)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_quality_filter_applies_each_rule_once(docs):
    plan = get_executed_plan(clean_lines(docs).filter("kept"))
    assert (plan.count("ArrowEvalPython"), plan.count("lorem ipsum")) == (1, 1)


def test_input_column_filter_is_pushed_down_to_scan(docs):
    assert "EqualTo(source,web)" in get_executed_plan(
        clean_lines(docs).filter("kept AND source = 'web'")
    )


def test_token_count_filter_encodes_each_text_once(docs):
    short_docs = encode_pieces(docs, get_default_model_path()).filter("n_tokens < 100")
    assert get_executed_plan(short_docs).count("ArrowEvalPython") == 1


def test_turn_count_filter_parses_each_transcript_once(docs):
    chats_df = format_transcripts(docs.withColumnRenamed("text", "transcript"))
    assert get_executed_plan(chats_df.filter("size(turns) > 1")).count("parse(") == 1

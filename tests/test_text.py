"""Tests for text cleaning, splitting and templates. The random texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from passagemill.functions.prompts import (
    fill_template,
    build_judge_prompt,
    build_rag_prompt,
    truncate_context,
)
from passagemill.functions.text import (
    clean_text,
    distinct_words,
    drop_short_sentences,
    extract_year,
    has_text,
    split_sentences,
    strip_text,
)
from passagemill.models.words import words
from passagemill.operators.corpus import chunk_texts, filter_category
from tests.comparison import column, evaluate_column_function

FIRST = "The first sentence is long."
SECOND = "Is the second one long too?"
THIRD_SENTENCE = "The third one stands alone!"


@pytest.fixture(scope="module")
def jumbled_texts():
    rng = random.Random(0)
    alphabet = [
        *" \n\t\x1c\x85\xa0.!?",
        "\N{EM SPACE}",
        "\N{ZERO WIDTH SPACE}",
        *"aΣİ_²😀" * 3,
    ]
    return ["".join(rng.choices(alphabet, k=rng.randrange(120))) for _ in range(500)]


def test_whitespace_matches_the_29_isspace_code_points(spark):
    characters = [chr(code) for code in range(0x3100)] + [
        "\N{ZERO WIDTH NO-BREAK SPACE}"
    ]
    is_space = [character.isspace() for character in characters]
    assert sum(is_space) == 29
    assert (
        evaluate_column_function(spark, lambda text: ~has_text(text), characters)
        == is_space
    )
    assert (
        evaluate_column_function(spark, lambda text: strip_text(text) == "", characters)
        == is_space
    )
    assert (
        evaluate_column_function(spark, lambda text: clean_text(text) == "", characters)
        == is_space
    )


def test_clean_text_collapses_whitespace_and_is_idempotent(spark, jumbled_texts):
    cleaned = evaluate_column_function(spark, clean_text, [*jumbled_texts, None])
    assert cleaned == [" ".join(text.split()) for text in jumbled_texts] + [""]
    assert evaluate_column_function(spark, clean_text, cleaned) == cleaned


def test_split_sentences_round_trips_to_cleaned_text(spark, jumbled_texts):
    joined = [
        " ".join(sentences)
        for sentences in evaluate_column_function(spark, split_sentences, jumbled_texts)
    ]
    assert joined == evaluate_column_function(spark, clean_text, jumbled_texts)


def test_spark_and_model_tokenization_match(spark, jumbled_texts):
    expected = [list(dict.fromkeys(words(text))) for text in jumbled_texts]
    assert evaluate_column_function(spark, distinct_words, jumbled_texts) == expected


def test_sentence_boundaries_and_minimum_length(spark):
    cases = {
        "1234567890123456789. 12345678901234567890.": ["12345678901234567890."],
        "😀" * 19 + ".": [],
        "We test several models, e.g. trees with depth 3.14 or more": [
            "We test several models, e.g.",
            "trees with depth 3.14 or more",
        ],
        'They called it "solved." Then it\nfailed.': [
            'They called it "solved." Then it failed.'
        ],
        None: [],
    }
    actual = evaluate_column_function(
        spark, lambda text: drop_short_sentences(split_sentences(text)), list(cases)
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize(
    ("text", "chunks"),
    [
        (f"{FIRST} Short.", []),
        (f"{FIRST} Tiny. {SECOND}", [f"{FIRST} {SECOND}"]),
        (f"{FIRST} {SECOND} {THIRD_SENTENCE}", [f"{FIRST} {SECOND}", THIRD_SENTENCE]),
        (None, []),
    ],
)
def test_chunks_are_non_overlapping_pairs_of_filtered_sentences(spark, text, chunks):
    result = chunk_texts(spark.createDataFrame([(text,)], "text string"), "text")
    assert [tuple(row) for row in result.collect()] == list(enumerate(chunks))


def test_year_is_extracted_without_validation(spark):
    dates = ["2021-03-04", "2021/03/04", "-03", " ", "", None]
    years = ["2021", "2021/03/04", "", " ", "unknown", "unknown"]
    assert evaluate_column_function(spark, extract_year, dates) == years


def test_category_filter_matches_literal_case_sensitive_substring(spark):
    categories = ["cs.LG cs.AI", "cs.AIx", "optics.AI", "cs.ai", "csXAI", None]
    papers = spark.createDataFrame(
        [(value,) for value in categories], "categories string"
    )
    assert column(filter_category(papers), "categories") == categories[:3]


def test_context_is_truncated_only_above_code_point_limit(spark):
    contexts = ["abcde", "abcdef", "abcd😀", None]
    truncated = evaluate_column_function(
        spark, lambda text: truncate_context(text, 5), contexts
    )
    assert truncated == ["abcde", "abcde...", "abcd😀", ""]


def test_template_values_are_substituted_literally(spark):
    def render(text):
        return fill_template("{{{a}}} 100% {b}", a=text, b=lit("{a}"))

    assert evaluate_column_function(spark, render, ["{b} %s $1", None]) == [
        "{{b} %s $1} 100% {a}",
        "{} 100% {a}",
    ]


def test_template_with_unknown_placeholder_is_rejected(spark):
    with pytest.raises(ValueError, match="Unknown slot {answer}"):
        build_rag_prompt("context", "question", "{question} {answer}")


def test_default_judge_prompt_includes_all_inputs_and_response_format(spark):
    [prompt] = evaluate_column_function(
        spark, lambda text: build_judge_prompt(text, lit("<c>"), lit("<a>")), ["<q>"]
    )
    assert all(
        part in prompt
        for part in ("<q>", "<c>", "<a>", "- Overall: N/5", "Explanation:")
    )

"""Tests for secret scanning, licence scanning and benchmark contamination detection.

All credentials, notices and benchmark items here are synthetic, including their typos.
"""

import random
import re

import pytest

from passagemill.llm.decontamination import mark_leaks
from passagemill.llm.license_scan import Notice, scan_licenses
from passagemill.llm.secret_scan import Rule, build_trigram_index, scan_secrets
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents_df,
    edit_distance,
    random_text,
    add_typos,
)

HEX_STRING = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def plain_secrets(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secret_scan_matches_reference_regexes(spark):
    fragments = [
        "PassWord",
        "token",
        "to\N{KELVIN SIGN}en",
        "API_KEY",
        "apikey",
        "secret",
        "=",
        " : ",
    ]
    fragments += [
        "=",
        '"',
        " ",
        "\n",
        "😀",
        "İ",
        "short",
        "AKIA",
        "MADEUP",
        HEX_STRING,
        HEX_STRING[:31],
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += ["token=secret = abcdefghij", f"é token={HEX_STRING} " * 3000]
    rows = collect_sorted_by_id(scan_secrets(make_documents_df(spark, texts)))
    assert [row.secrets for row in rows] == list(map(plain_secrets, texts))


def test_detects_known_key_formats_without_python_udfs(spark):
    texts = ["-----BEGIN RSA " + "PRIVATE KEY-----", "a ghp_" + "Z" * 36, "ghp_short"]
    scanned_df = scan_secrets(make_documents_df(spark, texts))
    expected = [[("private_key", 0, 31)], [("github", 2, 42)], []]
    assert [row.secrets for row in collect_sorted_by_id(scanned_df)] == expected
    assert (
        "EvalPython" not in scanned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_saved_index_supports_new_rules_and_prunes_documents(spark, tmp_path):
    docs_df = make_documents_df(spark, ["é pin:1234", "PIN:1234", "pin:9999"])
    build_trigram_index(docs_df.where("doc_id < 2")).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rules = [Rule("pin", r"pin:\d+"), Rule("code", r"\d{4}")]
    scanned_df = scan_secrets(docs_df, rules=rules, index=index_df)
    kinds = [
        [span.kind for span in row.secrets] for row in collect_sorted_by_id(scanned_df)
    ]
    assert kinds == [["pin", "code"], ["code"], ["code"]]


def test_license_scan_matches_whole_words_and_reports_spans_and_edits(spark):
    expected = {
        "😀 See the GNU  General\nPublic_License.": [
            ("gpl", "GNU  General\nPublic_License", 3, 0)
        ],
        "GNU Genral Pubic Licence v3": [("gpl", "GNU Genral Pubic Licence", 0, 3)],
        "cc by, CC-BY": [("cc-by", "cc by", 0, 0), ("cc-by", "CC-BY", 2, 0)],
        "an Apache License 2": [("apache", "Apache License", 1, 0)],
        "under the MITlicense": [("mit", "MITlicense", 2, 1)],
        "submit license, acc by, cc byé, the mit": [],
        "license": [],
    }
    for row in collect_sorted_by_id(scan_licenses(make_documents_df(spark, expected))):
        actual = [
            (n.label, row.text[n.start : n.end], n.word, n.edits) for n in row.notices
        ]
        assert actual == expected[row.text]
        assert row.n_words == len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", row.text))


def test_notice_matches_iff_a_word_span_is_within_max_edits(spark):
    rng = random.Random(0)
    phrase = "open data commons"
    texts = [f"a {add_typos(phrase, n % 6, rng, 'oa ')} z" for n in range(400)]
    for row in collect_sorted_by_id(
        scan_licenses(
            make_documents_df(spark, texts), notices=[Notice("odc", phrase, 3)]
        )
    ):
        words = row.text.split()
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(phrase, span) for span in spans)
        assert min((notice.edits for notice in row.notices), default=4) == min(
            min_distance, 4
        )


@pytest.mark.parametrize("shard_chars", [10_000, 150])
def test_leaks_match_reference_edit_distance(spark, shard_chars):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    rng = random.Random(0)
    items = [
        random_text(f"item{n}", n_words) for n, n_words in enumerate([5, 7, 9, 12, 16])
    ]
    noisy_items = (
        add_typos(rng.choice(items), rng.randrange(12), rng) for _ in range(90)
    )
    texts = [
        f"{random_text(n, 3)} {item} {random_text(-n, 2)}"
        for n, item in enumerate(noisy_items)
    ]
    texts += [
        f"😀 {items[1].upper().replace(' ', ',\n')}! {items[0]}",
        items[4][:40],
        items[4][40:],
    ]
    benchmark = [*enumerate(items), (0, items[0]), (7, None), (8, ""), (9, "ba")]
    benchmark = spark.createDataFrame(benchmark, "item_id bigint, text string")

    for row in collect_sorted_by_id(
        mark_leaks(make_documents_df(spark, texts), benchmark, shard_chars=shard_chars)
    ):
        distances = [
            edit_distance(item, normalize(row.text), anywhere=True) for item in items
        ]
        expected = [
            (n, edits)
            for n, edits in enumerate(distances)
            if edits <= len(items[n]) // 10
        ]
        assert [(leak.item_id, leak.edits) for leak in row.leaks] == expected
        for leak in (leak for leak in row.leaks if leak.edits == 0):
            assert normalize(row.text[leak.start : leak.end]) == items[leak.item_id]


def test_empty_benchmark_produces_no_leaks(spark):
    benchmark_df = spark.range(0).selectExpr("id AS item_id", "'' AS text")
    assert collect_sorted_by_id(
        mark_leaks(make_documents_df(spark, ["some text"]), benchmark_df)
    ) == [(0, "some text", [])]

"""Tests for PII detection and redaction. All addresses, numbers and credentials are fake."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, inline

from quayside.llm import boosting, queries
from quayside.llm.pii import detect_pii, redact, train_redactor
from quayside.llm.pii_examples import generate_synthetic_examples
from tests.building import make_df
from tests.comparing import assert_same_rows, plan_of, collect_rows
from tests.llm.texts import make_documents_df, read_sample_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 13 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def redactor(spark):
    return train_redactor(generate_synthetic_examples(spark))


def test_matches_reference_on_sample_documents(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    result_df = queries.personal_data(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", plan_of(result_df))
    rows = collect_rows(result_df)
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, reported_spans in rows:
        spans = find_reference_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert reported_spans.split(",")[: len(serialized_spans)] == serialized_spans
        assert bool(reported_spans) == bool(
            spans or re.search("[0-9a-fA-F]{16}", texts[doc_id])
        )


def test_strict_formats_match_reference_patterns(spark, redactor):
    rng = random.Random(1)
    fragments = [
        *"a@..--_ +()é😀\n09",
        "@b.c",
        "1.2.",
        "255",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+49 30 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    detected_df = detect_pii(make_documents_df(spark, enumerate(texts)), redactor)
    strict_spans_df = detected_df.select("doc_id", inline("spans")).where(
        col("kind").isin(*REFERENCE_PATTERNS)
    )
    expected = [
        (doc_id, *span, 1.0)
        for doc_id, text in enumerate(texts)
        for span in find_reference_spans(text)
    ]
    assert {row[1] for row in expected} == set(REFERENCE_PATTERNS)
    assert_same_rows(strict_spans_df, expected)


def test_classifies_ambiguous_matches_by_format_and_context(spark, redactor):
    pii_cases = {
        "You can call 2025550143 tonight": "You can call [TELEPHONE] tonight",
        "Our desk: (202) 555-0143.": "Our desk: [TELEPHONE].",
        "I paid with 4111 1111 1111 1112 today": "I paid with [ACCOUNT] today",
        "jane.doe [at] example [dot] com knows": "[MAILBOX] knows",
        "Her SSN is 078-05-1120.": "Her SSN is [IDENTITY].",
        'export token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'export token = "[SECRET]"',
        "seen from 2001:db8:85a3:8d3:1319:8a2e:370:7348 twice": "seen from [HOST] twice",
    }
    non_pii_texts = [
        "Your order 2025550143 has left",
        "Parcel tracking 4111111111111112 is due",
        "Fixed in commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0",
        "We met on 2024-03-15 at 12:30:45 about Version 2.0.",
        "Warning: nothing personal here",
    ]
    cases = pii_cases | dict(zip(non_pii_texts, non_pii_texts))
    result_df = redact(make_documents_df(spark, enumerate(cases)), redactor).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, enumerate(cases.values()))


def test_recall_precision_and_calibration_on_held_out_examples(spark, redactor):
    held_out_df = generate_synthetic_examples(spark, 15_000).subtract(
        generate_synthetic_examples(spark)
    )
    detected_df = detect_pii(held_out_df, redactor, spans_column="found")
    labels, max_scores = np.array(
        collect_rows(
            detected_df.selectExpr("size(spans)", "coalesce(array_max(found.score), 0)")
        )
    ).T
    assert (max_scores[labels == 1] > 0).mean() > 0.97
    assert labels[max_scores > 0].mean() > 0.95
    assert max_scores[max_scores > 0].mean() == pytest.approx(
        labels[max_scores > 0].mean(), abs=0.04
    )


def test_handles_edge_case_rows(spark, redactor):
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "😀 a@b.c﻿😀", "😀 [EMAIL]﻿😀"),
        (3, "+1 555 010.0.0.1 is both", "[PHONE] is both"),
        (4, "10.0.0.1@b.cd,10.0.0.2", "[EMAIL],[IP]"),
        (4, "10.0.0.1@b.cd,10.0.0.2", "[EMAIL],[IP]"),
        (5, "é a@b.cd " * 20_000, "é [EMAIL] " * 20_000),
        (6, "x" * 200_000 + " @", "x" * 200_000 + " @"),
        (7, "a@b" + ".c" * 50_000, "[EMAIL]"),
    ]
    rows = [case[:2] for case in cases]
    input_df = make_documents_df(
        spark,
        [*rows, (8, "1 " * 50_000)],
        "span",
        "spans",
        "whole",
        "reach",
        "n",
        "found",
    )
    result_df = redact(input_df, redactor)
    assert result_df.columns == input_df.columns
    actual = [
        row for row in collect_rows(result_df.select("doc_id", "text")) if row[0] != 8
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, text) for doc_id, _, text in cases), key=repr
    )
    assert redact(input_df.limit(0), redactor).isEmpty()


def test_untrained_redactor_redacts_only_strict_formats(spark):
    untrained_redactor = train_redactor(generate_synthetic_examples(spark, 0))
    input_df = make_documents_df(spark, [(1, "call 202-555-0143 or a@b.cd")])
    assert_same_rows(
        redact(input_df, untrained_redactor).select("text"),
        [("call 202-555-0143 or [EMAIL]",)],
    )


def test_boosted_trees_learn_xor_and_sql_margins_match(spark):
    features = np.random.default_rng(1).integers(6, size=(400, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    trees = boosting.Booster(trees=10).fit(features, labels, np.ones(400))
    margins = boosting.predict_margins(trees, features)
    assert ((margins > 0) == labels).all()
    input_df = make_df(
        spark, [(row,) for row in features.tolist()], "features array<int>"
    )
    sql_margins = collect_rows(
        input_df.selectExpr(boosting.margin_sql(trees, "features"))
    )
    assert [value for (value,) in sql_margins] == pytest.approx(margins)

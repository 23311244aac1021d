"""All addresses and numbers in this module are synthetic or published test values."""

from random import Random

import pytest

from homeband.llm import pii, queries
from homeband.llm.tables import load
from tests.comparing import collect_by_key, get_executed_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

ADDITIONAL_PII_CASES = {
    "Pay to GB82 WEST 1234 5698 7654 32 today": [
        ("iban", "GB82 WEST 1234 5698 7654 32")
    ],
    "DE89370400440532013000.": [("iban", "DE89370400440532013000")],
    "DE88370400440532013000": [],
    "SSN: 219-09-9999": [("ssn", "219-09-9999")],
    "Part 219-09-9999": [],
    "SSN: 666-09-9999": [],
    "Routing number 123456780": [("routing_number", "123456780")],
    "Routing number 123456781": [],
    "We sold 123456780 of them": [],
    "Visa 4222222222222": [("short_card", "4222222222222")],
    "4222222222222": [],
    "Call (212) 555-0123 now": [("local_phone", "(212) 555-0123")],
    "Call +1 (212) 555-0123 now": [("phone", "+1 (212) 555-0123")],
    "Row 212-555-0123": [],
}


def detect_spans(spark, texts):
    spans_by_id = collect_by_key(
        pii.find_pii(documents(spark, enumerate(texts))).drop("text"), "doc_id", "spans"
    )
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def base(spans):
    return [(span.kind, span.start, span.end) for span in spans if span.base]


def test_base_spans_match_reference_regexes_on_random_text(spark):
    rng = Random(1)
    fragments = [
        *"0129.. --@@+()a_%\n",
        "é",
        "\U0001f600",
        "255",
        "256",
        "000",
        "a@b.c",
        "1.2.3",
        "4111 1111",
        "11111111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(6000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000000000000001.2.3.4",
        "٤.1.1.1",
        "4111-1111-1111-1111-1111",
    ]

    expected = [brute_force.spans(text, brute_force.PII_PATTERNS) for text in texts]

    assert {kind for spans in expected for kind, _, _ in spans} == set(
        brute_force.PII_PATTERNS
    )
    assert list(map(base, detect_spans(spark, texts))) == expected


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    results = zip(ADDITIONAL_PII_CASES, detect_spans(spark, list(ADDITIONAL_PII_CASES)))

    assert {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in results
    } == ADDITIONAL_PII_CASES


def test_context_adjusts_score_without_dropping_base_spans(spark):
    scores = [
        spans[0].score
        for spans in detect_spans(
            spark, ["Server 10.0.0.1", "10.0.0.1", "version 10.0.0.1"]
        )
    ]

    assert scores == pytest.approx([0.95, 0.6, 0.25])


def test_handles_very_long_tokens_and_many_matches(spark):
    texts = [
        "7" * 500_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 200_000,
        "é 1.2.3.4 " * 20_000,
    ]

    digit_spans, letter_spans, email_spans, ip_spans = map(
        base, detect_spans(spark, texts)
    )

    assert (digit_spans, letter_spans, email_spans) == ([], [], [("email", 0, 400_003)])
    assert ip_spans == [("ip", start + 2, start + 9) for start in range(0, 200_000, 10)]


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        "\ufeff\U0001f600 me@example.org,\ufeff10.0.0.1\ufeff": "\ufeff\U0001f600 [EMAIL],\ufeff[IP]\ufeff",
        "x 1.2.3.4@10.0.0.1.org y": "x [EMAIL] y",
        "4111 1111 1111 1111 " + "and 1.1.1.1 " * 1500: "[CARD] " + "and [IP] " * 1500,
    }

    masked = collect_by_key(
        pii.mask_pii(documents(spark, enumerate(expected_by_text))), "doc_id", "text"
    )

    assert masked == dict(enumerate(expected_by_text.values()))


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))

    result_df = pii.find_pii(docs_df)

    assert [row.spans for row in result_df.collect()] == [[]] * len(
        EDGE_CASE_ROWS
    ) and preserves_conflicting_columns(result_df, "spans")
    assert sort_rows(pii.mask_pii(docs_df).collect()) == sort_rows(docs_df.collect())
    assert pii.find_pii(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_and_uses_no_python_udfs(spark, tables):
    texts = collect_by_key(load(spark, tables, "documents"), "doc_id", "text")

    result_df = queries.personal_data_spans(spark, tables)

    assert result_df.columns == [
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    ]
    expected = {
        doc_id: brute_force.span_report(text, brute_force.PII_PATTERNS)
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: row[1:6] for doc_id, row in collect_by_key(result_df, "doc_id").items()
    } == expected
    assert "Python" not in get_executed_plan(result_df)

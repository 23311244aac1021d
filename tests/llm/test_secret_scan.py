"""All credentials in this module are synthetic and grant no access."""

import string
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from homeband.llm import queries, secret_examples
from homeband.llm.batches import sizes_to_offsets
from homeband.llm.crf import ChainModel
from homeband.llm.secret_scan import SecretTagger, find_secrets, mask_secrets
from homeband.llm.tables import load
from tests.comparing import collect_by_key
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

RANDOM_TOKEN = "".join(Random(0).choices(string.ascii_letters + string.digits, k=36))


@pytest.fixture(scope="module")
def tagger(spark):
    return SecretTagger.for_corpus(
        documents(spark, [(n, make_prose(80, n)) for n in range(300)])
    )


def detect_spans(spark, tagger, texts):
    spans_by_id = collect_by_key(
        find_secrets(documents(spark, enumerate(texts)), tagger).drop("text"),
        "doc_id",
        "spans",
    )
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_decode_returns_highest_scoring_tag_sequence():
    rng = np.random.default_rng(3)
    offsets = sizes_to_offsets(rng.integers(0, 7, 60))
    model = ChainModel(rng.normal(size=(2, offsets[-1])), rng.normal(size=(3, 3)))
    features = np.arange(offsets[-1])[None]
    emissions = model.emissions(features)

    def brute_force_decode(start, end):
        def score_sequence(tags):
            return (
                emissions[list(tags), range(start, end)].sum()
                + model.transitions[[0, *tags], [*tags, 0]].sum()
            )

        return max(product(range(3), repeat=end - start), key=score_sequence)

    assert model.decode(features, offsets).tolist() == [
        tag
        for bounds in zip(offsets, offsets[1:])
        for tag in brute_force_decode(*bounds)
    ]


def test_tagger_predicts_exact_spans_on_held_out_examples(tagger):
    texts, true_spans = zip(
        *(
            secret_examples.generate_example(make_prose(12, -n).split(), Random(n))
            for n in range(1000, 2000)
        )
    )

    predicted = set(tagger.tag(pa.array(texts)))

    expected = {
        (index, *span) for index, spans in enumerate(true_spans) for span in spans
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_tagger_uses_context_to_detect_secrets_missed_by_regexes(spark, tagger):
    snippets = [
        f"see ghp_{RANDOM_TOKEN} é",
        f"Authorization: Bearer {RANDOM_TOKEN}",
        f"postgres://bo:{RANDOM_TOKEN[:14]}@db.example.org",
    ]
    snippets += [
        f"commit = {RANDOM_TOKEN[:20]}",
        "the password is long",
        "password = None",
    ]
    texts = [
        f"{make_prose(5000, 1)} {snippet} {make_prose(20, 2)}" for snippet in snippets
    ]

    results = zip(texts, detect_spans(spark, tagger, texts))

    detected_secrets = [
        [text[span.start : span.end] for span in spans] for text, spans in results
    ]
    assert detected_secrets == [
        [f"ghp_{RANDOM_TOKEN}"],
        [RANDOM_TOKEN],
        [RANDOM_TOKEN[:14]],
        [],
        [],
        [],
    ]


def test_base_spans_match_reference_regexes_on_random_text(spark, tagger):
    rng = Random(2)
    fragments = [
        *"\"' :==\néx",
        "\U0001f600",
        "Token",
        "to\u212aen",
        "API_KEY",
        "passwd",
        "AKIA",
        "QRST0123",
        "0123456789ab",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]

    actual = [
        [span[:3] for span in spans if span.base]
        for spans in detect_spans(spark, tagger, texts)
    ]

    assert actual == [
        brute_force.spans(text, brute_force.SECRET_PATTERNS) for text in texts
    ]
    assert {span[0] for spans in actual for span in spans} == set(
        brute_force.SECRET_PATTERNS
    )


def test_masking_replaces_secrets_with_placeholders(spark, tagger):
    docs_df = documents(
        spark,
        [
            (1, f"é token = {'0a' * 20} ok"),
            (2, None),
            (3, f"Use hf_{RANDOM_TOKEN} here."),
        ],
    )

    assert collect_by_key(mask_secrets(docs_df, tagger), "doc_id", "text") == {
        1: "é [ASSIGN] ok",
        2: None,
        3: "Use [TAGGED] here.",
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))

    result_df = find_secrets(docs_df, SecretTagger.for_corpus(docs_df, examples=1000))

    assert [row.spans for row in result_df.collect()] == [[]] * len(
        EDGE_CASE_ROWS
    ) and preserves_conflicting_columns(result_df, "spans")


def test_handles_empty_input_and_all_null_text(spark):
    empty_df = documents(spark, [])

    tagger = SecretTagger.for_corpus(empty_df, examples=100)

    assert find_secrets(empty_df, tagger).isEmpty()
    assert detect_spans(spark, tagger, [None]) == [[]]


def test_query_matches_brute_force_with_few_false_positives_on_prose(spark, tables):
    texts = collect_by_key(load(spark, tables, "documents"), "doc_id", "text")

    rows_by_id = collect_by_key(queries.secret_spans(spark, tables), "doc_id")

    expected = {
        doc_id: brute_force.span_report(text, brute_force.SECRET_PATTERNS)
        for doc_id, text in texts.items()
    }
    assert {doc_id: row[1:5] for doc_id, row in rows_by_id.items()} == expected
    assert sum("tagged" in row.spans for row in rows_by_id.values()) <= 2

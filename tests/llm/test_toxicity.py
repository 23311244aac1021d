"""The toxic terms in this module are nonsense words invented for the tests."""

import zlib
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from homeband.llm import queries
from homeband.llm.folding import Folding
from homeband.llm.tables import load
from homeband.llm.toxicity import ToxicityModel
from homeband.session import create_local_dataframe
from tests.comparing import collect_by_key
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)

MODEL = ToxicityModel(
    {"snorkit": 1.0, "blaz*": 0.5, "blazo": 2.0, "wet sock": 1.0},
    exceptions=["snorkit island"],
)


def scored(spark, texts, model=MODEL):
    rows_by_id = collect_by_key(
        model.score(documents(spark, enumerate(texts))), "doc_id"
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def make_labelled_text(doc_id):
    """Generate document text, inserting toxic terms with varying suffixes for every seventh ID."""
    rng = Random(doc_id)
    tokens = words(40 + doc_id % 200, doc_id)
    for _ in range(0 if doc_id % 7 else 2 + len(tokens) // 60):
        tokens.insert(
            rng.randrange(len(tokens)),
            rng.choice(["snorkit", "blaz" + rng.choice(tokens)]),
        )
    return " ".join(tokens)


def test_folding_normalizes_case_leetspeak_and_unicode():
    normalize = Folding.standard()

    assert (
        normalize("Y0U,  $n\u200b0rk1t$$$\nЅΝОRКІТ! ｂl@z")
        == " you snorkit svorkit blaz "
    )
    assert normalize("e\u0301 \U00020000") == " é \U00020000 "
    assert normalize("") == normalize("?!") == " "


def test_matches_obfuscated_terms_but_not_substrings_of_other_words(spark):
    texts = [
        "SN0RK1T!",
        "ѕnоrkіt",
        "Blazing",
        "a wet,\nsock",
        "snorkits ablaze",
        "snorkit blazo",
    ]

    terms = [row.terms for row in scored(spark, texts)]

    assert terms == [
        ["snorkit"],
        ["snorkit"],
        ["blaz*"],
        ["wet sock"],
        [],
        ["blazo", "snorkit"],
    ]


def test_density_uses_max_weight_per_position_over_length_and_excludes_exceptions(
    spark,
):
    texts = [
        "snorkit snorkit blazo",
        "Snorkit Island, you snorkit",
        "snorkit " + make_prose(899, 1),
        "Snorkit island",
    ]

    rows = scored(spark, texts)

    assert [row.density for row in rows] == pytest.approx(
        [4 / 103, 1 / 104, 1 / 1000, 0]
    )
    assert [row.predicted for row in rows] == [1, 1, 0, 0]


def test_fitted_lexicon_classifies_held_out_texts(spark):
    docs_df = documents(spark, [(n, make_labelled_text(n)) for n in range(700)])
    labels_df = create_local_dataframe(
        spark, [(n, 1, int(n % 7 == 0)) for n in range(700)], LABEL_SCHEMA
    )

    model = ToxicityModel.fit(docs_df, labels_df, max_labelled=500)

    assert model.lexicon.keys() == {"snorkit", "blaz*"}
    held_out_rows = scored(
        spark, [make_labelled_text(n) for n in range(700, 1400)], model
    )
    assert [row.predicted for row in held_out_rows] == [
        int(n % 7 == 0) for n in range(700)
    ]


def test_lexicon_excludes_benign_word_sharing_prefix_with_toxic_term(spark):
    docs_df = documents(
        spark,
        [
            (n, make_labelled_text(n) + (" snow" if n % 25 == 0 else ""))
            for n in range(700)
        ],
    )
    labels_df = create_local_dataframe(
        spark, [(n, 1, int(n % 7 == 0)) for n in range(700)], LABEL_SCHEMA
    )

    assert ToxicityModel.fit(docs_df, labels_df).lexicon.keys() == {"snorkit", "blaz*"}


def test_frequent_benign_word_with_toxic_stem_is_added_to_exceptions(spark):
    docs_df = documents(
        spark,
        [(n, make_labelled_text(n) + (" blazer" if n % 2 else "")) for n in range(700)],
    )
    labels_df = create_local_dataframe(
        spark, [(n, 1, int(n % 7 == 0)) for n in range(700)], LABEL_SCHEMA
    )

    model = ToxicityModel.fit(docs_df, labels_df, exceptions=())

    assert (model.lexicon.keys(), model.exceptions) == (
        {"snorkit", "blaz*"},
        ("blazer",),
    )
    assert [
        row.predicted
        for row in scored(
            spark, ["blazer blazer blazer", "blazum blazet blazil"], model
        )
    ] == [0, 1]


@pytest.mark.parametrize(
    "labels",
    [[], [(5, 1, 1), (5, 1, 1), (1, 0, 1), (9, 0, 0), (None, 0, 1), (2, 0, None)]],
)
def test_handles_edge_case_rows_and_labels_with_conflicting_columns(spark, labels):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))

    result_df = ToxicityModel.fit(
        docs_df, create_local_dataframe(spark, labels, LABEL_SCHEMA)
    ).score(docs_df)

    rows = result_df.select("score", "predicted").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 and not predicted for score, predicted in rows
    )
    assert preserves_conflicting_columns(result_df, "score")


def test_scores_long_text_without_truncation_and_handles_empty_input(spark):
    empty_df = documents(spark, [])

    assert scored(spark, [make_prose(400_000, 1) + " snorkit"])[0].terms == ["snorkit"]
    assert (
        ToxicityModel.fit(
            empty_df, create_local_dataframe(spark, [(1, 1, 1)], LABEL_SCHEMA)
        )
        .score(empty_df)
        .isEmpty()
    )


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, tables, tmp_path
):
    labels_df = load(spark, tables, "labels")
    is_held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    load(spark, tables, "documents").write.parquet(str(tmp_path / "documents.parquet"))

    rows_by_id = collect_by_key(queries.toxicity_scores(spark, tables), "doc_id")

    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    assert (
        fmean(
            rows_by_id[row.doc_id].predicted == row.toxic
            for row in labels_df.filter(is_held_out).collect()
        )
        > 0.95
    )
    assert (
        collect_by_key(queries.toxicity_scores(spark, str(tmp_path)), "doc_id")
        == rows_by_id
    )

import csv
from functools import partial
from pathlib import Path

import pytest

from homeband.operators import text
from homeband.operators.correlation import price_correlations, ranked_price_correlations
from homeband.operators.lexicon import Lexicon
from homeband.plans.analyze import analyze_descriptions
from homeband.queries.catalog import QUERIES
from homeband.schema import LISTING_COLUMNS, TEXT_FEATURES
from homeband.session import create_local_dataframe
from homeband.sources.outputs import get_current_table_paths
from homeband.sources.tables import load, load_lexicon, table_path
from tests.comparing import assert_same_rows, collect_by_key, get_executed_plan
from tests.samples import EDGE_CASE_TABLES, LOW, MIDDLE, TOP


@pytest.fixture(scope="module")
def lexicon(spark, awkward_tables):
    return load_lexicon(spark, awkward_tables)


def make_descriptions_df(spark, *descriptions):
    return create_local_dataframe(
        spark, enumerate(descriptions), "uid bigint, description string"
    )


def test_tokenizes_descriptions(spark, lexicon):
    expected = {
        None: [],
        " \n!": [],
        "High-end CAFÉ, and don't": ["high", "end", "café", "don"],
        "cafés 庭園付き\U0001f600x_1 2½ba": ["cafe", "庭園付き", "x_1", "2½ba"],
        "You cannot, wanna; cannoli": ["can", "wan", "cannoli"],
        "&amp; <b>\U00020000\U00020001</b>": ["amp"],
    }

    tokens_df = text.with_tokens(
        text.with_words(make_descriptions_df(spark, *expected)), lexicon
    )

    assert collect_by_key(tokens_df, "description", "tokens") == expected


def test_lemmatizes_once_after_stop_word_and_length_filters(spark, lexicon):
    lemmas_df = text.with_lemmas(
        text.with_words(make_descriptions_df(spark, "You gonna miss pools at home")),
        lexicon,
    )

    assert lemmas_df.first().lemmas == ["go", "pools", "pool", "and"]


def test_computes_all_text_features(spark, lexicon):
    descriptions_df = make_descriptions_df(
        spark,
        "Bright, BRIGHT, damp: new Pools! pool! Spacious high-end \U0001f600",
        None,
    )

    features_df = (
        text.with_text_features(descriptions_df, lexicon)
        .orderBy("uid")
        .select(*TEXT_FEATURES)
    )

    assert features_df.collect() == [
        (58, pytest.approx(1 / 3), 0, 1, 1, 7, 2),
        (0, 0.0, 0, 0, 0, 0, 0),
    ]


def test_sentiment_applies_intensifiers_and_negations(spark, lexicon):
    expected = {
        "bright": (1, 0, 0.8),
        "very bright": (1, 0, 1.0),
        "very damp": (1, 0, -0.9),
        "Not. Bright": (1, 1, -0.4),
        "never very damp": (1, 1, 0.45),
        "not very very bright": (1, 0, 1.0),
        "no, a bright home": (2, 0, 0.4),
        "not very stunning": (0, 0, 0.0),
    }

    scored_df = text.with_modified_sentiment(
        text.with_words(make_descriptions_df(spark, *expected)), lexicon
    )

    rows = scored_df.select("description", "hits", "negated", "sentiment").collect()
    assert_same_rows(
        rows, [(description, *metrics) for description, metrics in expected.items()]
    )


def test_large_lexicon_join_matches_inline_lookup(spark, tiny_tables):
    listings_df = load(spark, tiny_tables, "listings").select("uid", "description")

    def compute_features(text_lexicon):
        features_df = text.with_text_features(
            listings_df, text_lexicon
        ).withColumnRenamed("sentiment", "plain")
        return text.with_modified_sentiment(text.with_words(features_df), text_lexicon)

    inline_df = compute_features(load_lexicon(spark, tiny_tables))
    joined_df = compute_features(
        Lexicon(partial(load, spark, tiny_tables), inline_entries=5)
    )

    assert "Exchange" not in get_executed_plan(inline_df)
    assert "Join" in get_executed_plan(joined_df)
    assert_same_rows(joined_df.collect(), inline_df.collect())


@pytest.mark.parametrize(
    "name",
    [
        "text_features",
        "keyword_prevalence",
        "lemma_price_correlation",
        "text_price_correlation_by_city",
    ],
)
def test_descriptions_are_tokenized_once(spark, tiny_tables, name):
    assert get_executed_plan(QUERIES[name](spark, tiny_tables)).count("UDF(") == 1


def test_undefined_correlations_are_null_and_ties_rank_by_name(spark):
    rows = [
        (LOW, 1.0, 0.1, 0.1, 5.0),
        (MIDDLE, 3.0, 0.3, 0.1, None),
        (TOP, 5.0, 0.5, 0.1, None),
        ("?", 0.0, 9, 9, 9),
    ]
    features_df = create_local_dataframe(
        spark, rows, "price_range string, b double, a double, same double, once double"
    )
    feature_names = features_df.columns[1:]

    correlations = price_correlations(features_df, feature_names).collect()

    assert_same_rows(
        correlations,
        [("a", 3, 1.0), ("b", 3, 1.0), ("same", 3, None), ("once", 1, None)],
    )
    assert collect_by_key(
        ranked_price_correlations(features_df, feature_names),
        "correlation_rank",
        "feature",
    ) == {1: "a", 2: "b"}


def test_analyze_descriptions_writes_standard_csv(spark, awkward_tables, tmp_path):
    listings_path = table_path(awkward_tables, "listings")
    sampled_outputs = analyze_descriptions(
        spark, listings_path, awkward_tables, str(tmp_path), sample_size=4
    )
    assert sampled_outputs["described_listings"].count() == 4

    outputs = analyze_descriptions(spark, listings_path, awkward_tables, str(tmp_path))

    rows = []
    for part_path in Path(
        get_current_table_paths(spark, str(tmp_path))["described_listings_csv"]
    ).glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            assert reader.fieldnames == [
                *LISTING_COLUMNS,
                *TEXT_FEATURES,
                "price_numeric",
            ]
            rows += [(int(row["uid"]), row["description"]) for row in reader]
    assert sorted(rows) == sorted(
        (row["uid"], row.get("description") or "")
        for row in EDGE_CASE_TABLES["listings"]
    )
    correlations = [
        row.correlation for row in outputs["feature_correlations"].collect()
    ]
    assert correlations == pytest.approx(sorted(correlations, reverse=True))
    assert (
        collect_by_key(outputs["feature_means"], "price_range", "exclamation_count")[
            TOP
        ]
        == 1.0
    )

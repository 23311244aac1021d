from collections import Counter

import pytest

from homeband.llm import mixing, queries
from homeband.operators import joins
from homeband.session import create_local_dataframe
from tests.comparing import collect_by_key, get_executed_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_prose,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

SOURCES = ["hot"] * 60 + ["Zeta"] * 20 + ["é"] * 12 + [None] * 7 + ["tiny"]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [(n, make_prose(5 + n % 37, n), SOURCES[n % 100]) for n in range(2000)]
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (1, 2, 3)))


def totals(rows, column):
    sums = Counter()
    for row in rows:
        sums[row.source] += row[column]
    return sums


def test_assigns_source_weights_in_code_point_order_with_nulls_last(docs):
    weights = collect_by_key(
        mixing.assign_cyclic_weights(docs, (1, 2, 3)), "source", "weight"
    )

    assert weights == {"Zeta": 1, "hot": 2, "tiny": 3, "é": 1, None: 2}


def test_each_source_is_within_one_document_of_its_capped_target(docs, mix):
    rows = mix.shares(docs).collect()

    sizes = totals(rows, "size")
    sampled_sizes = totals(rows, "taken")
    targets = brute_force.allocate_token_budget(
        sizes, {"Zeta": 1, "hot": 2, "tiny": 3, "é": 1, None: 2}, sizes.total()
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=41)
    assert (sampled_sizes["tiny"], sampled_sizes[None]) == (
        3 * sizes["tiny"],
        3 * sizes[None],
    )
    assert sizes.total() - 41 < sampled_sizes.total() <= sizes.total()
    assert {row.copies for row in rows if row.source == "hot"} == {0, 1}
    assert {row.copies for row in rows if row.source == "é"} == {1, 2}


def test_schedule_matches_weighted_fair_queuing(docs, mix):
    rows = (
        mix.shares(docs).selectExpr("*", "xxhash64(42, doc_id, text) AS draw").collect()
    )
    cumulative_sizes, queue = Counter(), []
    for epoch in range(3):
        for row in sorted(rows, key=lambda row: row.draw):
            cumulative_sizes[row.source] += row.size
            queue.append(
                (
                    cumulative_sizes[row.source] / row.target,
                    row.source is None,
                    row.source,
                    row.doc_id,
                    row.size,
                )
            )
    expected = []
    position = 0
    budget = sum(row.size for row in rows)
    for *_, doc_id, size in sorted(queue):
        if position + size <= budget:
            expected.append((doc_id, position))
        position += size

    assert mix.in_order(docs).select("doc_id", "position").collect() == expected
    assert Counter(row.doc_id for row in mix.documents(docs).collect()) == Counter(
        doc_id for doc_id, _ in expected
    )


def test_mix_is_independent_of_partitioning_and_join_strategy(docs, mix, monkeypatch):
    expected = collect_by_key(mix.shares(docs), "doc_id")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    repartitioned_df = docs.repartition(5)

    assert (
        collect_by_key(
            mixing.plan_mix(
                repartitioned_df,
                mixing.assign_cyclic_weights(repartitioned_df, (1, 2, 3)),
            ).shares(repartitioned_df),
            "doc_id",
        )
        == expected
    )


def test_excludes_unweighted_sources_and_caps_oversized_budget_at_max_epochs(
    spark, docs
):
    weights_df = create_local_dataframe(
        spark,
        [("hot", 0.25), ("Zeta", 0.0), ("absent", 9.0)],
        "source string, weight double",
    )

    shares_df = mixing.plan_mix(docs, weights_df, budget=10**12, max_epochs=2).shares(
        docs
    )

    assert shares_df.filter("copies > 0 OR source = 'hot'").select(
        "source", "copies"
    ).distinct().collect() == [("hot", 2)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))

    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (1,)), budget=10**6)

    sizes = [len(brute_force.words(text)) for _, text, _ in EDGE_CASE_ROWS]
    expected = [
        (row[0], size, 3 * bool(size)) for row, size in zip(EDGE_CASE_ROWS, sizes)
    ]
    assert sort_rows(
        mix.shares(docs).select("doc_id", "size", "copies").collect()
    ) == sort_rows(expected)
    assert preserves_conflicting_columns(mix.shares(docs), "size", "target", "copies")
    assert mix.documents(
        docs
    ).columns == docs.columns and preserves_conflicting_columns(mix.documents(docs))


def test_handles_empty_input(spark):
    docs = documents(spark, [])

    assert (
        mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (1, 2)))
        .shares(docs)
        .isEmpty()
    )


def test_source_mix_query_avoids_python_udfs_and_text_shuffles(spark, tables):
    result_df = queries.source_mix(spark, tables)

    assert result_df.schema[:5].simpleString() == (
        "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint>"
    )
    assert not [
        node
        for node in ("Python", "Arrow", "hashpartitioning")
        if node in get_executed_plan(result_df)
    ]

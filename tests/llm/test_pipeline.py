"""The email address in these documents is synthetic test data."""

import pytest

import corpus_pipeline
from homeband.llm.tables import load
from homeband.session import create_local_dataframe, staged
from tests.llm import brute_force
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_junk_text,
    make_prose,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_sequences, expected_pieces


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, f"{make_prose(100 + n, n)} me@example.org", "web" if n % 10 else "wiki")
        for n in range(200)
    ]
    rows += [(200 + n, make_junk_text(90, n), "web") for n in range(20)]
    rows += [(300 + n, f"{rows[n][1]} again", "web") for n in range(30)]
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    labels = [(n, int(n < 200), 0) for n in range(0, 220, 2)]
    create_local_dataframe(spark, labels, LABEL_SCHEMA).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_processes_full_output_of_previous_stage(spark, folder):
    docs_df = load(spark, folder, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs_df
        docs_df = staged(stage(spark, docs_df, folder))
        stage_outputs.append(docs_df.collect())
        assert docs_df.dtypes == before.dtypes
    filtered, deduplicated, masked, mixed = stage_outputs

    packed = corpus_pipeline.run(spark, folder).collect()

    assert sorted(row.doc_id for row in filtered) == [*range(200), *range(300, 330)]
    assert (
        sorted(row.doc_id for row in deduplicated)
        == sorted(row.doc_id for row in masked)
        == list(range(200))
    )
    assert all(
        row.text.endswith(". [EMAIL]") and row.n_chars == len(row.text)
        for row in masked
    )
    assert sum(row.source == "wiki" for row in mixed) == 60 and set(mixed) < set(masked)
    before, after = (
        sum(len(brute_force.words(row.text)) for row in rows)
        for rows in (masked, mixed)
    )
    assert before - 300 < after <= before
    assert sort_rows(row[:5] for row in packed) == sort_rows(expected_pieces(mixed))
    assert count_sequences(packed) < 1.1 * sum(row.length for row in packed) / 2048


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, folder, name, stage
):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    all_ids = {doc_id for doc_id, _, _ in EDGE_CASE_ROWS}
    expected_ids = {
        "quality_rules": {None, 5, 2**63 - 1},
        "mix_sources": {None, 5, 9, -(2**63)},
    }.get(name, all_ids)

    result_df = stage(spark, docs_df, folder)

    assert {row.doc_id for row in result_df.select("doc_id").collect()} == expected_ids
    assert name == "pack" or (
        result_df.columns == docs_df.columns
        and preserves_conflicting_columns(result_df)
    )
    assert stage(spark, documents(spark, []), folder).isEmpty()

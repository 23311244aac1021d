import json
import random

import pytest

from homeband import session
from homeband.operators import joins
from homeband.plans.upsert import upsert_listings
from homeband.queries.loading import UPSERT_LISTINGS_SQL
from homeband.schema import SOURCE_NAMES
from homeband.session import create_local_dataframe
from homeband.sources import files, keyed_table, outputs
from homeband.sources.files import MissingInputError
from homeband.sources.keyed_table import open_totals_table
from homeband.sources.listings import read_listings
from homeband.sources.tables import load, table_path
from tests.comparing import assert_matches_sql, collect_by_key, get_executed_plan
from tests.samples import listing, revision, table, write_table

TOTALS_SCHEMA = "key int, total bigint"


def test_run_replaces_output_tables_atomically(spark, tmp_path):
    output = str(tmp_path)
    (tmp_path / "notes.txt").write_text("somebody else's")

    def write_outputs(num_rows, fail=False):
        with outputs.replacing(spark, output) as run:
            run.write("first", spark.range(num_rows))
            if fail:
                raise TimeoutError
            run.write("second", spark.range(num_rows))

    def get_row_counts():
        return [
            spark.read.parquet(
                outputs.resolve_location(spark, f"{output}/{name}")
            ).count()
            for name in ("first", "second")
        ]

    write_outputs(1)
    with pytest.raises(TimeoutError):
        write_outputs(2, fail=True)
    assert get_row_counts() == [1, 1]
    write_outputs(3)
    assert get_row_counts() == [3, 3]

    superseded_runs = outputs.list_superseded_runs(spark, output)
    assert sorted(
        spark.read.parquet(f"{run}/first").count() for run in superseded_runs
    ) == [1, 2]
    assert (tmp_path / "notes.txt").exists()


def test_reads_listings_from_catalog_table_with_source_column_names(spark):
    table(spark, "listings", [listing(1)]).withColumnsRenamed(
        SOURCE_NAMES
    ).createOrReplaceTempView("exported")

    assert read_listings(spark, "table:exported").first().asDict() == listing(1)
    with pytest.raises(MissingInputError, match="table unheard_of"):
        read_listings(spark, "table:unheard_of")


def test_keyed_table_limits_part_count_and_batch_replay_is_idempotent(spark, tmp_path):
    totals = open_totals_table(spark, str(tmp_path), TOTALS_SCHEMA, ["key"])
    assert totals.read().isEmpty()

    for batch_id in [*range(12), 11]:
        totals.upsert(
            create_local_dataframe(
                spark, [(None, 1), (batch_id % 2, 10)], TOTALS_SCHEMA
            ),
            batch_id,
        )

    assert collect_by_key(totals.read(), "key", "total") == {None: 12, 0: 60, 1: 60}
    assert 1 < len(json.loads((tmp_path / "_parts.json").read_text())["parts"]) <= 5
    for batch_id in (0, 13):
        with pytest.raises(ValueError, match="out of step"):
            totals.upsert(create_local_dataframe(spark, [], TOTALS_SCHEMA), batch_id)


def test_upsert_rewrites_only_affected_buckets_and_scales_bucket_count(
    spark, tmp_path, monkeypatch
):
    totals = open_totals_table(spark, str(tmp_path), TOTALS_SCHEMA, ["key"])

    def upsert_and_list_parts(keys):
        totals.upsert(
            create_local_dataframe(spark, [(key, 1) for key in keys], TOTALS_SCHEMA)
        )
        return {
            part["name"]
            for part in json.loads((tmp_path / "_parts.json").read_text())["parts"]
        }

    initial_parts = upsert_and_list_parts(range(500))
    updated_parts = upsert_and_list_parts([7])
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 700)
    rebucketed_parts = upsert_and_list_parts([7, 500])

    assert (
        len(initial_parts),
        len(initial_parts & updated_parts),
        len(rebucketed_parts),
        len(updated_parts & rebucketed_parts),
    ) == (8, 7, 16, 0)
    assert collect_by_key(totals.read(), "key", "total") == dict.fromkeys(
        range(501), 1
    ) | {7: 3}


def test_read_after_upsert_prunes_columns_without_shuffle(
    spark, tiny_tables, tmp_path, monkeypatch, setting
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    setting("spark.sql.maxMetadataStringLength", "10000")
    feed_path = table_path(tiny_tables, "listing_feed")
    listings_path = table_path(tiny_tables, "listings")
    for _ in range(2):
        upsert_listings(spark, feed_path, str(tmp_path), listings_path)

    plan = get_executed_plan(
        read_listings(spark, str(tmp_path)).select("uid", "price_range")
    )

    assert "Exchange" not in plan and "description" not in plan


def test_join_shuffles_only_unbucketed_side(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    bucketed_df = session.bucketed(
        spark.range(1000).selectExpr("id AS uid", "-id AS detail"), "uid"
    )

    joined_df = spark.range(50).selectExpr("id * 30 AS uid").join(bucketed_df, "uid")

    assert get_executed_plan(joined_df).count("Exchange") == 1
    assert collect_by_key(joined_df, "uid", "detail") == {
        uid: -uid for uid in range(0, 1000, 30)
    }


def test_out_of_order_and_replayed_batches_match_single_upsert(
    spark, tiny_tables, tmp_path
):
    feed_rows = load(spark, tiny_tables, "listing_feed").toArrow().to_pylist()
    random.Random(2).shuffle(feed_rows)
    batch_paths = [
        write_table(tmp_path / f"{start}.parquet", "listing_feed", feed_rows[start::4])
        for start in range(4)
    ]
    store_path = str(tmp_path / "store")

    for batch_path in [*batch_paths, batch_paths[0]]:
        merged_df = upsert_listings(
            spark, batch_path, store_path, table_path(tiny_tables, "listings")
        )["listings"]

    assert_matches_sql(merged_df, tiny_tables, UPSERT_LISTINGS_SQL)
    assert collect_by_key(
        read_listings(spark, store_path), "uid", "description"
    ) == collect_by_key(merged_df, "uid", "description")


def test_upsert_deduplicates_initial_listings_by_uid(spark, tmp_path):
    listings_path = write_table(
        tmp_path / "listings.parquet", "listings", [listing(1), listing(1), listing(2)]
    )
    feed_path = write_table(
        tmp_path / "feed.parquet",
        "listing_feed",
        [revision(1, 0, 2), revision(2, 0, 3)],
    )

    merged_df = upsert_listings(
        spark, feed_path, str(tmp_path / "store"), listings_path
    )["listings"]

    assert collect_by_key(merged_df, "uid", "merge_action") == {
        1: "kept",
        2: "updated",
        3: "inserted",
    }


def test_scratch_paths_are_unique_and_use_configured_directory(spark):
    scratch_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or session.get_shared_folder(spark)

    assert (
        scratch_dir
        in session.new_scratch_path(spark, "trial")
        != session.new_scratch_path(spark, "trial")
    )
    assert scratch_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    def exists_on_disk(df):
        return files.exists(spark, df.inputFiles()[0])

    preexisting_df = session.staged(spark.range(3))
    with session.releasing_scratch(spark) as retain_outer:
        with session.releasing_scratch(spark) as retain_inner:
            temp_df = session.staged(preexisting_df)
            intermediate_df = retain_inner(temp_df)
        assert not exists_on_disk(temp_df)
        result_df = retain_outer(intermediate_df)

    assert [
        exists_on_disk(df) for df in (preexisting_df, intermediate_df, result_df)
    ] == [True, False, True]
    assert result_df.count() == 3


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(spark)

"""Tests that streaming jobs produce correct results with out-of-order micro-batches and after failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from homeband.plans.ingest import ingest_csv
from homeband.queries import streams
from homeband.sources import files
from homeband.sources.listings import read_listings
from homeband.sources.tables import load, load_lexicon, read_stream, table_path
from homeband.streaming.listings import CsvIngest, TextFeatureUpdates
from homeband.streaming.predictions import AccuracyMonitor, LatestPredictions
from homeband.streaming.requests import ValidationCounts
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import at, payload, make_request, write_table

UPSERTING_JOBS = {
    "validation": (
        streams.STREAM_VALIDATION_COUNTS_SQL,
        lambda spark, output, _: ValidationCounts(spark, output),
    ),
    "predictions": (
        streams.STREAM_LATEST_PREDICTIONS_SQL,
        lambda spark, output, _: LatestPredictions(spark, output),
    ),
    "accuracy": (
        streams.STREAM_ACCURACY_MONITOR_SQL,
        lambda spark, output, tables: AccuracyMonitor(
            spark, output, load(spark, tables, "listings")
        ),
    ),
    "text": (
        streams.STREAM_TEXT_FEATURES_SQL,
        lambda spark, output, tables: TextFeatureUpdates(
            spark, output, load_lexicon(spark, tables)
        ),
    ),
}


class TwoBatchSource:
    """Stream a table in two shuffled batches. With ``copies``, the second includes duplicates from the first."""

    def __init__(self, spark, tables, name, folder, copies=True):
        rows = pq.read_table(table_path(tables, name)).to_pylist()
        random.Random(4).shuffle(rows)
        self._portions = [rows[::2], rows[1::2] + (rows[::6] if copies else [])]
        self._spark = spark
        self._name = name
        self._folder = folder

    def deliver(self):
        write_table(
            self._folder / f"{len(self._portions)}.parquet",
            self._name,
            self._portions.pop(0),
        )
        return read_stream(self._spark, str(self._folder), self._name)


def inject_task_failures(stream_df):
    """Add a filter that fails tasks on a subset of IDs, selected by hashing the first column."""
    return stream_df.filter(
        F.assert_true(
            F.pmod(F.hash(stream_df.columns[0]), F.lit(20)) > 0, "made-up failure"
        ).isNull()
    )


@pytest.mark.parametrize("kind", UPSERTING_JOBS)
def test_upsert_is_exactly_once_with_failure_before_or_after_commit(
    spark, tiny_tables, tmp_path, monkeypatch, kind
):
    reference_sql, job_factory = UPSERTING_JOBS[kind]
    original_publish = files.publish_json

    def create_job():
        return job_factory(spark, str(tmp_path / "out"), tiny_tables)

    def fail_before_commit(*_):
        raise ConnectionError("made-up failure")

    def fail_after_commit(*args):
        original_publish(*args)
        fail_before_commit()

    source = TwoBatchSource(spark, tiny_tables, create_job().source, tmp_path / "inbox")
    create_job().catch_up(source.deliver())
    stream_df = source.deliver()
    for failing_publish in (fail_before_commit, fail_after_commit):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(files, "publish_json", failing_publish)
            create_job().catch_up(stream_df)

    assert_matches_sql(create_job().catch_up(stream_df), tiny_tables, reference_sql)


def test_streaming_csv_ingest_matches_batch_ingest_after_failure(
    spark, tiny_tables, tmp_path
):
    source = TwoBatchSource(
        spark, tiny_tables, CsvIngest.source, tmp_path / "inbox", copies=False
    )
    job = CsvIngest(spark, str(tmp_path / "out"))
    job.catch_up(source.deliver())
    stream_df = source.deliver()
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.catch_up(inject_task_failures(stream_df))

    assert_matches_sql(
        job.catch_up(stream_df), tiny_tables, streams.STREAM_INGEST_CSV_SQL
    )

    batch_outputs = ingest_csv(
        spark, table_path(tiny_tables, CsvIngest.source), str(tmp_path / "batch")
    )
    assert_same_rows(job.listings().collect(), batch_outputs["listings"].collect())
    assert_same_rows(job.quarantine().collect(), batch_outputs["quarantine"].collect())
    assert (
        read_listings(spark, f"{job.output}/records").count()
        == batch_outputs["listings"].count()
    )


def test_small_file_backlog_is_processed_in_one_micro_batch(spark, tmp_path):
    num_files = 5 * spark.sparkContext.defaultParallelism
    for i in range(num_files):
        write_table(
            tmp_path / f"inbox/{i}.parquet",
            "score_requests",
            [make_request(i, 1, payload())],
        )
    job = ValidationCounts(spark, str(tmp_path / "out"))

    query = job.start(read_stream(spark, str(tmp_path / "inbox"), "score_requests"))
    query.awaitTermination()

    assert [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ] == [num_files]
    assert job.result().select("outcome", "requests").collect() == [
        ("valid", num_files)
    ]


def test_hourly_counts_use_wall_clock_time_regardless_of_session_time_zone(
    spark, tmp_path, setting
):
    setting("spark.sql.session.timeZone", "America/Chicago")
    dst_gap_hour = 6 * 24 + 2
    input_path = write_table(
        tmp_path / "in.parquet",
        "score_requests",
        [make_request(1, 1, payload(), dst_gap_hour + 0.5)],
    )

    counts_df = ValidationCounts(spark, str(tmp_path / "out")).catch_up(
        read_stream(spark, input_path, "score_requests")
    )

    assert counts_df.collect() == [(at(dst_gap_hour), "valid", 1)]


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    original_conf = spark.conf.getAll

    for job in (
        CsvIngest(spark, str(tmp_path / "csv")),
        ValidationCounts(spark, str(tmp_path / "counts")),
    ):
        assert job.catch_up(
            read_stream(spark, str(tmp_path / "inbox"), job.source)
        ).isEmpty()

    assert spark.conf.getAll == original_conf

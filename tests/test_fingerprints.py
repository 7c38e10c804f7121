"""Tests that duplicate lookup cost stays constant as the number of ingested batches grows."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_set, sha2, timestamp_seconds, unhex

from forgelens.streaming.archive import stream_archive_ingest
from forgelens.streaming.fingerprints import (
    FingerprintIndex,
    cell,
    compute_covering_ranges,
)
from tests.building import make_archive_file_rows, make_gzip_archive
from tests.comparing import collect_sorted_rows
from tests.running import sum_scan_metric

EVENTS_PER_HOUR = 1000


def make_objects(ids_df):
    """Build synthetic fingerprint rows with evenly spaced timestamps."""
    created_at = timestamp_seconds(1_330_560_000 + col("id") * 3600 / EVENTS_PER_HOUR)
    return ids_df.select(
        created_at.alias("created_at"),
        unhex(sha2(col("id").cast("string"), 256)).alias("fingerprint"),
    )


def search(index, batch_df):
    return index.near(batch_df.agg(collect_set(cell())).first()[0])


@given(st.sets(st.integers(-50, 50)), st.integers(1, 8))
def test_ranges_cover_all_cells_and_are_exact_below_limit(cells, limit):
    ranges = compute_covering_ranges(cells, limit)
    covered = {value for first, last in ranges for value in range(first, last + 1)}
    assert len(ranges) <= limit and cells <= covered
    assert covered == cells or len(ranges) == limit


def test_rows_and_files_scanned_stay_constant_over_fifty_batches(spark, output):
    index = FingerprintIndex(output, "index")
    scan_costs = set()
    for hour in range(50):
        start_id = hour * EVENTS_PER_HOUR
        if hour in (2, 25, 49):
            duplicates_df = make_objects(
                spark.range(start_id - 5, start_id).union(spark.range(1))
            )
            candidates_df = search(
                index,
                duplicates_df.union(
                    make_objects(spark.range(start_id, start_id + EVENTS_PER_HOUR))
                ),
            )
            scan_costs.add(
                (
                    sum_scan_metric(candidates_df, "numOutputRows"),
                    len(candidates_df.inputFiles()),
                )
            )
            assert duplicates_df.join(candidates_df, "fingerprint").count() == 6
        with output.run() as run:
            index.add(
                run,
                make_objects(
                    spark.range(start_id, start_id + EVENTS_PER_HOUR, numPartitions=1)
                ),
            )
    assert scan_costs == {(2 * EVENTS_PER_HOUR, 2)}


def test_late_duplicate_lookup_scans_small_fraction_of_bulk_load(spark, output):
    index = FingerprintIndex(output, "index")
    with output.run() as run:
        index.add(run, make_objects(spark.range(400_000)))
    duplicate_df = make_objects(spark.range(123_456, 123_457))
    candidates_df = search(index, duplicate_df)
    assert (
        sum_scan_metric(candidates_df, "numOutputRows") <= 40_000
        and duplicate_df.join(candidates_df, "fingerprint").count() == 1
    )
    assert candidates_df.count() < EVENTS_PER_HOUR / 10
    assert index.near([]).count() == index.near([7]).count() == 0


def test_missing_index_is_backfilled_for_existing_table(
    spark, tables, output, monkeypatch
):
    old_event, new_event = (
        {"type": "PushEvent", "created_at": f"{year}-03-01T00:00:00Z"}
        for year in (2011, 2013)
    )
    with monkeypatch.context() as patch:
        patch.setattr(FingerprintIndex, "add", lambda *_: None)
        stream_archive_ingest(
            spark,
            tables(
                archive_files=make_archive_file_rows(a=make_gzip_archive(old_event))
            ),
            output.folder,
        )
    result_df = stream_archive_ingest(
        spark,
        tables(
            archive_files=make_archive_file_rows(
                b=make_gzip_archive(new_event, old_event)
            )
        ),
        output.folder,
    )
    assert collect_sorted_rows(result_df.select("n_events")) == [(1,), (1,)]

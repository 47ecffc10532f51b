"""Tests that streaming results match batch results regardless of arrival order, restarts and replayed batches."""

import os
import random
import threading
import time
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthroll import Tables
from hearthroll.errors import InputError
from hearthroll.operators.report import Lookups
from hearthroll.operators.routing import build_routing_rule_set
from hearthroll.queries.index import all_queries
from hearthroll.sinks.publication import Publication, published_dates
from hearthroll.streaming.displacement import merge_best_rows
from hearthroll.streaming.inputs import (
    LiveFolders,
    replay_table,
    read_drop_folders_stream,
    read_table_stream,
)
from hearthroll.streaming.intake import FolderIntake, WorkbookIntake
from hearthroll.streaming.jobs import AppendJob
from hearthroll.streaming.reports import DatedReportsJob, TabCountsJob, build_report_job
from hearthroll.streaming.upserts import MAX_LAYERS, UpsertTable
from tests.builders import (
    CONFIG,
    make_archived_enrollment,
    make_arrow_table,
    make_enrollment,
    make_workbook,
)
from tests.comparing import assert_same_rows, query_expected_rows


@pytest.fixture(scope="module")
def lookups(spark, odd_dir):
    return Lookups.of(Tables(spark, odd_dir), CONFIG)


@pytest.fixture(scope="module")
def routes(spark, odd_dir):
    return build_routing_rule_set(Tables(spark, odd_dir).routing_rules)


def write_landing_file(landing_dir: Path, table) -> None:
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(table, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet")


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a failure between writing a batch and committing it to the checkpoint, so the batch is replayed."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


@pytest.mark.parametrize(
    ("name", "sources"),
    [
        ("stream_enrollment_report", ["enrollments"]),
        ("stream_tab_counts", ["enrollments"]),
        ("stream_dated_reports", ["enrollment_archive"]),
        ("stream_overdue_alerts", ["enrollment_archive"]),
        ("stream_legal_assistance", ["legal_referrals"]),
        ("stream_weekly_referrals", ["legal_referrals"]),
        ("stream_referral_matches", ["enrollments", "legal_referrals"]),
    ],
)
def test_out_of_order_input_matches_batch_result_after_restart(
    spark, odd_dir, tmp_path, name, sources
):
    def process_half(offset):
        for source in sources:
            table = pq.read_table(f"{odd_dir}/{source}.parquet")
            write_landing_file(
                tmp_path / source,
                table.take(
                    random.Random(1).sample(range(len(table)), len(table))[offset::2]
                ),
            )
        return all_queries()[name](
            spark, odd_dir, LiveFolders(str(tmp_path), str(tmp_path / "out"))
        )

    process_half(0)
    delete_last_commit(tmp_path / "out")
    assert_same_rows(process_half(1), query_expected_rows(odd_dir, name))


def test_superseded_row_is_retracted_from_tab_counts(spark, routes, tmp_path):
    def ingest_and_get_counts(row):
        write_landing_file(tmp_path / "in", make_arrow_table("enrollments", [row]))
        stream_df = read_table_stream(spark, "enrollments", str(tmp_path / "in"))
        return sorted(
            TabCountsJob(stream_df, routes, CONFIG, str(tmp_path / "out"))
            .catch_up()
            .collect()
        )

    exit_row = make_enrollment(
        None, None, "At Exit", src_row=1, office_location="Pond", last_note="2026-01-01"
    )
    assert ingest_and_get_counts(exit_row) == [("All", 1, 1), ("Pond", 1, 1)]
    assert ingest_and_get_counts(
        make_enrollment(None, None, "At Entry", src_row=2)
    ) == [("All", 1, 0)]


CANDIDATE_SCHEMA = pa.schema(
    {
        "client": "string",
        "program_name": "string",
        "unlabelled": "bool",
        "event_key": "string",
        "src_row": "int64",
    }
)
keys = st.sampled_from([None, "", "1"])
candidate_rows = st.tuples(
    keys, keys, st.booleans(), st.sampled_from("Aaé"), st.integers(0, 3)
)


@settings(deadline=None)
@given(st.lists(st.lists(candidate_rows, max_size=8), max_size=4))
def test_batch_deltas_sum_to_deduplicated_rows(batches):
    state = CANDIDATE_SCHEMA.empty_table()
    totals = Counter()
    for batch in batches:
        state, deltas = merge_best_rows(
            state,
            pa.Table.from_struct_array(pa.array(batch, pa.struct(CANDIDATE_SCHEMA))),
        )
        for *row, delta in zip(*deltas.to_pydict().values()):
            totals[tuple(row)] += delta
    lowest_priority_first = sorted(
        (row for batch in batches for row in batch),
        key=lambda row: row[2:],
        reverse=True,
    )
    assert totals == Counter({row[:2]: row for row in lowest_priority_first}.values())


def test_large_ids_stay_distinct_and_bucket_count_cannot_change(
    spark, routes, tmp_path
):
    write_landing_file(
        tmp_path / "in",
        make_arrow_table(
            "enrollments",
            [make_enrollment(client_id, "x") for client_id in (2**62, 2**62 + 1, None)],
        ),
    )
    stream_df = read_table_stream(spark, "enrollments", str(tmp_path / "in"))
    assert TabCountsJob(
        stream_df, routes, CONFIG, str(tmp_path / "out"), 1
    ).catch_up().collect() == [("All", 3, 0)]
    with pytest.raises(InputError, match="in 1 buckets"):
        TabCountsJob(stream_df, routes, CONFIG, str(tmp_path / "out"), 2)


def test_running_intake_discovers_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "8" / "referrals").mkdir(parents=True)
    (tmp_path / "8" / "referrals" / "late.xlsx").write_bytes(
        make_workbook(["Event"], ["At Entry"])
    )
    job = FolderIntake(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), every_seconds=0.5
    )
    query = job.start(processingTime="1 second")
    [listing_thread] = [
        thread
        for thread in threading.enumerate()
        if thread.name == f"arrivals-{query.runId}"
    ]
    try:
        (tmp_path / "8").rename(tmp_path / "in" / "8")
        deadline = time.monotonic() + 120
        while job.result().isEmpty() and time.monotonic() < deadline:
            time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    listing_thread.join(120)
    assert (
        job.result().select("drop_id", "cell_count").collect() == [(8, 1)]
        and not listing_thread.is_alive()
    )


def test_batch_republishes_only_affected_dates(spark, lookups, tmp_path):
    output_dir = str(tmp_path / "out")

    def ingest_and_publish(*archive_rows):
        write_landing_file(
            tmp_path / "in", make_arrow_table("enrollment_archive", archive_rows)
        )
        stream_df = read_table_stream(spark, "enrollment_archive", str(tmp_path / "in"))
        result_df = DatedReportsJob(stream_df, lookups, CONFIG, output_dir).catch_up()
        paths_by_day = {
            report_date.day: publication.path("report")
            for report_date, publication in published_dates(spark, output_dir).items()
        }
        return paths_by_day, sorted(row.client_id for row in result_df.collect())

    paths_before, _ = ingest_and_publish(
        make_archived_enrollment(4, 1, 1),
        make_archived_enrollment(11, 2, 2),
        make_archived_enrollment(18, 1, 3),
    )
    paths_after, client_ids = ingest_and_publish(
        make_archived_enrollment(11, 1, 4), make_archived_enrollment(18, 2, 5)
    )
    assert client_ids == [1, 2, 5]
    assert [day for day in paths_after if paths_after[day] != paths_before[day]] == [18]


def test_intake_decodes_each_file_once_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "in" / "7" / "enrollments"
    landing_dir.mkdir(parents=True)

    def run_intake():
        files_df = read_drop_folders_stream(
            spark, str(tmp_path / "in"), str(tmp_path / "arrivals")
        )
        job = WorkbookIntake(files_df, str(tmp_path / "out"))
        job.catch_up()
        return job

    # The corrupt workbook and the lock file are synthetic.
    content = make_workbook(["Event", "Client ID"], ["At Entry", 1], ["N/A"])
    for name, data in {
        "a.xlsx": content,
        "broken.xlsx": content[:99],
        "~$a.xlsx": b"lock",
    }.items():
        (landing_dir / name).write_bytes(data)
    run_intake()
    delete_last_commit(tmp_path / "out")
    (landing_dir / "copy.xlsx").write_bytes(content)
    os.utime(landing_dir / "copy.xlsx", (1e9, 1e9))

    job = run_intake()
    assert sorted(job.result().select("readable", "cell_count").collect()) == [
        (False, None),
        (True, 2),
        (True, 2),
    ]
    cells_df = job.cells().select("header", "cell_text")
    assert (
        sorted(cells_df.collect())
        == [("Client ID", "1")] * 2 + [("Event", "At Entry")] * 2
    )
    assert [row.file_name for row in job.quarantine().collect()] == ["broken.xlsx"]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_table_emits_all_rows_in_multiple_batches(
    spark, odd_dir, tmp_path, files
):
    archive_df = Tables(spark, odd_dir).archive
    archive_df.repartition(files).write.parquet(
        str(tmp_path / "enrollment_archive.parquet")
    )
    job = AppendJob(
        replay_table(Tables(spark, str(tmp_path)), "enrollment_archive"),
        str(tmp_path / "out"),
    )
    assert_same_rows(job.catch_up(), archive_df)
    assert len(list((tmp_path / "out" / "_checkpoint" / "commits").glob("[0-9]"))) == 3


def test_stream_matches_batch_result_after_layer_compaction(
    spark, odd_dir, lookups, tmp_path
):
    stream = replay_table(Tables(spark, odd_dir), "enrollments", batches=MAX_LAYERS + 3)
    job = build_report_job(stream, lookups, CONFIG, str(tmp_path))
    assert_same_rows(job.catch_up(), query_expected_rows(odd_dir, "enrollment_report"))
    assert len(Publication(spark, str(tmp_path)).superseded_runs()) == MAX_LAYERS


def test_upsert_layers_are_compacted(spark, tmp_path):
    for batch_id in range(5):
        table = UpsertTable(spark, str(tmp_path), ["key"], max_layers=2)
        assert table.has_batch(batch_id - 1) and not table.has_batch(batch_id)
        updates_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "nullif(id, 1) AS key", f"{batch_id} AS value"
        )
        table.upsert(updates_df, batch_id)
        assert len(table.publication.names) <= 2
    assert dict(table.read().collect()) == {0: 0, None: 1, 2: 2, 3: 3, 4: 4, 5: 4}


def test_compacting_small_batches_does_not_rewrite_large_layer(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], max_layers=2)
    for batch_id, num_rows in enumerate([50_000, 1, 2, 3]):
        table.upsert(
            spark.range(num_rows, numPartitions=1).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
    assert table.publication.names == ["batch-0", "batch-3"]
    assert dict(table.read().groupBy("value").count().collect()) == {0: 49_997, 3: 3}

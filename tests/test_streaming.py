"""Streaming tests that add input one file at a time and inject mid-batch failures to verify recovery."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallyworks.jobs.factory.rigs import follow_rig_logs
from tallyworks.jobs.health.outbreak import follow_case_reports, publish_closed_days
from tallyworks.sources.tables import load
from tallyworks.streaming.runtime import UpsertTable
from tests.made_up import to_arrow_table, write_tables
from tests.support import rows


def write_input_batch(input_dir: Path, table_name: str, records: list) -> str:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, records),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return str(input_dir)


def crash_before_commit(job, *args):
    """Run a streaming job and fail it after the micro-batch is written but before it is committed."""
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, updates_df, batch_id):
        original_upsert(table, updates_df, batch_id)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        job(*args)


def make_report(report_id, day, cases):
    return (
        report_id,
        "Land",
        None,
        1.0,
        100,
        f"2024-01-0{day}",
        cases,
        None,
        None,
        dt.datetime(2024, 2, 1),
    )


def test_late_and_revised_reports_update_report_day_and_next_day(spark, tmp_path):
    input_dir = write_input_batch(
        tmp_path / "in",
        "case_reports",
        [make_report(1, 1, 10), make_report(5, 3, 30), make_report(6, 4, 45)],
    )
    args = (spark, input_dir, str(tmp_path / "out"))
    columns = ("day(report_day)", "report_id", "new_cases")
    assert rows(follow_case_reports(*args).selectExpr(*columns)) == [
        (1, 1, 10),
        (3, 5, 20),
        (4, 6, 15),
    ]

    write_input_batch(
        tmp_path / "in", "case_reports", [make_report(7, 2, 35), make_report(2, 3, 99)]
    )
    crash_before_commit(follow_case_reports, *args)
    assert rows(follow_case_reports(*args).selectExpr(*columns)) == [
        (1, 1, 10),
        (2, 7, 25),
        (3, 5, 0),
        (4, 6, 15),
    ]
    assert pq.read_table(tmp_path / "out" / "increments" / "batch=1").num_rows == 2


def test_breaches_are_counted_exactly_once_against_initial_control_limits(
    spark, tmp_path
):
    def make_log_lines(*readings):
        return [
            (
                "a.log",
                1,
                ",".join(
                    ["U", "R", "A", "", "", "3/4/2024 9:15:00", *["1"] * 59, str(x)]
                ),
            )
            for x in readings
        ]

    args = (
        spark,
        write_input_batch(tmp_path / "in", "qc_log", make_log_lines(9, 10, 11)),
        str(tmp_path / "out"),
    )
    assert rows(follow_rig_logs(*args)) == [
        ("A", dt.date(2024, 3, 4), 9, 3, 0, 0, 7, 13)
    ]
    write_input_batch(tmp_path / "in", "qc_log", make_log_lines(13, 14, 500, -2, "ERR"))
    crash_before_commit(follow_rig_logs, *args)
    assert rows(follow_rig_logs(*args)) == [
        ("A", dt.date(2024, 3, 4), 9, 7, 1, 2, 7, 13)
    ]


def test_upsert_table_read_skips_batches_before_latest_compaction(
    spark, table, tmp_path
):
    store = UpsertTable(
        spark, str(tmp_path), "key string, x int", ["key"], compact_every=2
    )
    for batch_id, key in enumerate("abac"):
        store.upsert(table(store.schema, [(key, batch_id)]), batch_id)
    # Add a corrupt file so that the read fails unless this batch is skipped.
    (tmp_path / "batch=1" / "broken.parquet").write_text("not Parquet")
    assert rows(store.read()) == [("a", 2), ("b", 1), ("c", 3)]
    assert rows(store.read(before=1)) == [("a", 0)]


def test_publishes_closed_days_exactly_once_without_dropping_reports(spark, tmp_path):
    def make_event(report_id, day, cases, received_day):
        return *make_report(report_id, day, cases)[:-1], dt.datetime(
            2024, 1, received_day
        )

    def publish(*reports, final=False):
        input_dir = write_input_batch(tmp_path / "in", "case_reports", list(reports))
        days_df = publish_closed_days(
            spark, input_dir, str(tmp_path / "out"), wait_days=1, final=final
        )
        return rows(
            days_df.selectExpr(
                "day(report_day)",
                "timely_reports",
                "late_reports",
                "report_id",
                "new_cases",
            )
        )

    day_1 = (1, 2, 1, 2, 12)
    late_report = make_event(4, 1, 99, 3)
    assert publish(
        make_event(1, 1, 10, 1),
        make_event(2, 1, 12, 2),
        make_event(3, 3, 30, 3),
        late_report,
    ) == [day_1]
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "out" / "published").rglob("*.parquet")
    }
    # The last report has an invalid date, but it still advances the watermark and closes day 3.
    assert publish(make_event(5, 3, 31, 3), make_event(6, 0, 5, 5)) == [
        day_1,
        (3, 2, 0, 5, 19),
    ]
    delayed = make_event(7, 2, 20, 2)
    decreased = make_event(8, 6, 25, 6)
    assert publish(delayed, decreased, final=True) == [
        day_1,
        (2, 0, 1, None, None),
        (3, 2, 0, 5, 19),
        (6, 1, 0, 8, 0),
    ]
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "published")).filter(
        "kind != 'closed'"
    )
    expected = [(4, "late", 99), (6, "unreadable", 5), (7, "late", 20)]
    assert rows(quarantined_df.select("report_id", "kind", "cases")) == expected

"""Tests for jobs that read a user-supplied input directory or additional table."""

import datetime as dt
import json

import pytest

from tallyworks.jobs.credit.warehouse import load_credit_extracts
from tallyworks.jobs.health.indicators import publish_indicator_files
from tallyworks.jobs.health.outbreak import METRICS, reshape_wide_feeds
from tallyworks.jobs.housing.places import homes_in_tracts
from tallyworks.jobs.markets.portfolios import portfolio_risk, portfolio_weights
from tallyworks.jobs.transit.ridership import ridership_period_summary
from tallyworks.jobs.web.sessions import ingest_sessions, web_sql
from tallyworks.sources.shards import list_snapshots
from tests.made_up import SyntheticDataGenerator, write_tables
from tests.support import rows


def write_files(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text, encoding="utf-8")
    return str(directory)


def test_reingesting_sessions_overwrites_only_affected_date_partitions(spark, tmp_path):
    def make_session(date, *paths):
        hits = [{"hit_number": 1, "page": {"page_path": path}} for path in paths]
        return (
            json.dumps(
                {
                    "full_visitor_id": "007",
                    "visit_id": 1,
                    "visit_number": 1,
                    "visit_date": date,
                    "hits": hits,
                }
            )
            + "\n"
        )

    batches = [
        make_session("20240630", "/old")
        + make_session("20240701", "/é", "/b") * 2
        + make_session("20240702", "/gone"),
        make_session("20240702"),
    ]
    for i, batch in enumerate(batches):
        hits = ingest_sessions(
            spark,
            write_files(tmp_path / f"in{i}", {"part.json": batch}),
            str(tmp_path / "out"),
        )
    expected = [
        ("007", "20240701", "/b"),
        ("007", "20240701", "/é"),
        ("007", "20240702", None),
    ]
    assert rows(hits.select("full_visitor_id", "visit_date", "page_path")) == expected


def test_session_views_can_be_joined_in_sql(spark, tmp_path):
    sessions = [
        (visitor, 1, 1, "20240701", (1, 1, micros), None, None, None)
        for visitor, micros in (("a", 2_500_000), ("b", None))
    ]
    query = "SELECT full_visitor_id, medium, revenue FROM {sessions} JOIN {revenue} USING (full_visitor_id, visit_id)"
    assert rows(
        web_sql(spark, write_tables(tmp_path, {"web_sessions": sessions * 2}), query)
    ) == [("a", "(missing)", 2.5)]


def test_publishing_suppresses_small_counts_and_backs_up_previous_table(
    spark, tmp_path
):
    header = "Ind ID,Area Code,Area Type,Data Year,Quintile,Numerator,Rate,lowci,upci,"
    header += "Interpret,Type ID,Suppression,Suppress Less Than\n"
    input_dir = write_files(
        tmp_path / "in",
        {
            "new.csv": header
            + "1,A,Zone,2020,Total,3,9,8,10,L,cr,Y,5\n1,B,Zone,2020,Total,7,2.125,1,3,L,cr,Y,5\n",
            "legacy_all.csv": header
            + "1,C,Zone,2020,Total,9,9,8,10,L,cr,Y,5\n2,A,Zone,2020,Total,3,9,8,10,O,sr,Y,5\n",
        },
    )
    expected = [
        (1, "A", 2020, "Total", "Zone", None, None, None, None, None),
        (1, "B", 2020, "Total", "Zone", 7, 2.12, 1, 3, 0.5),
        (2, "A", 2020, "Total", "Zone", None, 9, 8, 10, 0),
    ]
    previous_dir = write_files(
        tmp_path / "earlier",
        {"new.csv": header + "5,NA,Zone,2019,Total,8,9,8,10,O,sr,Y,5\n"},
    )
    publish_indicator_files(spark, previous_dir, str(tmp_path / "out"))
    for _ in range(2):
        assert (
            rows(publish_indicator_files(spark, input_dir, str(tmp_path / "out")))
            == expected
        )
    backups = [
        rows(spark.read.parquet(path))
        for path in list_snapshots(spark, str(tmp_path / "out" / "backups"))
    ]
    assert backups == [[(5, "NA", 2019, "Total", "Zone", 8, 9, 8, 10, 0)], expected]


def test_wide_feed_date_columns_are_inferred_from_header(spark, tmp_path):
    feed = "province,country,lat,12/31/23,1/1/24\nN,NA,1.5,1,\nS,NA,2.5,2,NA\n"
    totals = reshape_wide_feeds(
        spark, write_files(tmp_path, {f"{metric}/feed.csv": feed for metric in METRICS})
    )
    daily_totals = (dt.date(2023, 12, 31), 3), (dt.date(2024, 1, 1), 0)
    assert rows(totals) == [
        (metric, "NA", *day) for metric in METRICS for day in daily_totals
    ]


def test_extracts_are_reconciled_column_by_column(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {
            "loan_applications/a.csv": "header\n",
            "loan_performance/a.csv": "Title\nheader\nL1;1;2024-01-01;10,5;NA;01\nL1;1;2024-02-01;10,5;NA;NA\n",
        },
    )
    column_stats = {
        row[1]: row[2:]
        for row in load_credit_extracts(spark, input_dir, database="extracts")
        .filter("row_count > 0")
        .collect()
    }
    assert column_stats["current_upb"] == (2, 0, 1, 21)
    assert column_stats["delinquency_status"] == (2, 2, 0, None)
    assert rows(
        spark.table("extracts.loan_performance").select("zero_balance_code")
    ) == [(None,), ("01",)]


def test_portfolio_jobs_read_custom_holdings_table(spark, table, tmp_path):
    closes = {"UP": [100, 150, 165], "SWING": [100, 100, 120]}
    days = dt.date(2022, 1, 3), dt.date(2022, 12, 30), dt.date(2023, 12, 29)
    history = [
        (symbol, day, float(price), 1)
        for symbol, prices in closes.items()
        for day, price in zip(days, prices)
    ]
    job_args = (
        spark,
        write_tables(tmp_path, {"stock_history": history}),
        str(tmp_path / "holdings"),
    )
    table(
        "portfolio string, symbol string, weight double",
        [("p", "UP", 0.75), ("p", "SWING", 0.25)],
    ).write.parquet(job_args[2])
    risk = portfolio_risk(*job_args).filter("symbol_a != symbol_b").first()
    assert (risk.covariance, risk.portfolio_return, risk.portfolio_sd) == pytest.approx(
        (-0.04, 0.25, 0.125 * 2**0.5)
    )
    hedged = portfolio_weights(*job_args).filter("step = 0 AND symbol = 'UP'").first()
    assert (hedged.weight, hedged.portfolio_sd) == pytest.approx((1 / 3, 0), abs=1e-9)


def test_homes_are_spatially_joined_to_custom_tracts(spark, table, tmp_path):
    home = SyntheticDataGenerator(1).homes()[5]
    homes = [
        (home_id, "N", lon, 0.00001, *home[4:])
        for home_id, lon in enumerate([0.00001, 0.00009, None])
    ]
    tracts = table(
        "tract string, ring array<struct<x: double, y: double>>",
        [("T", [(0, 0), (5, 0), (0, 5)])],
    )
    tracts.write.parquet(str(tmp_path / "tracts"))
    result = homes_in_tracts(
        spark, write_tables(tmp_path, {"homes": homes}), str(tmp_path / "tracts")
    )
    assert rows(result) == [(0, "T"), (1, "(none)"), (2, "(none)")]


def test_period_summary_accepts_partial_date_bounds_and_custom_aggregation(
    spark, tmp_path
):
    entries = [
        (1, "Stop", dt.date(2023, 8, 30) + dt.timedelta(days=day), "W", day)
        for day in range(40)
    ]
    custom_agg = (
        lambda pdf: {"rise": pdf.rides.iloc[-1] - pdf.rides.iloc[0], "days": len(pdf)},
        "rise double, days int",
    )
    summary = ridership_period_summary(
        spark,
        write_tables(tmp_path, {"station_entries": entries}),
        "2023-09",
        "2023-09",
        custom_agg,
    )
    assert rows(summary.filter("grain = 'month'")) == [
        (1, "month", dt.date(2023, 9, 1), 29, 30)
    ]

"""Daily outbreak metrics from a feed of cumulative totals by province, where later reports supersede earlier ones."""

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import quoted
from tallyworks.functions.dates import parse_dates
from tallyworks.jobs import job
from tallyworks.operators.aggregates import hierarchy_rollup
from tallyworks.operators.joins import inner_join, semi_join, stack
from tallyworks.operators.population import (
    cumulative_to_incident,
    get_latest_reports,
    per_capita,
    periods_since_threshold,
    flag_weekly_snapshots,
)
from tallyworks.operators.quality import (
    find_mismatched_totals,
    find_missing_keys,
    assert_checks_pass,
)
from tallyworks.operators.reshape import pivot_longer
from tallyworks.operators.windows import Series, rolling
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import map_concurrently
from tallyworks.sources.delimited import read_as_text, write_delimited
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.shards import exists
from tallyworks.sources.tables import SCHEMAS, load
from tallyworks.streaming.closing import END_OF_FEED, finalize_days
from tallyworks.streaming.increments import stream_increments
from tallyworks.streaming.runtime import (
    UpsertTable,
    read_file_stream,
    run_available_now,
)

DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")
METRICS = ("cases", "deaths", "recovered")
PROVINCE_KEYS = ("country", "province")
PROVINCE_DAY_KEYS = (*PROVINCE_KEYS, "report_day")
COUNTRY_CASES_SERIES = Series(["country"], "report_day", "cases")
INCREMENTS_SCHEMA = """country string, province string, report_day date, report_id bigint, cases bigint, deaths bigint,
                       new_cases bigint, new_deaths bigint"""


def dated(reports_df: DataFrame) -> DataFrame:
    """Parse ``report_date`` into ``report_day`` and drop reports without a valid date."""
    return reports_df.withColumn(
        "report_day", parse_dates("report_date", DATE_FORMATS)
    ).filter("report_day IS NOT NULL")


def _clean_report_locations(reports_df: DataFrame) -> DataFrame:
    """Drop reports without a latitude, and remove spaces and footnote asterisks from country names."""
    return reports_df.filter("lat IS NOT NULL").withColumn(
        "country", F.translate("country", " *", "")
    )


def _filter_latest_day(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    return df.filter(
        F.col("report_day") == reference_df.agg(F.max("report_day")).scalar()
    )


@job
def outbreak_daily_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily totals, new counts and moving averages per country.

    Nothing is written unless the latest totals reconcile with their source reports. Writes the ``daily`` table,
    the ``weekly`` rows as CSV, and the excluded ``unknown_countries`` and ``unreadable_dates``.
    """
    reports_df = load(spark, data_dir, "case_reports")
    nations_df = load(spark, data_dir, "nation")
    latest_reports_df = get_latest_reports(
        dated(_clean_report_locations(reports_df)),
        PROVINCE_DAY_KEYS,
        "report_id",
        METRICS,
    )
    latest_reports_df = materialize(
        semi_join(latest_reports_df, nations_df, {"country": "n_name"})
    )
    totals_df = latest_reports_df.groupBy("country", "report_day").agg(
        *[F.sum(name).alias(name) for name in METRICS]
    )
    moving_averages = {
        f"{name}_avg{window_size}": F.rint(
            rolling(COUNTRY_CASES_SERIES.of(f"new_{name}"), F.avg, window_size)
        ).cast("bigint")
        for name in ("cases", "deaths")
        for window_size in (7, 30)
    }
    daily_df = cumulative_to_incident(
        totals_df.filter("cases > 0"), ["country"], "report_day", METRICS
    )
    daily_df = materialize(
        daily_df.withColumns(
            {"active": F.expr("cases - deaths - recovered"), **moving_averages}
        )
    )

    latest_day_df = _filter_latest_day(daily_df, daily_df)
    assert_checks_pass(
        latest_totals=find_mismatched_totals(
            semi_join(latest_reports_df, latest_day_df, ["country", "report_day"]),
            latest_day_df,
            METRICS,
        )
    )
    writer = OutputWriter(spark, "outbreak_daily_refresh", out_dir)
    daily_df = writer.table("daily", flag_weekly_snapshots(daily_df, "report_day"))
    writer.tables(
        unknown_countries=find_missing_keys(
            _clean_report_locations(reports_df), nations_df, {"country": "n_name"}
        ),
        unreadable_dates=reports_df.groupBy("report_date")
        .count()
        .filter(parse_dates("report_date", DATE_FORMATS).isNull()),
    )
    write_delimited(
        daily_df.filter("weekly").orderBy("report_day", F.desc("cases"), "country"),
        writer.path("weekly"),
    )
    return daily_df


@job
def outbreak_province_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute new counts, rates and days since the 100th case and 10th death per province. Exports ``provinces``."""
    reports_df = dated(
        load(spark, data_dir, "case_reports").filter("province IS NOT NULL")
    )
    daily_df = get_latest_reports(
        reports_df, PROVINCE_DAY_KEYS, "report_id", ["cases", "deaths", "population"]
    ).filter("population > 0")
    aligned_df = cumulative_to_incident(
        daily_df, PROVINCE_KEYS, "report_day", ["cases", "deaths"]
    ).withColumns(
        {
            "since_case100": periods_since_threshold(
                Series(PROVINCE_KEYS, "report_day", "cases"), 100
            ),
            "since_death10": periods_since_threshold(
                Series(PROVINCE_KEYS, "report_day", "deaths"), 10
            ),
        }
    )
    rates_df = per_capita(
        aligned_df,
        "population",
        {f"{name}_per_100k": name for name in ("cases", "new_cases", "deaths")},
        100_000,
    )
    result_df = materialize(
        rates_df.withColumn("fatality", F.try_divide("deaths", "cases")).drop(
            "report_id", "population"
        )
    )
    write_delimited(
        result_df,
        OutputWriter(spark, "outbreak_province_rates", out_dir).path("provinces"),
    )
    return result_df


@job
def outbreak_region_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll up daily totals and rates to country, continent and global levels.

    Exports ``latest_countries``, ``continents`` and ``world`` as CSV.
    """
    measures = ["cases", "deaths", "population"]
    country_regions_df = inner_join(
        load(spark, data_dir, "nation"),
        load(spark, data_dir, "region"),
        {"n_regionkey": "r_regionkey"},
    )
    latest_reports_df = get_latest_reports(
        dated(_clean_report_locations(load(spark, data_dir, "case_reports"))),
        PROVINCE_DAY_KEYS,
        "report_id",
        measures,
    )
    enriched_df = latest_reports_df.join(
        country_regions_df.selectExpr("n_name AS country", "r_name AS continent"),
        "country",
    )
    totals_df = hierarchy_rollup(
        enriched_df,
        ["report_day"],
        ["continent", "country"],
        measures,
        top=("global", "all"),
    )
    rates_df = materialize(
        per_capita(
            totals_df,
            "population",
            {f"{name}_per_million": name for name in measures[:2]},
            1_000_000,
        )
    )
    extracts = {
        "latest_countries": _filter_latest_day(rates_df, rates_df).filter(
            "level = 'country'"
        ),
        "continents": rates_df.filter("level = 'continent'"),
        "world": rates_df.filter("level = 'global'"),
    }
    writer = OutputWriter(spark, "outbreak_region_rollup", out_dir)
    map_concurrently(
        spark, lambda name: write_delimited(extracts[name], writer.path(name)), extracts
    )
    return rates_df


def _unpivot_feed(wide_df: DataFrame) -> DataFrame:
    date_cols = [
        name for name in wide_df.columns if re.fullmatch(r"\d{1,2}/\d{1,2}/\d\d", name)
    ]
    if not date_cols:
        return wide_df.limit(0).selectExpr(
            "country", "date(NULL) AS report_day", "0L AS total"
        )
    # Treat "NA" as null only in the count columns, since it can be a valid country value.
    wide_df = wide_df.withColumns(
        {name: F.nullif(F.col(quoted(name)), F.lit("NA")) for name in date_cols}
    )
    unpivoted_df = pivot_longer(
        wide_df, ["country"], date_cols, "header", "total", "bigint"
    ).fillna(0)
    totals_df = unpivoted_df.groupBy("country", "header").agg(
        F.sum("total").alias("total")
    )
    long_df = materialize(
        totals_df.select(
            "country", parse_dates("header", ["M/d/yy"]).alias("report_day"), "total"
        )
    )
    latest_date_col = max(
        date_cols, key=lambda name: dt.datetime.strptime(name, "%m/%d/%y")
    )
    source_totals_df = wide_df.selectExpr(f"bigint({quoted(latest_date_col)}) AS total")
    assert_checks_pass(
        latest_total=find_mismatched_totals(
            source_totals_df, _filter_latest_day(long_df, long_df), ["total"]
        )
    )
    return long_df


@job
def reshape_wide_feeds(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Unpivot wide CSV feeds (one column per date, one subfolder per metric) into daily totals per country.

    Fails if unpivoting changes the latest day's total.
    """

    def unpivot_metric(metric: str) -> DataFrame:
        return _unpivot_feed(
            read_as_text(spark, f"{folder}/{metric}", multiline=multiline)
        )

    return stack(
        "metric", dict(zip(METRICS, map_concurrently(spark, unpivot_metric, METRICS)))
    )


@job
def follow_case_reports(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally ingest new report files and return the updated daily new counts per province.

    The ``increments`` table and the ``checkpoint`` are persisted, so a later run with the same ``out_dir`` resumes.
    """
    writer = OutputWriter(spark, "follow_case_reports", out_dir)
    table = UpsertTable(
        spark, writer.path("increments"), INCREMENTS_SCHEMA, PROVINCE_DAY_KEYS
    )
    stream_df = read_file_stream(
        spark, folder, SCHEMAS["case_reports"], files_per_batch
    )
    reports_df = dated(stream_df).fillna("(all)", ["province"])
    run_available_now(
        stream_increments(
            reports_df,
            table,
            PROVINCE_KEYS,
            "report_day",
            "report_id",
            ["cases", "deaths"],
        ),
        writer.path("checkpoint"),
    )
    return table.read()


@job
def publish_closed_days(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    wait_days: int = 7,
    disorder_seconds: int = 0,
    files_per_batch: int | None = None,
    final: bool = False,
) -> DataFrame:
    """Ingest new report files and publish each province-day once, after its revision window closes.

    Returns the published days with their late report counts. Set ``final`` to end the feed and close all days.
    The ``published`` table is partitioned by ``kind``: closed days, late reports and unparseable reports.
    The table and the ``checkpoint`` are persisted, so a later run with the same ``out_dir`` resumes.
    """
    writer = OutputWriter(spark, "publish_closed_days", out_dir)
    cumulative_cols = ["cases", "deaths"]
    end_marker_df = spark.range(1, numPartitions=1).select(
        F.lit(END_OF_FEED).cast("timestamp_ntz").alias("received_at")
    )
    if not exists(spark, writer.path("ticks")):
        end_marker_df.limit(0).write.parquet(writer.path("ticks"))
    reports_df = read_file_stream(
        spark, folder, SCHEMAS["case_reports"], files_per_batch
    ).fillna("(all)", ["province"])
    ticks_df = read_file_stream(
        spark, writer.path("ticks"), "received_at timestamp_ntz"
    )
    feed_df = reports_df.withColumn(
        "report_day", parse_dates("report_date", DATE_FORMATS)
    ).unionByName(ticks_df, True)
    events_df = finalize_days(
        feed_df,
        PROVINCE_KEYS,
        "report_day",
        "received_at",
        "report_id",
        cumulative_cols,
        wait_days,
        disorder_seconds,
    )
    stream_writer = (
        events_df.writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", writer.path("published"))
    )
    run_available_now(stream_writer, writer.path("checkpoint"))
    if final:
        end_marker_df.write.parquet(writer.path("ticks"), mode="append")
        run_available_now(stream_writer, writer.path("checkpoint"))

    published_df = (
        spark.read.schema(events_df.schema)
        .parquet(writer.path("published"))
        .filter("kind != 'unreadable'")
    )
    value_cols = [
        "report_id",
        *cumulative_cols,
        *[f"new_{name}" for name in cumulative_cols],
    ]
    return published_df.groupBy(*PROVINCE_DAY_KEYS).agg(
        F.expr("coalesce(sum(timely_reports), 0) AS timely_reports"),
        F.expr("count_if(kind = 'late') AS late_reports"),
        *[
            F.expr(f"max(if(kind = 'closed', {name}, NULL)) AS {name}")
            for name in value_cols
        ],
    )

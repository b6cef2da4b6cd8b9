"""Quality control jobs for raw factory test rig logs."""

import re
from collections.abc import Callable, Iterator
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import first_match
from tallyworks.functions.dates import parse_timestamps
from tallyworks.functions.strings import (
    PLAIN_DECIMAL_PATTERN,
    blank_to_null,
    parse_number,
)
from tallyworks.jobs import job
from tallyworks.operators.aggregates import summarise
from tallyworks.operators.custom import expand_rows
from tallyworks.operators.joins import stack
from tallyworks.operators.quality import control_chart, control_limits, iqr_filter
from tallyworks.operators.ranking import sort_limit
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import ensure_parallelism
from tallyworks.sources.delimited import split_ragged
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.shards import exists
from tallyworks.sources.tables import SCHEMAS, load
from tallyworks.streaming.control import stream_control_chart
from tallyworks.streaming.runtime import (
    UpsertTable,
    read_file_stream,
    run_available_now,
)

TIME_FORMAT = "M/d/yyyy H:mm:ss"
LINE_KEYS = ("file_name", "line_no")
PRODUCT_DAY_KEYS = ("product_type", "test_day")
BREACHES_SCHEMA = "product_type string, window_start timestamp_ntz, readings bigint, below bigint, above bigint"

SWEEP_SCHEMA = "point int, serial string, frequency double, level double, status string"
# Number of fields preceding the sweep in a log line, and expected number of (frequency, level) pairs.
HEAD_FIELDS, SWEEP_POINTS = 6, 30
SWEEP_NUMBER_PATTERN = re.compile(r"-?[0-9]{1,15}(\.[0-9]+)?")


class LogLayout(NamedTuple):
    """1-based field positions in a log line."""

    product_type: int = 3
    tested_at: int = 6
    frequency: int = 65
    reading: int = 66


RIG_LAYOUT = LogLayout()


def parse_log(lines_df: DataFrame, layout: LogLayout = RIG_LAYOUT) -> DataFrame:
    """Parse ``raw_line`` into typed columns (null if invalid) and a ``status``: ``ok`` or the first failed check."""
    typed_df = split_ragged(lines_df, "raw_line", layout._asdict()).withColumns(
        {
            "product_type": blank_to_null("product_type"),
            "tested_at": parse_timestamps("tested_at", [TIME_FORMAT]),
            "frequency": parse_number("frequency", PLAIN_DECIMAL_PATTERN),
            "reading": parse_number("reading", PLAIN_DECIMAL_PATTERN),
        }
    )
    error_conditions = {
        "short": F.col("fields") < max(layout),
        "no_product": F.isnull("product_type"),
        "bad_time": F.isnull("tested_at"),
        "bad_value": F.isnull("reading"),
    }
    return typed_df.withColumns(
        {
            "status": first_match(error_conditions.items(), "ok"),
            "test_day": F.col("tested_at").cast("date"),
        }
    )


def _extract_valid_readings(lines_df: DataFrame) -> DataFrame:
    """Return the readings from valid log lines.

    Uses ``inline`` because predicate pushdown would move a plain filter below the parsing and split each line again.
    """
    reading = F.struct(*PRODUCT_DAY_KEYS, "tested_at", "reading")
    return parse_log(lines_df).select(
        *LINE_KEYS, F.inline(F.when(F.col("status") == "ok", F.array(reading)))
    )


@job
def qc_log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: LogLayout = RIG_LAYOUT,
) -> DataFrame:
    """Parse every log line into typed columns with a validation status.

    Writes ``readings`` (partitioned by product and day), ``rejected_lines`` and ``frequent_products``.
    """
    writer = OutputWriter(spark, "qc_log_ingest", out_dir)
    parsed_df = parse_log(load(spark, data_dir, "qc_log"), LogLayout(*layout))
    is_valid = F.col("status") == "ok"
    parsed_df = materialize(
        parsed_df.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
    )
    writer.table(
        "readings",
        parsed_df.filter(is_valid).drop("raw_line", "fields", "status"),
        partition_by=PRODUCT_DAY_KEYS,
    )
    product_counts_df = (
        parsed_df.groupBy("product_type").agg(F.count("*").alias("lines")).dropna()
    )
    writer.tables(
        rejected_lines=parsed_df.filter(~is_valid).select(
            *LINE_KEYS, "raw_line", "status"
        ),
        frequent_products=sort_limit(product_counts_df, ["-lines", "product_type"], 20),
    )
    return parsed_df.select(
        *LINE_KEYS,
        "fields",
        "product_type",
        F.col("tested_at").cast("string"),
        "frequency",
        "reading",
        "status",
    )


@job
def qc_control_chart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a control chart per product and day, excluding IQR outliers.

    Writes ``summary`` statistics from before and after outlier removal.
    """
    readings_df = materialize(_extract_valid_readings(load(spark, data_dir, "qc_log")))
    inliers_df = materialize(iqr_filter(readings_df, PRODUCT_DAY_KEYS, "reading"))
    stages_df = stack(
        "stage", {"all_readings": readings_df, "without_outliers": inliers_df}
    )
    summary_df = summarise(
        stages_df,
        ["stage", *PRODUCT_DAY_KEYS],
        ["reading"],
        ["count", "mean", "sd", "min", "max"],
    )
    OutputWriter(spark, "qc_control_chart", out_dir).tables(summary=summary_df)
    return control_chart(
        inliers_df, PRODUCT_DAY_KEYS, ["tested_at", *LINE_KEYS], "reading"
    ).drop("tested_at")


@job
def follow_rig_logs(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally ingest new log files and return the hourly counts of control limit breaches to date.

    The first run computes each product's ``limits`` from the existing files. These are persisted along with
    ``hourly_counts`` and the ``checkpoint``, so a later run with the same ``out_dir`` resumes.
    """
    writer = OutputWriter(spark, "follow_rig_logs", out_dir)
    schema = SCHEMAS["qc_log"]
    product_keys = ["product_type"]
    if not exists(spark, writer.path("limits/_SUCCESS")):
        history_df = materialize(
            _extract_valid_readings(spark.read.schema(schema).parquet(folder)).select(
                *product_keys, "reading"
            )
        )
        writer.tables(
            limits=control_limits(
                iqr_filter(history_df, product_keys, "reading"), product_keys, "reading"
            ).drop("centre")
        )
    limits_df = spark.read.parquet(writer.path("limits"))
    table = UpsertTable(
        spark,
        writer.path("hourly_counts"),
        BREACHES_SCHEMA,
        [*product_keys, "window_start"],
    )
    readings_df = _extract_valid_readings(
        read_file_stream(spark, folder, schema, files_per_batch)
    )
    run_available_now(
        stream_control_chart(
            readings_df, limits_df, table, product_keys, "tested_at", "reading"
        ),
        writer.path("checkpoint"),
    )
    return (
        table.read()
        .join(limits_df, product_keys, "left")
        .selectExpr(
            *product_keys,
            "date(window_start) AS test_day",
            "hour(window_start) AS test_hour",
            "readings",
            "below",
            "above",
            "lcl",
            "ucl",
        )
    )


def sweep_points(raw_line: str | None) -> Iterator[tuple]:
    """Yield a ``SWEEP_SCHEMA`` row for each (frequency, level) pair in a log line of any length."""
    fields = (raw_line or "").split(",")
    numbers = [
        float(field) if SWEEP_NUMBER_PATTERN.fullmatch(field) else None
        for field in fields[HEAD_FIELDS:]
    ]
    for point, pair in enumerate(zip_longest(numbers[::2], numbers[1::2]), 1):
        yield point, fields[0], *pair, (
            "extra" if point > SWEEP_POINTS else "bad" if None in pair else "ok"
        )


@job
def qc_sweep_expand(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[str], Iterator[tuple]] = sweep_points,
    schema: str = SWEEP_SCHEMA,
    keep_empty: bool = False,
) -> DataFrame:
    """Expand each log line into the rows yielded by ``function``, by default one per frequency sweep point."""
    lines_df = ensure_parallelism(load(spark, data_dir, "qc_log"), *LINE_KEYS)
    return expand_rows(lines_df, ["raw_line"], function, schema, keep_empty).drop(
        "raw_line"
    )

"""Jobs that publish area health indicators and compare areas and deprivation groups."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import job
from tallyworks.operators.joins import anti_join
from tallyworks.operators.population import (
    compare_to_benchmark,
    inequality_gaps,
    polarity_gap,
    polarity_score,
    suppress_small_cells,
)
from tallyworks.operators.quality import find_multi_source_keys
from tallyworks.operators.reshape import dedupe, derive
from tallyworks.operators.windows import Series
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.sources.delimited import read_csv_by_name
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.shards import exists, write_snapshot
from tallyworks.sources.tables import SCHEMAS, load

FILE_SCHEMA = SCHEMAS["area_indicators"].removesuffix(", file_name string")
LEGACY_FILE = "legacy_all.csv"
AREA_YEAR_KEYS = ("ind_id", "area_code", "data_year")
MEASURE_COLUMNS = ("numerator", "measure", "lowci", "upci")
EVERYONE, LEAST_DEPRIVED = "Total", "5"


def _deduplicate_indicators(df: DataFrame) -> DataFrame:
    """Deduplicate by indicator, area, year and quintile, keeping the row whose file name sorts first."""
    return dedupe(df, [*AREA_YEAR_KEYS, "quintile"], ["file_name"])


def publish_indicators(
    df: DataFrame, out_dir: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Publish current and legacy-only indicators with small counts suppressed.

    Any existing ``published`` table is first snapshotted to ``backups``, dated ``as_of`` (default: today). Also writes
    the ``in_several_files`` and ``without_settings`` data quality reports.
    """
    spark, df = df.sparkSession, materialize(df)
    current_df = df.filter(F.col("file_name") != LEGACY_FILE)
    legacy_only_df = anti_join(df, current_df, ["ind_id"])
    indicators_df = _deduplicate_indicators(
        current_df.unionByName(legacy_only_df)
    ).withColumnRenamed("rate", "measure")
    threshold = F.when(F.col("suppression") == "Y", F.col("suppress_less_than"))
    suppressed_df = materialize(
        suppress_small_cells(
            indicators_df, "numerator", threshold, "type_id", MEASURE_COLUMNS[1:]
        )
    )
    scored_df = polarity_score(
        suppressed_df,
        ["ind_id", "data_year", "area_type", "quintile"],
        "measure",
        "interpret",
    )
    rounded_df = derive(
        scored_df, across=MEASURE_COLUMNS, function=lambda column: F.bround(column, 2)
    )

    writer = OutputWriter(spark, "publish_indicators", out_dir)
    writer.tables(
        in_several_files=find_multi_source_keys(current_df, "ind_id", "file_name"),
        without_settings=suppressed_df.filter("interpret IS NULL OR type_id IS NULL")
        .select("ind_id")
        .distinct(),
    )
    if exists(spark, writer.path("published/_SUCCESS")):
        write_snapshot(
            spark.read.parquet(writer.path("published")),
            writer.path("backups"),
            as_of or dt.date.today(),
        )
    return writer.table(
        "published",
        rounded_df.select(
            *AREA_YEAR_KEYS, "quintile", "area_type", *MEASURE_COLUMNS, "score"
        ),
    )


@job
def publish_indicator_files(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    null: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Merge a folder of indicator CSV files, suppress small counts, and publish the result with a dated backup."""
    return publish_indicators(
        read_csv_by_name(spark, folder, FILE_SCHEMA, null=null, multiline=multiline),
        out_dir,
    )


@job
def indicator_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's rate with the national benchmark and its own first-year baseline."""
    indicators_df = _deduplicate_indicators(
        load(spark, data_dir, "area_indicators").filter(F.col("quintile") == EVERYONE)
    )
    national_df = (
        indicators_df.filter("area_type = 'Nation'")
        .groupBy("ind_id", "data_year")
        .agg(F.min_by("rate", "area_code").alias("national"))
    )
    with_baseline_df = indicators_df.withColumn(
        "baseline",
        F.first("rate").over(
            Series(["ind_id", "area_code"], "data_year", "rate").so_far
        ),
    )
    benchmark_cols = "national", "baseline"
    return join_group_summary(
        with_baseline_df, national_df, ["ind_id", "data_year"]
    ).select(
        *AREA_YEAR_KEYS,
        "rate",
        *benchmark_cols,
        *[
            compare_to_benchmark(name, "lowci", "upci", "interpret").alias(f"vs_{name}")
            for name in benchmark_cols
        ],
        polarity_gap("rate", "national", "interpret").alias("gap"),
    )


@job
def indicator_inequality_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate gap between each deprivation quintile and the least deprived quintile."""
    indicators_df = _deduplicate_indicators(
        load(spark, data_dir, "area_indicators")
    ).select(*AREA_YEAR_KEYS, "quintile", "rate")
    return inequality_gaps(
        materialize(indicators_df),
        AREA_YEAR_KEYS,
        "quintile",
        "rate",
        EVERYONE,
        LEAST_DEPRIVED,
    )

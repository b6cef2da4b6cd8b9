"""Spatial analysis of homes: proximity aggregates, tract joins and density clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import job
from tallyworks.jobs.housing.inputs import homes
from tallyworks.operators.models.density import dbscan
from tallyworks.operators.spatial import (
    bbox_join,
    box_sums,
    centroids,
    disc_sums,
    polygon_join,
)
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.sources.outputs import OutputWriter

# Coordinates are integers in units of 1e-5 degrees (about a metre) so that comparisons are exact.
UNITS_PER_DEGREE = 100_000
NEARBY_UNITS = 1_000


def load_projected_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all homes with planar coordinates ``x`` and ``y``, and ``price_per_sqft`` where the area is plausible."""
    return homes(spark, data_dir).selectExpr(
        "home_id",
        "neighborhood",
        "sale_price",
        f"bigint(round(lon * {UNITS_PER_DEGREE})) AS x",
        f"bigint(round(lat * {UNITS_PER_DEGREE})) AS y",
        "if(gr_liv_area > 10, sale_price / gr_liv_area, NULL) AS price_per_sqft",
    )


def load_geolocated_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from ``load_projected_homes`` that have both coordinates."""
    return load_projected_homes(spark, data_dir).dropna(subset=["x", "y"])


@job
def homes_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other homes in a bounding box around each home and compute their mean price per square foot."""
    measures = {
        "nearby": F.lit(1),
        "priced": F.isnotnull("sale_price").cast("int"),
        "rated": F.isnotnull("price_per_sqft").cast("int"),
        "rates": F.coalesce("price_per_sqft", F.lit(0.0)),
    }
    sums_df = box_sums(
        load_geolocated_homes(spark, data_dir).withColumns(measures),
        list(measures),
        NEARBY_UNITS,
    )
    neighbour_sums_df = sums_df.withColumns(
        {name: F.col(f"{name}_sum") - F.col(name) for name in measures}
    )
    return neighbour_sums_df.selectExpr(
        "home_id",
        "bigint(nearby) AS nearby",
        "bigint(priced) AS priced",
        "try_divide(rates, rated) AS mean_price_per_sqft",
    )


@job
def neighborhood_surroundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count homes in a bounding box around each neighbourhood's centroid, and how many belong to that neighbourhood."""
    homes_df = load_geolocated_homes(spark, data_dir)
    centroids_df = (
        homes_df.groupBy("neighborhood")
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
        .dropna()
    )
    point_counts_df = homes_df.groupBy(
        "x", "y", F.col("neighborhood").alias("own_name")
    ).count()
    return (
        bbox_join(centroids_df, point_counts_df, NEARBY_UNITS)
        .groupBy("neighborhood")
        .agg(
            F.sum("count").alias("homes"),
            F.expr("sum(if(own_name = neighborhood, count, 0))").alias("same_name"),
        )
    )


def locate_in_tracts(
    homes_df: DataFrame, tracts_df: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Join each home from ``load_projected_homes`` to every ``tract`` whose ``ring`` contains it.

    Unmatched homes get ``(none)``. Writes ``tract_prices`` with each tract's mean price per square foot.
    """
    matched_df = materialize(
        polygon_join(
            homes_df.select("home_id", "x", "y", "price_per_sqft"), tracts_df
        ).drop("x", "y")
    )
    prices_df = matched_df.groupBy("tract").agg(
        F.count("*").alias("homes"),
        F.avg("price_per_sqft").alias("mean_price_per_sqft"),
    )
    OutputWriter(homes_df.sparkSession, "locate_in_tracts", out_dir).tables(
        tract_prices=prices_df
    )
    return (
        homes_df.select("home_id")
        .join(matched_df.drop("price_per_sqft"), "home_id", "left")
        .fillna("(none)")
    )


@job
def homes_in_tracts(
    spark: SparkSession, data_dir: str, tracts_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the tracts containing each home, using a Parquet table of ``tract`` and ``ring`` in planar coordinates."""
    return locate_in_tracts(
        load_projected_homes(spark, data_dir), spark.read.parquet(tracts_dir), out_dir
    )


def join_by_centroid(tracts_df: DataFrame, neighborhoods_df: DataFrame) -> DataFrame:
    """Join each tract to every ``neighborhood`` containing its centroid, or ``(none)`` if there is no match.

    Both layers store their polygons in ``parts``. The result keeps the tract's other columns, replaces ``parts`` with
    the part count and adds ``area``.
    """
    centroids_df = materialize(
        centroids(tracts_df).withColumn("parts", F.size("parts"))
    )
    matched_df = polygon_join(
        centroids_df.select("x", "y").distinct(),
        neighborhoods_df.select("neighborhood", "parts"),
    )
    joined_df = join_group_summary(centroids_df, matched_df, ["x", "y"]).fillna(
        "(none)", ["neighborhood"]
    )
    return joined_df.selectExpr(
        *tracts_df.drop("parts").columns,
        "neighborhood",
        "parts",
        "area",
        "x AS centroid_x",
        "y AS centroid_y",
    )


@job
def tracts_in_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place the polygons of ``tracts.parquet`` in those of ``neighborhoods.parquet`` that hold their centroids."""
    layers = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("tracts", "neighborhoods")
    )
    return join_by_centroid(*layers)


@job
def homes_density_clusters(
    spark: SparkSession, data_dir: str, radius: int = 300, min_homes: int = 5
) -> DataFrame:
    """Cluster homes by location with DBSCAN. Noise points get cluster -1."""
    points_df = materialize(
        load_geolocated_homes(spark, data_dir).selectExpr(
            "home_id", "x", "y", "1 AS homes"
        )
    )
    clustered_df = dbscan(
        points_df, "home_id", [F.col("x"), F.col("y")], radius, min_homes
    ).select("home_id", "core", "cluster")
    return (
        disc_sums(points_df, ["homes"], radius)
        .join(clustered_df, "home_id")
        .selectExpr(
            "home_id",
            "bigint(homes_sum) AS close_homes",
            "core",
            "coalesce(cluster, -1) AS cluster",
        )
    )

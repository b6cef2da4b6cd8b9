"""Feature engineering for housing models. Transformations are fitted on homes that have a sale price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numeric import logit, positive
from tallyworks.functions.strings import normalise_category
from tallyworks.jobs import job
from tallyworks.jobs.housing.inputs import (
    CORE_ATTRIBUTES,
    GRADES,
    VALID_FRONTAGE_SQL,
    homes,
)
from tallyworks.operators.aggregates import quantiles
from tallyworks.operators.features.cleaning import Derive, Impute
from tallyworks.operators.features.encodings import (
    HashEncode,
    LabelEncode,
    LumpRare,
    MultiHot,
    TargetEncode,
    target_encode_out_of_fold,
)
from tallyworks.operators.features.imputation import impute_knn, impute_predicted
from tallyworks.operators.features.recipe import Recipe
from tallyworks.operators.features.transforms import (
    Interactions,
    LogSkewed,
    Scale,
    SplineBasis,
    YeoJohnson,
)
from tallyworks.operators.models.learners import random_forest
from tallyworks.operators.models.sampling import assign_cv_folds
from tallyworks.operators.ranking import rank_rows
from tallyworks.operators.reshape import derive
from tallyworks.sources.outputs import OutputWriter

AMENITIES = ("deck", "fence", "fireplace")
AREAS = ("lot_area", "gr_liv_area", "first_flr_sf")


@job
def house_feature_prep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing values, encode grades and amenities, and scale numeric features, log-transforming skewed ones.

    Saves the fitted ``recipe``.
    """
    numeric_cols = ["lot_area", "gr_liv_area", "overall_cond"]
    recipe = Recipe(
        ["lot_frontage", "pool_qc", "kitchen_qual", "amenities", *numeric_cols],
        [
            Derive({"lot_frontage": VALID_FRONTAGE_SQL}),
            Impute(["lot_frontage"], "median", by="neighborhood"),
            Impute(["kitchen_qual"], "mode"),
            LabelEncode(["pool_qc", "kitchen_qual"], GRADES),
            MultiHot("amenities", AMENITIES),
            LogSkewed(numeric_cols),
            Scale(numeric_cols, if_constant=None),
        ],
    )
    homes_df = homes(spark, data_dir)
    fitted_recipe = recipe.fit(homes_df.filter("sale_price IS NOT NULL"))
    fitted_recipe.save(
        spark, OutputWriter(spark, "house_feature_prep", out_dir).path("recipe")
    )
    return fitted_recipe.transform(homes_df).selectExpr(
        "home_id",
        "lot_frontage AS frontage",
        "pool_qc AS pool_grade",
        "kitchen_qual AS kitchen_grade",
        *[f"has_{amenity} = 1 AS has_{amenity}" for amenity in AMENITIES],
        *[f"{name} AS z_{name}" for name in numeric_cols],
    )


@job
def house_nonlinear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Yeo-Johnson, spline and overall quality interaction terms per home and area feature (in thousands)."""
    in_thousands = Derive({name: f"{name} / 1000" for name in AREAS})
    steps = [
        in_thousands,
        SplineBasis(AREAS),
        Interactions(AREAS, ["overall_qual"]),
        YeoJohnson(AREAS),
    ]
    homes_df = homes(spark, data_dir)
    fitted_recipe = Recipe([*AREAS, "overall_qual"], steps).fit(
        homes_df.filter("sale_price IS NOT NULL")
    )
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(power).cast("double").alias("power"),
            F.col(name).alias("transformed"),
            *[
                F.col(f"{name}_spline_{index}").alias(f"spline_{index}")
                for index in (1, 2)
            ],
            F.col(f"{name}:overall_qual").alias("by_quality"),
        )
        for name, power in fitted_recipe.steps[-1].learned.items()
    ]
    return fitted_recipe.transform(homes_df).select(
        "home_id", F.inline(F.array(*feature_structs))
    )


@job
def neighborhood_encodings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise neighbourhood names and apply label, rare-category, hash and smoothed target encoding.

    The target is whether a home sold above the median price. Writes ``encoded_homes`` and the fitted ``recipe``, which
    falls back to the overall rate for unseen categories.
    """
    writer = OutputWriter(spark, "neighborhood_encodings", out_dir)
    homes_df = homes(spark, data_dir).drop("y")
    median_price = quantiles(homes_df, [], "sale_price", {"median": 0.5}).first().median
    homes_df = homes_df.withColumns(
        {
            "level": normalise_category("neighborhood"),
            "dear": F.col("sale_price") > F.lit(median_price),
        }
    )
    steps = [
        Derive({"pooled": "level"}),
        LumpRare(["pooled"]),
        TargetEncode("level", "dear"),
        HashEncode(["level"]),
    ]
    fitted_recipe = Recipe(["level"], steps).fit(homes_df)
    fitted_recipe.save(spark, writer.path("recipe"))

    counts_df = homes_df.groupBy("level").agg(
        F.count("*").alias("homes"),
        F.count("dear").alias("labelled"),
        F.count_if("dear").alias("dear"),
    )
    encodings_df = writer.table(
        "levels",
        fitted_recipe.transform(rank_rows(counts_df, [], ["level"], "first")).select(
            "level",
            "homes",
            (F.col("rank") - 1).alias("code"),
            "pooled",
            "labelled",
            "dear",
            F.col("level_rate").alias("shrunk_rate"),
            logit("level_rate").alias("log_odds"),
            F.col("level_bucket").alias("bucket"),
            F.col("level_sign").alias("sign"),
        ),
    )
    writer.tables(
        encoded_homes=homes_df.join(
            encodings_df.drop("homes", "labelled", "dear"), "level"
        )
    )
    return encodings_df


@job
def house_neighbour_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lot frontage and sale price from the five nearest neighbours by size, quality and age."""
    target_cols = ["lot_frontage", "sale_price"]
    homes_df = derive(homes(spark, data_dir), across=target_cols, function=positive)
    return impute_knn(
        homes_df,
        "home_id",
        target_cols,
        ["lot_area", "gr_liv_area", "overall_qual", "year_built"],
    )


@job
def house_frontage_bagging(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return each home's lot frontage, imputing missing values with bagged trees trained on the core attributes."""
    homes_df = homes(spark, data_dir).selectExpr(
        "home_id", *CORE_ATTRIBUTES, f"{VALID_FRONTAGE_SQL} AS frontage"
    )
    flagged_df = homes_df.withColumn("estimated", F.isnull("frontage"))
    learner = random_forest("regress", trees=25, mtry="all", min_leaf=5, seed=seed)
    return impute_predicted(
        flagged_df, "home_id", "frontage", Recipe(CORE_ATTRIBUTES), learner
    ).drop(*CORE_ATTRIBUTES)


@job
def neighborhood_price_levels(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Target-encode each home's neighbourhood as a smoothed mean log price, computed out of fold to avoid leakage."""
    homes_df = homes(spark, data_dir).select(
        "home_id", "y", normalise_category("neighborhood").alias("level")
    )
    return target_encode_out_of_fold(
        assign_cv_folds(homes_df, "home_id", 5, seed=seed), "level", "y", "fold"
    ).drop("y")

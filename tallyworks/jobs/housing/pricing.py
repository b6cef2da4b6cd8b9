"""Home price prediction with blended and stacked ensembles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import job
from tallyworks.jobs.housing.features import AMENITIES, AREAS
from tallyworks.jobs.housing.inputs import (
    ATTRIBUTES,
    GRADES,
    VALID_FRONTAGE_SQL,
    homes,
    load_sold_homes,
)
from tallyworks.jobs.housing.statistics import PENALTIES, random_fold
from tallyworks.operators.features.cleaning import Derive, Impute
from tallyworks.operators.features.encodings import (
    LabelEncode,
    MultiHot,
    OneHot,
    target_encode_out_of_fold,
)
from tallyworks.operators.features.recipe import Recipe, ColumnSelector
from tallyworks.operators.features.transforms import LogSkewed, Scale
from tallyworks.operators.models.comparison import RMSE, Study, stack_models
from tallyworks.operators.models.folded import FoldedMoments
from tallyworks.operators.models.learners import boosted_trees, random_forest
from tallyworks.operators.models.metrics import regression_metrics
from tallyworks.operators.models.penalised import (
    select_best_penalty,
    elastic_net_fitter,
)
from tallyworks.operators.models.sampling import (
    assign_cv_folds,
    split_labelled,
    stratified_split,
)
from tallyworks.operators.models.subsets import hinge_regression, hinge_terms
from tallyworks.operators.models.training import train
from tallyworks.operators.reshape import pivot_longer
from tallyworks.plans.bounded import create_local_dataframe
from tallyworks.plans.lineage import materialize
from tallyworks.sources.delimited import write_delimited
from tallyworks.sources.outputs import OutputWriter

SPLIT_FRACTIONS = {"train": 0.8, "test": 0.2}
MIN_CATEGORY_HOMES = 10
PRICING_STEPS = (
    Derive({"lot_frontage": VALID_FRONTAGE_SQL}),
    LabelEncode(["exter_qual", "kitchen_qual", "pool_qc"], GRADES),
    MultiHot("amenities", AMENITIES),
    Impute(ColumnSelector.NUMERIC, "mean", fallback=0),
    LogSkewed([*AREAS, "lot_frontage", "total_bsmt_sf", "garage_area"]),
    Scale(),
    OneHot(min_count=MIN_CATEGORY_HOMES),
)


def _target_encode_neighborhood(df: DataFrame) -> DataFrame:
    """Replace the neighbourhood with its out-of-fold mean log price. Rows with a null ``fold`` do not affect the means.

    Neighbourhood cardinality grows with the data, so one-hot encoding would not scale.
    """
    normalised_df = df.withColumns(
        {
            "neighborhood": F.expr("lower(replace(neighborhood, ' ', ''))"),
            "taught": F.when(F.isnotnull("fold"), F.col("y")),
        }
    )
    encoded_df = target_encode_out_of_fold(
        normalised_df,
        "neighborhood",
        "taught",
        "fold",
        prior=5,
        min_count=MIN_CATEGORY_HOMES,
    )
    return encoded_df.drop("neighborhood", "taught")


@job
def house_price_blend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Predict each home's price with a 2:1 blend of lasso and boosted trees, both trained on log prices.

    Boosting uses early stopping on a validation set held out from the training data. Writes its ``convergence``, the
    ``prices``, the ``test_errors`` of both models and the blend, and the ``unpriced_homes`` as CSV.
    """
    writer = OutputWriter(spark, "house_price_blend", out_dir)
    is_training = F.col("split") == "train"
    homes_df = split_labelled(
        homes(spark, data_dir),
        "home_id",
        F.when(F.isnotnull("y"), True),
        SPLIT_FRACTIONS,
        seed,
    )
    homes_df = materialize(
        _target_encode_neighborhood(
            homes_df.withColumn("fold", F.when(is_training, random_fold(seed)))
        )
    )
    feature_cols = homes_df.drop("home_id", "sale_price", "y", "split", "fold").columns
    fitted_recipe = Recipe(feature_cols, PRICING_STEPS).fit(
        homes_df.filter(is_training)
    )
    features_df = materialize(fitted_recipe.transform(homes_df))

    fold_moments = FoldedMoments.gather(
        features_df.filter(is_training), "y", fitted_recipe.predictors, F.col("fold")
    )
    lasso_prediction = fold_moments.prediction(
        elastic_net_fitter([select_best_penalty(fold_moments, PENALTIES, mix=1)], mix=1)
    )
    learner = boosted_trees("regress", trees, depth=3, rate=0.05, seed=seed)
    boosted_model = train(
        features_df.filter(is_training),
        ["home_id"],
        "y",
        Recipe(fitted_recipe.predictors),
        learner,
    )
    prices_df = writer.table(
        "prices",
        boosted_model.predict(features_df)
        .withColumn("lasso_price", F.exp(lasso_prediction))
        .selectExpr(
            "home_id",
            "sale_price",
            "split",
            "lasso_price",
            "exp(prediction) AS boosted_price",
            "(2 * lasso_price + boosted_price) / 3 AS price",
        ),
    )

    test_predictions_df = pivot_longer(
        prices_df.filter("split = 'test'"),
        ["sale_price"],
        prices_df.columns[-3:],
        "model",
        "estimate",
    )
    metrics_df = regression_metrics(
        test_predictions_df, ["model"], F.log("sale_price"), F.log("estimate")
    )
    writer.tables(
        test_errors=metrics_df, convergence=boosted_model.progress.table(spark)
    )
    write_delimited(
        prices_df.filter("split = 'score'"),
        writer.path("unpriced_homes"),
        headers={"home_id": "Id", "price": "SalePrice"},
    )
    return prices_df


@job
def house_stacked_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Stack elastic net, hinge regression and random forest models of log price using out-of-fold predictions.

    Writes the selected ``hinge_terms`` and the ``stacking_weights``.
    """
    split_df = stratified_split(
        load_sold_homes(spark, data_dir).select("home_id", "y", *ATTRIBUTES),
        "home_id",
        SPLIT_FRACTIONS,
        seed=seed,
    )
    is_training = F.col("split") == "train"
    homes_df = materialize(
        assign_cv_folds(split_df, "home_id", 5, ["split"], seed=seed).withColumn(
            "fold", F.when(is_training, F.col("fold"))
        )
    )
    train_df = homes_df.filter(is_training)

    # Log-transform areas for the linear models so that very large lots do not produce extreme predictions.
    log_features = {
        f"log_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in AREAS
    }
    feature_cols = [f"log_{name}" if name in AREAS else name for name in ATTRIBUTES]
    log_train_df = train_df.withColumns(log_features)
    linear_moments = FoldedMoments.gather(
        log_train_df, "y", feature_cols, F.col("fold")
    )
    hinge_moments = FoldedMoments.gather(
        log_train_df, "y", hinge_terms(log_train_df, feature_cols), F.col("fold")
    )
    forest = random_forest("regress", trees=20, depth=8, mtry=4, min_leaf=3, seed=seed)
    forest_predictions_df = Study(
        train_df, ["home_id"], "y", Recipe(ATTRIBUTES), RMSE
    ).out_of_fold(forest, homes_df, "forest")
    base_predictions_df = (
        materialize(forest_predictions_df)
        .withColumns(log_features)
        .select(
            "home_id",
            "y",
            "split",
            linear_moments.out_of_fold(elastic_net_fitter([0.001], mix=0.5)).alias(
                "linear"
            ),
            hinge_moments.out_of_fold(hinge_regression()).alias("hinge"),
            "forest",
        )
    )
    stacked_df, meta_model = stack_models(
        materialize(base_predictions_df),
        "y",
        ["linear", "hinge", "forest"],
        is_training,
    )
    slopes_df = create_local_dataframe(
        spark,
        zip(hinge_moments.terms, hinge_regression()(hinge_moments.without())[0]),
        "term string, slope double",
    )
    OutputWriter(spark, "house_stacked_models", out_dir).tables(
        hinge_terms=slopes_df.filter("slope != 0"),
        stacking_weights=meta_model.coefficients(),
    )
    return stacked_df

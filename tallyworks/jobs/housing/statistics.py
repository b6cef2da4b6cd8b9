"""Statistical tests and linear models for home sale prices."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.draws import choice
from tallyworks.jobs import job
from tallyworks.jobs.housing.inputs import (
    ATTRIBUTES,
    CORE_ATTRIBUTES,
    homes,
    load_sold_homes,
)
from tallyworks.operators.features.recipe import Recipe
from tallyworks.operators.features.transforms import Interactions, Scale
from tallyworks.operators.inference import normality
from tallyworks.operators.inference.anova import (
    anova_oneway,
    anova_twoway,
    group_moments,
    kruskal_test,
    levene_test,
)
from tallyworks.operators.inference.linear import (
    fit_linear_model,
    regression_diagnostics,
)
from tallyworks.operators.joins import semi_join, stack
from tallyworks.operators.models.folded import FoldedMoments
from tallyworks.operators.models.penalised import component_regression, elastic_net
from tallyworks.operators.models.subsets import (
    backward_elimination,
    screen_terms,
    stepwise_selection,
)
from tallyworks.plans.parallel import map_concurrently
from tallyworks.sources.outputs import OutputWriter

L1_RATIOS = {"ridge": 0.0, "elastic": 0.5, "lasso": 1.0}
PENALTIES = tuple(10 ** (-step / 5) for step in range(21))


def random_fold(seed: int = 0) -> Column:
    """Randomly assign each home to one of five cross-validation folds."""
    return choice(5, f"{seed}/fold", "home_id")


@job
def oneway_group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sale prices across building types using ANOVA, Welch, Levene and Kruskal-Wallis tests."""
    prices = homes(spark, data_dir).select("bldg_type", "sale_price").dropna()
    eligible_types = group_moments(prices, [], "sale_price", ["bldg_type"]).filter(
        "n > 1"
    )
    samples = semi_join(prices, eligible_types, ["bldg_type"])
    tests = {
        "anova": anova_oneway,
        "welch": partial(anova_oneway, equal_var=False),
        "levene": levene_test,
        "kruskal": kruskal_test,
    }
    results = map_concurrently(
        spark, lambda test: test(samples, [], "sale_price", "bldg_type"), tests.values()
    )
    return stack("test", dict(zip(tests, results)))


@job
def twoway_anova(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a two-way ANOVA of log price on building type, central air and their interaction.

    Writes summary statistics for each factor combination to ``cells``.
    """
    factors = "bldg_type", "central_air"
    cell_stats = group_moments(load_sold_homes(spark, data_dir), [], "y", factors)
    OutputWriter(spark, "twoway_anova", out_dir).tables(
        cells=cell_stats.selectExpr(*factors, "n", "mean", "sqrt(variance) AS sd")
    )
    return anova_twoway(cell_stats, [], *factors)


@job
def normality_tests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test log prices for normality within each building type.

    Writes ``tests`` (including p-values) and ``quantile_points``.
    """
    writer = OutputWriter(spark, "normality_tests", out_dir)
    result = normality.normality_tests(
        load_sold_homes(spark, data_dir), ["bldg_type"], "y", min_size=12
    )
    writer.tables(quantile_points=result.quantile_points)
    return writer.table("tests", result.tests).select(
        [c for c in result.tests.columns if not c.startswith("p_")]
    )


@job
def house_linear_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and summarise a linear model of log price. Writes ``predictions`` with intervals for all homes."""
    model = fit_linear_model(load_sold_homes(spark, data_dir), "y", CORE_ATTRIBUTES)
    predictions = model.predict(homes(spark, data_dir)).select(
        "home_id", "fitted", "lower", "upper", "residual"
    )
    OutputWriter(spark, "house_linear_model", out_dir).tables(predictions=predictions)
    return model.coefficients()


@job
def house_regression_diagnostics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the assumptions of the linear price model. Writes ``diagnostics`` with p-values and flags."""
    sold_homes = load_sold_homes(spark, data_dir)
    diagnostics = regression_diagnostics(
        sold_homes, fit_linear_model(sold_homes, "y", CORE_ATTRIBUTES), "home_id"
    )
    OutputWriter(spark, "house_regression_diagnostics", out_dir).tables(
        diagnostics=diagnostics
    )
    return diagnostics.select("measure", "statistic")


@job
def house_elastic_net_path(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the ridge, elastic-net and lasso regularisation paths for log price.

    Writes the cross-validation errors to ``cross_validation``.
    """
    fold_moments = FoldedMoments.gather(
        load_sold_homes(spark, data_dir), "y", ATTRIBUTES, random_fold()
    )
    path = elastic_net(fold_moments, L1_RATIOS, PENALTIES)
    OutputWriter(spark, "house_elastic_net_path", out_dir).tables(
        cross_validation=path.errors
    )
    return path.coefficients


@job
def house_component_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare principal component and partial least squares regression, holding out home IDs divisible by five."""
    fold_moments = FoldedMoments.gather(
        load_sold_homes(spark, data_dir), "y", ATTRIBUTES, F.pmod("home_id", F.lit(5))
    )
    return component_regression(fold_moments, test_fold=0)


def _compute_candidate_moments(spark: SparkSession, data_dir: str) -> FoldedMoments:
    """Compute per-fold moments of the centred features and their pairwise interactions."""
    sold_homes = load_sold_homes(spark, data_dir)
    fitted_recipe = Recipe(ATTRIBUTES, [Scale(method="center"), Interactions()]).fit(
        sold_homes
    )
    return FoldedMoments.gather(
        fitted_recipe.transform(sold_homes),
        "y",
        fitted_recipe.predictors,
        random_fold(),
    )


@job
def house_stepwise_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stepwise AIC selection over the price model's features and interactions, and return the steps."""
    return stepwise_selection(_compute_candidate_moments(spark, data_dir))


@job
def house_backward_elimination(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = range(1, 10)
) -> DataFrame:
    """Run backward elimination and return the selected features and cross-validation error for each subset size."""
    return backward_elimination(
        FoldedMoments.gather(
            load_sold_homes(spark, data_dir), "y", ATTRIBUTES, random_fold()
        ),
        sizes,
    )


@job
def house_interaction_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each pairwise interaction improves on the main-effects price model."""
    return screen_terms(_compute_candidate_moments(spark, data_dir), ATTRIBUTES)

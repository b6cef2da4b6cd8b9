"""Ordinary least squares with standard errors, prediction intervals and residual diagnostics."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import linear_sql, sql_literal
from tallyworks.functions.distributions import (
    chi_square_tail,
    critical_value,
    normal_two_sided,
    clamp_p_value,
    t_two_sided,
)
from tallyworks.plans.bounded import create_local_dataframe
from tallyworks.plans.moments import (
    LeastSquares,
    Moments,
    Terms,
    gather_moments,
    normalise_terms,
)
from tallyworks.plans.scan import Scan

RESPONSE = "_response"
MAX_VIF = 5
# A fit is treated as exact if its unexplained variance ratio is below this; the residuals are just rounding error.
EXACT_FIT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A least-squares fit and the moments it was computed from."""

    spark: SparkSession
    response: str
    terms: dict[str, str]
    moments: Moments
    fit: LeastSquares

    @property
    def residual_df(self) -> int:
        """Residual degrees of freedom: the row count minus the number of coefficients."""
        return self.moments.n - len(self.terms) - 1

    @property
    def sigma(self) -> float:
        """The residual standard error, or NaN if the fit is rank-deficient or has no residual degrees of freedom."""
        is_estimable = self.fit.rank == len(self.terms) and self.residual_df > 0
        return np.sqrt(self.fit.rss / self.residual_df) if is_estimable else np.nan

    @property
    def fitted_sql(self) -> str:
        """The SQL expression for the fitted value."""
        return linear_sql(
            list(self.terms.values()), self.fit.slopes, self.fit.intercept
        )

    def coefficients(self, level: float = 0.95) -> DataFrame:
        """Return each term's estimate, t-test and confidence interval, along with goodness-of-fit statistics.

        All statistics except ``n`` are null when ``sigma`` is NaN.
        """
        n = self.moments.n
        names = ["intercept", *self.terms]
        stats = np.full((len(names), 9), np.nan)
        if not np.isnan(self.sigma):
            means = self.moments.means(list(self.terms))
            estimates = np.append(self.fit.intercept, self.fit.slopes)
            std_errors = self.sigma * np.sqrt(
                np.append(
                    1 / n + means @ self.fit.inverse @ means, np.diag(self.fit.inverse)
                )
            )
            t = estimates / np.where(std_errors > 0, std_errors, np.nan)
            p = [clamp_p_value(t_two_sided(value, self.residual_df)) for value in t]
            margins = (
                critical_value(t_two_sided, 1 - level, self.residual_df) * std_errors
            )
            stats[:, :6] = np.column_stack(
                [estimates, std_errors, t, p, estimates - margins, estimates + margins]
            )
            stats[:, 6:] = (
                self.fit.r_squared,
                1 - (1 - self.fit.r_squared) * (n - 1) / self.residual_df,
                self.sigma,
            )
        schema = """term string, estimate double, std_error double, t_value double, p_value double, ci_low double,
                    ci_high double, n bigint, r_squared double, adj_r_squared double, sigma double"""
        return create_local_dataframe(
            self.spark,
            [(name, *row[:6], n, *row[6:]) for name, row in zip(names, stats)],
            schema,
        )

    def predict(self, df: DataFrame, level: float = 0.95) -> DataFrame:
        """Add ``fitted``, the prediction interval (``lower``, ``upper``) and ``residual`` (null if the response is)."""
        means = self.moments.means(list(self.terms))
        centred = [
            f"({expr}) - {sql_literal(mean)}"
            for expr, mean in zip(self.terms.values(), means)
        ]
        leverage = " + ".join(
            f"({x}) * ({linear_sql(centred, row)})"
            for x, row in zip(centred, self.fit.inverse)
        )
        scale = self.sigma * critical_value(t_two_sided, 1 - level, self.residual_df)
        margin = F.expr(
            f"{sql_literal(scale)} * sqrt({sql_literal(1 + 1 / max(self.moments.n, 1))} + {leverage})"
        )
        fitted = F.col("fitted")
        return (
            df.withColumns({"fitted": F.expr(self.fitted_sql), "_margin": margin})
            .withColumns(
                {"lower": fitted - F.col("_margin"), "upper": fitted + F.col("_margin")}
            )
            .withColumn("residual", F.expr(self.response) - fitted)
            .drop("_margin")
        )


def fit_linear_model(df: DataFrame, response: str, terms: Terms) -> LinearModel:
    """Regress ``response``, a column name or SQL expression, on an intercept and ``terms`` in one pass.

    Rows with missing values are excluded.
    """
    terms = normalise_terms(terms)
    moments = gather_moments(df, {**terms, RESPONSE: response})
    return LinearModel(
        df.sparkSession,
        response,
        terms,
        moments,
        moments.regress(RESPONSE, list(terms)),
    )


def _variance_inflation_factor(
    moments: Moments, name: str, predictors: list[str]
) -> float:
    unexplained_ratio = (
        1
        - moments.regress(
            name, [other for other in predictors if other != name]
        ).r_squared
    )
    return 1 / unexplained_ratio if unexplained_ratio > EXACT_FIT_TOLERANCE else np.nan


def _residual_checks(
    moments: Moments, predictors: list[str], rank: int
) -> dict[str, tuple[float, float]]:
    """Compute each diagnostic's statistic and p-value from the moments of the residuals and derived columns."""
    n, rss = moments.n, moments.product("_e", "_e")
    variance = rss / n
    variance_fit = moments.regress("_e2", ["_fitted"])
    chi_square_tests = {
        "breusch_pagan": (n * moments.regress("_e2", predictors).r_squared, rank),
        "variance_score": ((variance_fit.tss - variance_fit.rss) / variance**2 / 2, 1),
        "breusch_godfrey": (
            n * moments.regress("_e", [*predictors, "_previous"]).r_squared,
            1,
        ),
        "curvature": (
            n * moments.regress("_e", [*predictors, "_fitted2"]).r_squared,
            1,
        ),
    }
    # Asymptotically normal under the null hypothesis. Each entry is (statistic, mean, n * variance).
    z_tests = {
        "durbin_watson": (n * moments.means(["_step2"])[0] / rss, 2, 4),
        "skewness": (moments.product("_e", "_e2") / n / variance**1.5, 0, 6),
        "kurtosis": (moments.product("_e2", "_e2") / n / variance**2 + 1, 3, 24),
    }
    checks = {
        name: (value, chi_square_tail(value, dof))
        for name, (value, dof) in chi_square_tests.items()
    }
    for name, (value, mean, asymptotic_variance) in z_tests.items():
        checks[name] = value, normal_two_sided(
            (value - mean) * np.sqrt(n / asymptotic_variance)
        )
    return checks


def regression_diagnostics(
    df: DataFrame, model: LinearModel, order_by: str
) -> DataFrame:
    """Run diagnostics on a model's training data, sorting the residuals by ``order_by``, which must be unique.

    Returns one row per ``measure``: each term's variance inflation factor (VIF), and tests for heteroscedasticity,
    autocorrelation, curvature, skewness and kurtosis. ``flagged`` marks a VIF that is above 5 or undefined, or a
    p-value below 0.05.
    """
    predictors = list(model.terms)
    fitted_sql = model.fitted_sql
    residuals = df.selectExpr(
        f"{order_by} AS _order",
        *[f"{expr} AS `{name}`" for name, expr in model.terms.items()],
        f"{fitted_sql} - {sql_literal(model.moments.means([RESPONSE])[0])} AS _fitted",
        f"({model.response}) - ({fitted_sql}) AS _e",
    ).dropna()
    derived_terms = {
        **normalise_terms([*predictors, "_e", "_fitted"]),
        "_e2": "_e * _e",
        "_fitted2": "_fitted * _fitted",
        "_previous": "coalesce(_previous, 0)",
        "_step2": "coalesce(pow(_e - _previous, 2), 0)",
    }
    moments = gather_moments(
        Scan.over(residuals, [], ["_order"]).lagged("_e", "_previous").result(),
        derived_terms,
    )
    with np.errstate(all="ignore"):
        checks = _residual_checks(moments, predictors, model.fit.rank)
    if not model.fit.rss > EXACT_FIT_TOLERANCE * model.fit.tss:
        checks = dict.fromkeys(checks, (np.nan, np.nan))

    vifs = {
        f"vif_{name}": _variance_inflation_factor(model.moments, name, predictors)
        for name in predictors
    }
    rows = [(name, value, np.nan, not value <= MAX_VIF) for name, value in vifs.items()]
    rows += [
        (name, value, clamp_p_value(p), bool(p < 0.05))
        for name, (value, p) in checks.items()
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "measure string, statistic double, p_value double, flagged boolean",
    )

"""Feature selection for linear models: screening, stepwise selection, backward elimination and hinge regression.

All methods use moments computed in a single pass, so evaluating another subset does not rescan the data.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyworks.functions.columns import quoted, sql_literal
from tallyworks.functions.distributions import f_tail, clamp_p_value
from tallyworks.operators.features.recipe import Training
from tallyworks.operators.inference.linear import EXACT_FIT_TOLERANCE, RESPONSE
from tallyworks.operators.models.folded import Fitter, FoldedMoments, term_names
from tallyworks.plans.bounded import create_local_dataframe
from tallyworks.plans.moments import Moments

# A step must reduce the criterion by more than this value. Candidates within this tolerance are treated as ties.
MIN_GAIN = 1e-6


class _SelectionStep(NamedTuple):
    criterion: float
    action: str
    term: str
    chosen: frozenset[str]


def _slopes(moments: Moments, selected: frozenset[str]) -> np.ndarray:
    slopes_by_term = dict(
        zip(sorted(selected), moments.regress(RESPONSE, sorted(selected)).slopes)
    )
    return np.array([slopes_by_term.get(name, 0.0) for name in term_names(moments)])


def _iter_selection_steps(
    moments: Moments, penalty: float, max_terms: float = np.inf
) -> Iterator[_SelectionStep]:
    """Starting from the intercept, greedily add or drop terms to reduce ``n ln(rss / n) + penalty * coefficients``."""

    def compute_criterion(selected: frozenset[str]) -> float:
        fit = moments.regress(RESPONSE, sorted(selected))
        deviance = (
            moments.n * np.log(max(fit.rss, EXACT_FIT_TOLERANCE * fit.tss) / moments.n)
            if fit.tss
            else np.nan
        )
        return deviance + penalty * (len(selected) + 1)

    current = _SelectionStep(
        compute_criterion(frozenset()), "start", "intercept", frozenset()
    )
    while current:
        yield current
        subsets = {
            term: current.chosen ^ {term} for term in sorted(term_names(moments))
        }
        candidates = [
            _SelectionStep(
                compute_criterion(selected),
                "add" if term in selected else "drop",
                term,
                selected,
            )
            for term, selected in subsets.items()
            if len(selected) <= max_terms
        ]
        improving = [
            step for step in candidates if step.criterion < current.criterion - MIN_GAIN
        ]
        current = next(
            (
                step
                for step in improving
                if step.criterion < min(improving).criterion + MIN_GAIN
            ),
            None,
        )


def stepwise_selection(folds: FoldedMoments, criterion: str = "aic") -> DataFrame:
    """Run bidirectional selection and return the action, term, model size and ``aic`` or ``bic`` of each ``step``."""
    moments = folds.without()
    steps = _iter_selection_steps(
        moments, {"aic": 2, "bic": np.log(max(moments.n, 1))}[criterion]
    )
    rows = [
        (index, step.action, step.term, len(step.chosen), step.criterion)
        for index, step in enumerate(steps)
    ]
    return create_local_dataframe(
        folds.spark,
        rows,
        f"step int, action string, term string, terms int, {criterion} double",
    )


def _eliminate_terms(moments: Moments, sizes: Sequence[int]) -> list[frozenset[str]]:
    selected = frozenset(term_names(moments))
    terms_by_size = {len(selected): selected}
    while len(selected) > min(sizes):
        candidates = [selected - {term} for term in sorted(selected)]
        selected = min(
            candidates, key=lambda subset: moments.regress(RESPONSE, sorted(subset)).rss
        )
        terms_by_size[len(selected)] = selected
    return [terms_by_size[size] for size in sizes]


def backward_elimination(folds: FoldedMoments, sizes: Sequence[int]) -> DataFrame:
    """Return the selected terms and cross-validated ``rmse`` for each size, repeating the elimination in each fold."""
    mse, _ = folds.cross_validate(
        lambda m: np.array(
            [_slopes(m, selected) for selected in _eliminate_terms(m, sizes)]
        )
    )
    is_best = np.arange(len(sizes)) == np.argmin(mse)
    rows = zip(
        sizes,
        map(sorted, _eliminate_terms(folds.without(), sizes)),
        np.sqrt(mse),
        is_best,
    )
    return create_local_dataframe(
        folds.spark, rows, "size int, terms array<string>, rmse double, best boolean"
    )


def screen_terms(folds: FoldedMoments, base_terms: Sequence[str] = ()) -> DataFrame:
    """Run a partial F-test for adding each remaining term individually to a model with ``base_terms``."""
    moments, rows = folds.without(), []
    base_fit = moments.regress(RESPONSE, base_terms)
    residual_dof = moments.n - len(base_terms) - 2
    for term in (term for term in folds.terms if term not in base_terms):
        fit = moments.regress(RESPONSE, [*base_terms, term])
        f_value = (
            (base_fit.rss - fit.rss) / fit.rss * residual_dof
            if fit.rss and residual_dof > 0
            else np.nan
        )
        rows.append(
            (
                term,
                fit.r_squared,
                f_value,
                clamp_p_value(f_tail(f_value, 1, residual_dof)),
            )
        )
    return create_local_dataframe(
        folds.spark,
        rows,
        "term string, r_squared double, f_value double, p_value double",
    )


def hinge_terms(
    df: DataFrame, columns: Sequence[str], knots: int = 5, degree: int = 1
) -> dict[str, str]:
    """Build candidate terms for adaptive regression: columns, hinges at quantiles and, at degree 2, hinge products."""
    quantiles = Training(df, list(columns)).quantiles(
        columns, [(index + 1) / (knots + 1) for index in range(knots)]
    )

    def build_hinge(name: str, knot: float) -> tuple[str, str]:
        return (
            f"h({name} - {knot!r})",
            f"greatest({quoted(name)} - {sql_literal(knot)}, 0)",
        )

    terms = {name: quoted(name) for name in columns}
    terms.update(
        build_hinge(name, knot)
        for name in columns
        for knot in quantiles[name]
        if knot is not None
    )
    if degree > 1:
        middle_hinges = [
            build_hinge(name, quantiles[name][knots // 2]) for name in columns
        ]
        terms.update(
            (f"{a}:{b}", f"{a_sql} * {b_sql}")
            for (a, a_sql), (b, b_sql) in combinations(middle_hinges, 2)
        )
    return terms


def hinge_regression(max_terms: int = 16, penalty: float = 6) -> Fitter:
    """Return a fitter that chooses a subset of ``hinge_terms`` by penalised stepwise selection.

    The default penalty per term is higher than the AIC's to account for knot selection.
    """

    def fit(moments: Moments) -> np.ndarray:
        *_, final_step = _iter_selection_steps(moments, penalty, max_terms)
        return _slopes(moments, final_step.chosen)[None]

    return fit

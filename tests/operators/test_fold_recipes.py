"""Tests for fitting one recipe to overlapping subsets of a table, checked against fitting each subset separately."""

import pytest
from pyspark.sql import functions as F
from tallyworks.operators.features.recipe import Recipe
from tallyworks.operators.features.transforms import Scale

PREDICTORS = ["x", "gappy", "patchy", "kind"]


@pytest.fixture(scope="module")
def folded(table):
    def make_row(n: int) -> tuple:
        category = None if n % 11 == 0 else "rare" if n == 1 else "abc"[n * n % 7 % 3]
        return (
            n,
            n % 3,
            n**1.5,
            None if n % 5 == 0 else float(n % 13),
            float(n) if n % 3 else None,
            category,
        )

    return table(
        "id int, fold int, x double, gappy double, patchy double, kind string",
        map(make_row, range(90)),
    )


def test_fit_on_empty_subset_matches_fit_on_empty_dataframe(folded):
    recipe = Recipe(["x"], [Scale()])
    assert recipe.fit_each(folded, [F.lit(True), F.lit(False)])[1] == recipe.fit(
        folded.limit(0)
    )

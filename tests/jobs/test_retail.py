import numpy as np
import pandas as pd
import pytest

from tallyworks.functions.stemming import stem_word
from tallyworks.jobs.retail import products, sales
from tests import brute_force
from tests.support import assert_same_rows, parametrize_runs

PAID_LINES_SQL = "SELECT *, quantity * unit_price AS value FROM invoice_lines WHERE quantity > 0 AND unit_price > 0"


@parametrize_runs(products.product_text_clusters)
def test_products_are_assigned_to_nearest_centroid(run):
    lines = run.sql(
        "FROM invoice_lines WHERE description IS NOT NULL AND unit_price > 0"
    ).groupby("stock_code")
    result = run.rows()
    expected = lines.agg(
        description=("description", lambda names: names.mode()[0]),
        price=("unit_price", "median"),
    )
    assert_same_rows(result, expected.reset_index())
    vocabulary = (
        run.output("term_frequencies", "term").nlargest(100, "occurrences").term
    )
    assert not vocabulary.isin(["red", "of"]).any()
    assert vocabulary.str.isalpha().all()
    terms = (
        result.description.str.lower()
        .str.findall(r"\w+")
        .map(lambda words: list(map(stem_word, words)))
    )
    log_price = np.log1p(result.price)
    features = np.column_stack(
        [
            [[stems.count(term) for term in vocabulary] for stems in terms],
            log_price / np.ptp(log_price),
        ]
    )
    assert set(result.cluster) == set(range(5))
    assert (
        brute_force.assign_nearest_centroids(features, result.cluster) == result.cluster
    ).mean() >= 0.99
    for cluster, counts in run.output("cluster_term_frequencies", "term").groupby(
        "cluster"
    ):
        top_terms = counts.sort_values(
            "occurrences", ascending=False, kind="stable"
        ).term[:5]
        assert set(result.top_terms[result.cluster == cluster]) == {",".join(top_terms)}


@parametrize_runs(sales.line_value_quantiles_approx)
def test_approximate_quantiles_are_within_rank_error_tolerance(run):
    lines = run.sql(PAID_LINES_SQL).fillna({"country": "(missing)"})
    values_by_country = dict(list(lines.groupby("country").value)) | {
        "(all)": lines.value
    }
    assert run.table.num_rows == 5 * len(values_by_country)
    for row in run.rows().itertuples():
        values = values_by_country[row.country]
        p = row.permille / 1000
        assert row.lines == len(values)
        assert (values == row.estimate).any()
        assert (values < row.estimate).mean() <= p + 0.005
        assert (values <= row.estimate).mean() >= p - 0.005


@parametrize_runs(sales.retail_clean_transactions)
def test_cleaning_status_counts_reconcile_with_output(run):
    counts = run.output("lines_per_status").set_index("status").lines
    assert counts.to_dict() == run.rows().status.value_counts().to_dict()
    assert len(run.output("kept_lines")) == counts.kept


@parametrize_runs(sales.retail_basket_report)
def test_basket_report_is_sorted_and_formatted(run):
    best_sellers = run.output("best_sellers")
    assert len(best_sellers) >= 10
    assert best_sellers.lines.is_monotonic_decreasing
    assert best_sellers.share_text.str.fullmatch(r"\d+\.\d%").all()
    assert (
        run.output("sales_by_country")
        .value_text.str.fullmatch(r"-?\$[\d,]+\.\d\d")
        .all()
    )
    assert (
        run.output("lines_by_hour").lines.sum()
        == run.output("lines_by_weekday").lines.sum()
        == run.rows().lines.sum()
    )

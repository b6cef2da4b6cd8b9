import json

import pytest

from tallyworks.jobs.trade import orders
from tests.support import assert_same_rows, parametrize_runs


@parametrize_runs(orders.order_data_checks)
def test_checks_detect_all_orphaned_keys_and_missing_dates(run):
    findings = run.rows()

    def sum_findings(rule, field):
        return sum(
            json.loads(finding)[field]
            for finding in findings.finding[findings.rule == rule]
        )

    assert sum_findings("unknown_customer", "row_count") == len(
        run.sql("FROM orders ANTI JOIN customer ON o_custkey = c_custkey")
    )
    assert sum_findings("unknown_order", "row_count") == len(
        run.sql("FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey")
    )
    assert sum_findings("unknown_part", "row_count") == len(
        run.sql("FROM lineitem ANTI JOIN part ON l_partkey = p_partkey")
    )
    days = run.sql("SELECT DISTINCT o_orderdate::DATE AS day FROM orders").day.dropna()
    assert sum_findings("days_without_orders", "missing_days") == (
        days.max() - days.min()
    ).days + 1 - len(days)


@parametrize_runs(orders.order_audit_sample)
def test_audit_sample_draws_up_to_20_orders_per_stratum(run):
    sample = run.rows()
    sizes = run.sql(
        "SELECT o_orderstatus, o_orderpriority, least(count(*), 20) AS size FROM orders GROUP BY ALL"
    )
    assert_same_rows(
        sample.groupby(
            ["o_orderstatus", "o_orderpriority"], dropna=False, as_index=False
        ).size(),
        sizes,
    )
    assert sample.o_orderkey.is_unique


@parametrize_runs(orders.priority_revenue_matrix)
def test_priority_matrix_sums_to_total_order_value(run):
    total = run.sql("SELECT sum(o_totalprice) AS total FROM orders").total[0]
    assert run.rows().iloc[:, 2:].to_numpy().sum() == pytest.approx(total)

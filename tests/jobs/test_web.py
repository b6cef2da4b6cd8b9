from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tallyworks.jobs.web import experiments, traffic
from tests.support import parametrize_runs

SESSIONS_SQL = (
    "SELECT DISTINCT ON (full_visitor_id, visit_id, visit_date) * FROM web_sessions"
)


@parametrize_runs(traffic.web_visitors_approx)
def test_approximate_visitor_counts_are_within_five_percent(run):
    exact = run.sql(
        """
        WITH periods AS (
            SELECT *, unnest(['day', 'month', 'total']) AS grain, unnest([visit_date, visit_date[:6], 'all']) AS period
            FROM web_sessions),
        channels AS (SELECT *, unnest([coalesce(traffic_source.medium, '(missing)'), '(all)']) AS medium FROM periods)
        SELECT grain, period, medium, count(DISTINCT full_visitor_id) AS exact FROM channels GROUP BY ALL"""
    )
    joined = run.rows().merge(exact, how="outer")
    assert ((joined.visitors - joined.exact).abs() <= 0.05 * joined.exact).all()


@parametrize_runs(traffic.web_likely_paths)
def test_returned_paths_have_maximum_probability(run):
    transitions = Counter()
    for hits in run.sql(SESSIONS_SQL).hits.dropna():
        page_views = [
            (hit["hit_number"], hit["page"]["page_path"])
            for hit in hits
            if hit and hit["hit_type"] == "PAGE" and hit["page"]
        ]
        transitions.update(
            pairwise(
                page
                for _, page in sorted(pair for pair in page_views if None not in pair)
            )
        )
    outgoing_counts = Counter(source for source, _ in transitions.elements())
    results = {(row.start_page, row.moves): row for row in run.rows().itertuples()}
    suffixes = {target: (1.0, target) for _, target in transitions}
    path_count = 0
    for length in range(1, 5):
        candidates = {}
        for (source, target), count in transitions.items():
            if target in suffixes:
                probability, path = suffixes[target]
                candidates.setdefault(source, {})[f"{source} > {path}"] = (
                    count / outgoing_counts[source] * probability
                )
        suffixes = {
            source: (results[source, length].probability, results[source, length].path)
            for source in candidates
        }
        for source, (probability, path) in suffixes.items():
            assert [probability, candidates[source][path]] == pytest.approx(
                [max(candidates[source].values())] * 2
            )
        path_count += len(suffixes)
    assert len(results) == path_count
    assert run.output("page_transitions").moves.sum() == transitions.total()


@parametrize_runs(experiments.ab_resampling_test)
def test_resampling_matches_row_level_permutation_and_bootstrap(run):
    sessions = run.sql(
        f"""
        SELECT experiment.arm, visit_date, coalesce(totals.transactions > 0, false)::INT AS value FROM ({SESSIONS_SQL})
        WHERE experiment.arm || experiment.landing_page IN ('controlold_page', 'treatmentnew_page')"""
    )
    units = {
        "session": sessions,
        "day": sessions.groupby(["arm", "visit_date"], as_index=False).value.mean(),
    }
    rng = np.random.default_rng(0)
    results = run.rows().set_index("unit")
    for unit, df in units.items():
        control, treatment = (
            df.value[df.arm == arm].to_numpy() for arm in ("control", "treatment")
        )
        result = results.loc[unit]
        observed_diff = treatment.mean() - control.mean()
        assert list(result[:3]) == pytest.approx(
            [len(control), len(treatment), observed_diff]
        )
        permutations = (
            np.split(rng.permutation(df.value), [len(control)]) for _ in range(4_000)
        )
        assert result.p_value == pytest.approx(
            np.mean(
                [b.mean() - a.mean() >= observed_diff - 1e-12 for a, b in permutations]
            ),
            abs=0.06,
        )
        bootstrap_diffs = [
            rng.choice(treatment, len(treatment)).mean()
            - rng.choice(control, len(control)).mean()
            for _ in range(4_000)
        ]
        ci_low_range, ci_high_range = np.quantile(
            bootstrap_diffs, [[0.005, 0.06], [0.94, 0.995]]
        )
        assert ci_low_range[0] <= result.ci_low <= ci_low_range[1]
        assert ci_high_range[0] <= result.ci_high <= ci_high_range[1]
    assert (
        len(run.output("permuted_differences"))
        == len(run.output("resampled_differences"))
        == 2_000
    )

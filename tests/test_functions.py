import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.functions import dates, distributions, draws, numeric, stats, strings
from tallyworks.functions.columns import sql_literal
from tallyworks.functions.stemming import stem_word
from tests.made_up import EDGE_CASE_STRINGS
from tests.support import to_pandas


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


@pytest.mark.parametrize(
    ("tail", "shape", "critical"),
    [
        (distributions.t_two_sided, [1], 12.7062047362),
        (distributions.t_two_sided, [10], 2.2281388520),
        (distributions.t_two_sided, [1e5], 1.9599877075),
        (distributions.t_two_sided, [1e12], 1.9599639845),
        (distributions.t_tail, [5], 2.0150483733),
        (distributions.chi_square_tail, [1], 3.8414588207),
        (distributions.chi_square_tail, [100], 124.3421134040),
        (distributions.f_tail, [3, 20], 3.0983912121),
        (distributions.range_tail, [3, 10], 3.876777),
        (distributions.range_tail, [5, 1e9], 3.857656),
    ],
)
def test_five_percent_critical_values_match_published_tables(tail, shape, critical):
    assert distributions.critical_value(tail, 0.05, *shape) == pytest.approx(
        critical, rel=3e-7
    )


@pytest.mark.parametrize("x", [0.01, 0.7, 3.0, 40.0])
def test_tail_probabilities_match_closed_forms(x):
    assert distributions.chi_square_tail(x, 4) == pytest.approx(
        math.exp(-x / 2) * (1 + x / 2), rel=1e-12
    )
    for dof in (2, 7, 3e4, 5e6):
        assert distributions.f_tail(x, 2, dof) == pytest.approx(
            math.exp(-dof / 2 * math.log1p(2 * x / dof)), rel=1e-8
        )
        assert distributions.range_tail(x, 2, dof) == pytest.approx(
            distributions.t_two_sided(x / 2**0.5, dof), abs=1e-9
        )


def test_stems_match_published_examples():
    examples = """caresses:caress ponies:poni cats:cat feed:feed agreed:agre plastered:plaster bled:bled motoring:motor
        sing:sing conflated:conflat troubled:troubl sized:size hopping:hop falling:fall hissing:hiss fizzed:fizz
        filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration digitizer:digit
        conformabli:conform vietnamization:vietnam hopefulness:hope sensibiliti:sensibl triplicate:triplic
        electrical:electr allowance:allow replacement:replac adoption:adopt communism:commun probate:probat rate:rate
        cease:ceas controll:control roll:roll generalizations:gener oscillators:oscil is:is cafés:cafés"""
    expected = dict(pair.split(":") for pair in examples.split())
    assert {word: stem_word(word) for word in expected} == expected


def test_sql_literals_round_trip(spark):
    originals = [*EDGE_CASE_STRINGS, 0.1 + 0.2, -1e-300, 2**62, True, None]
    assert (
        list(spark.range(1).selectExpr(*map(sql_literal, originals)).first())
        == originals
    )


def test_timestamp_parsing_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    raw_df = session.range(1).select(
        F.explode(F.lit(["3/10/2024 2:30:00", "29/02/2024", "30/02/2024", "", None]))
    )
    parsed = dates.parse_timestamps("col", ["M/d/yyyy H:mm:ss", "dd/MM/yyyy"]).cast(
        "string"
    )
    assert values(raw_df, parsed) == [
        "2024-03-10 02:30:00",
        "2024-02-29 00:00:00",
        None,
        None,
        None,
    ]


def test_period_bounds_expands_partial_dates():
    assert dates.period_bounds("2024-02") == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert dates.period_bounds("2023")[1] == dates.period_bounds("2023-12-31")[0]


def test_time_signature_distinguishes_block_weeks_from_iso_weeks(table):
    row = (
        table("t timestamp_ntz", [(dt.datetime(2023, 1, 1, 17),)])
        .withColumns(dates.time_signature("t"))
        .first()
    )
    assert (
        row.iso_week,
        row.block_week,
        row.weekday,
        row.weekday_name,
        row.month_name,
        row.hour,
    ) == (52, 1, 7, "Sun", "Jan", 17)


def test_numeric_helpers_handle_nulls_and_boundary_values(table):
    df = table("x double", zip([0.0, 10.0, -1250.0, 0.03456, None]))
    assert values(df, numeric.round_significant("x", 2)) == [
        0.0,
        10.0,
        -1200.0,
        0.035,
        None,
    ]
    assert values(df, numeric.bucket("x", [0, 10], "abc")) == ["b", "c", "a", "b", None]
    assert values(df, numeric.bucket("x", [0, 10], "abc", closed="right")) == [
        "a",
        "b",
        "a",
        "b",
        None,
    ]
    assert values(df, strings.format_metric("x", "currency")) == [
        "$0.00",
        "$10.00",
        "-$1,250.00",
        "$0.03",
        None,
    ]
    assert values(df, strings.format_metric("x", "percent"))[3] == "3.5%"


def test_converts_headers_to_snake_case():
    assert list(
        map(strings.snake_case, ["Area Code", "\ufeffindID", "#Passengers"])
    ) == ["area_code", "ind_id", "passengers"]


def test_constant_column_has_zero_variance_across_partitions(spark):
    constant_df = spark.range(0, 1_001, numPartitions=7).withColumn(
        "x", F.col("id") * 0 + 0.1
    )
    assert tuple(
        constant_df.agg(
            stats.sample_sd("x"), stats.pearson("x", "id"), stats.sample_skewness("x")
        ).first()
    ) == (0, None, None)


def test_random_samples_have_expected_moments_and_are_uncorrelated(spark):
    columns = (
        draws.uniform(1, "id"),
        draws.uniform(2, "id"),
        draws.normal(1, "id"),
        draws.poisson(2, 3, "id"),
    )
    sample = to_pandas(spark.range(20_000).select(*columns).toDF(*"abcd"))
    assert np.allclose(
        [sample.mean(), sample.var()],
        [[0.5, 0.5, 0, 2], [1 / 12, 1 / 12, 1, 2]],
        rtol=0.04,
        atol=0.02,
    )
    assert np.abs(sample.corr() - np.eye(4)).max(axis=None) < 0.03

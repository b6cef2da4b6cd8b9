import datetime as dt

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyworks.operators import aggregates, custom, joins, quality, ranking, reshape
from tests.support import rows


@pytest.fixture
def sales(table):
    records = [
        ("a", 1, 5.0),
        ("a", 2, 5.0),
        ("a", 3, 1.0),
        ("b", 4, None),
        (None, 5, 2.0),
    ]
    return table("shop string, `Line No` int, amount double", records)


def test_selects_and_renames_columns_by_type_and_pattern(sales):
    assert reshape.select_columns(
        sales, {"amount": "x"}, tidy=True, dtype=NumericType
    ).columns == ["line_no", "x"]
    assert reshape.column_names(sales, pattern="^[a-z]", drop=["shop"]) == ["amount"]


def test_negated_filter_keeps_rows_with_null_predicate(sales):
    assert rows(
        reshape.filter_rows(sales, "shop IN ('a')", keep=False).select("shop")
    ) == [(None,), ("b",)]
    assert (
        reshape.filter_rows(sales, "shop LIKE 'a%'", F.col("amount") > 1).count() == 2
    )


def test_facet_filter_ignores_facets_set_to_all(sales):
    assert (
        reshape.facet_filter(
            sales, {"shop": reshape.ALL}, {"amount": (2, None)}
        ).count()
        == 3
    )
    assert (
        reshape.facet_filter(sales, {"shop": ["a", "b"]}, {"amount": (None, 1)}).count()
        == 1
    )


def test_drops_fills_and_recodes_missing_values(sales):
    assert reshape.drop_missing(sales).count() == 3
    assert reshape.drop_missing(sales, max_null_share=0.1).columns == ["Line No"]
    filled_df = reshape.replace_missing(
        sales, {"amount": [5]}, {"amount": F.col("Line No") * 10, "shop": "?"}
    )
    assert rows(filled_df.drop("Line No")) == [
        ("?", 2),
        ("a", 1),
        ("a", 10),
        ("a", 20),
        ("b", 40),
    ]
    assert rows(
        reshape.recode(sales, ["shop"], {"a": "x", None: "y"}).select("shop").distinct()
    ) == [("b",), ("x",), ("y",)]


def test_pivot_wider_and_longer_round_trip(sales):
    wide_df = reshape.pivot_wider(
        sales.dropna(), ["shop"], "Line No", "amount", fill=0.0, header="no. {}".format
    )
    assert rows(reshape.pivot_longer(wide_df, ["shop"], wide_df.columns[1:])) == [
        ("a", "no. 1", 5),
        ("a", "no. 2", 5),
        ("a", "no. 3", 1),
    ]


def test_uncount_spreads_large_weight_across_partitions(table):
    expanded_df = reshape.uncount(
        table(
            "name string, n int",
            [("hot", 20_000), ("one", 1), ("none", 0), ("null", None)],
        ),
        "n",
        "copy",
    )
    assert rows(
        expanded_df.groupBy("name").agg(
            F.count("*"), F.count_distinct("copy"), F.max("copy")
        )
    ) == [("hot", *[20_000] * 3), ("one", 1, 1, 1)]
    assert (
        expanded_df.where("name = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_json_round_trip_and_unnest_keep_rows_with_empty_or_null_arrays(table):
    schema = "id int, hits array<struct<page: string>>"
    nested_df = table(schema, [(1, [("é",), ("b",)]), (2, []), (3, None)])
    parsed_df = reshape.from_json_records(
        reshape.to_json_records(nested_df), "json", schema
    )
    assert rows(reshape.unnest(parsed_df, "hits")) == [
        (1, "b"),
        (1, "é"),
        (2, None),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("ties", "ranks"),
    [
        ("average", [1.5, 1.5, 4, 5, 3]),
        ("min", [1, 1, 4, 5, 3]),
        ("dense", [1, 1, 3, 4, 2]),
    ],
)
def test_rank_rows_sorts_nulls_last_and_applies_tie_method(sales, ties, ranks):
    assert rows(
        ranking.rank_rows(sales, [], ["-amount"], ties).select("Line No", "rank")
    ) == list(enumerate(ranks, 1))


def test_top_k_dedupe_and_sort_limit_handle_ties(sales):
    assert ranking.top_k(sales, [], ["-amount"], 1, keep_ties=True).count() == 2
    assert rows(
        reshape.dedupe(sales, ["shop"], ["-amount", "-Line No"]).select("Line No")
    ) == [(2,), (4,), (5,)]
    assert rows(
        ranking.sort_limit(sales, ["-amount"], 2, offset=2).select("amount")
    ) == [(1,), (2,)]


def test_null_join_keys_match_only_with_match_nulls(sales, table):
    shops_df = table("name string, town string", [("a", "X"), (None, "Y")])
    assert joins.inner_join(sales, shops_df, {"shop": "name"}).count() == 3
    assert (
        joins.semi_join(sales, shops_df, {"shop": "name"}, match_nulls=True).count()
        == 4
    )
    assert joins.union_rows(sales, shops_df).columns == [
        *sales.columns,
        *shops_df.columns,
    ]
    with pytest.raises(ValueError, match="at least one key"):
        joins.left_join(sales, shops_df)


@pytest.mark.parametrize(
    ("tolerance", "expected"),
    [(None, [None, 1, 1, 2, 2]), (5, [None, 1, None, 2, None])],
)
def test_asof_join_respects_publication_lag_and_tolerance(table, tolerance, expected):
    def date_at(offset):
        return dt.date(2024, 1, 1) + dt.timedelta(days=offset)

    left_df = table("sold date", zip(map(date_at, [2, 3, 42, 43, 400])))
    joined_df = joins.asof_join(
        left_df,
        table("dated date, x int", [(date_at(0), 1), (date_at(40), 2)]),
        [],
        "sold",
        "dated",
        3,
        tolerance,
    )
    assert [x for _, _, x in rows(joined_df)] == expected


def test_approximate_aggregates_are_stable_under_duplication_and_partitioning(spark):
    unique_df = spark.range(0, 60_000, numPartitions=1)
    repeated_df = spark.range(0, 180_000, numPartitions=7).selectExpr(
        "id % 60000 AS id"
    )
    estimates = {
        aggregates.count_distinct(df, [], "id", approximate=True).first()[0]
        for df in (unique_df, repeated_df)
    }
    assert list(estimates) == pytest.approx([60_000], rel=0.04)
    assert list(
        aggregates.quantiles(repeated_df, [], "id", approximate=True).first()
    ) == pytest.approx([15e3, 30e3, 45e3], rel=0.01)


def test_histogram_of_constant_column_is_empty(table):
    assert aggregates.histogram(table("x double", [(1.0,), (1.0,)]), [], "x").isEmpty()


def test_udfs_apply_to_columns_and_groups_with_row_limit(sales):
    assert rows(
        custom.map_columns(sales, ["amount"], lambda x: -x, "double").agg(
            F.sum("amount")
        )
    ) == [(-13,)]

    def get_last_line(group):
        return pd.DataFrame({"line": group["Line No"].tail(1)})

    assert rows(
        custom.apply_groups(
            sales, ["shop"], get_last_line, "line int", ["amount", "Line No"]
        )
    ) == [(None, 5), ("a", 2), ("b", 4)]
    with pytest.raises(PythonException, match="more than 2 rows"):
        custom.apply_groups(
            sales, ["shop"], get_last_line, "line int", max_rows=2
        ).collect()


def test_failed_quality_check_raises_with_violation_details(sales):
    quality.assert_checks_pass(
        totals=quality.find_mismatched_totals(
            sales, sales.where("amount > 0"), ["amount"]
        )
    )
    with pytest.raises(quality.DataQualityError, match='"before":13.0,"after":11.0'):
        quality.assert_checks_pass(
            totals=quality.find_mismatched_totals(sales, sales.dropna(), ["amount"])
        )
    assert rows(quality.find_multi_source_keys(sales, "shop", "amount")) == [
        ("a", 2, 1, 5)
    ]

"""Tests for resampling sources to match target mixture weights."""

import math
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyworks.functions.draws import uniform
from tallyworks.llm.jobs import source_mix
from tallyworks.llm.mixing import mix_sources, plan_mix, compute_source_targets
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA
from tests.support import SAMPLE_DATASET, get_data_dir, to_pandas, rows

TEXT_WITH_SOURCE_SCHEMA = TEXT_SCHEMA + ", source string"


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Zed", "b", "é", "tiny", None], [40, 20, 20, 10, 1, 9], k=600
    )
    docs = [
        (doc_id, "w " * rng.choice([1, 5, 5, 20, 90]), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [(1000 + i, text, "b") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *docs,
        *edge_cases,
        *[docs[0]] * 4,
        (None, "no id", "hot"),
        (1, "shared id", "hot"),
        (2000, None, "wordless"),
    ]


def assert_near_targets(plan) -> None:
    by_source = plan.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert ((by_source["taken"] - by_source["target"]).abs() <= by_source["size"]).all()
    assert by_source["target"].sum() == pytest.approx(plan["size"].sum())
    expected = (plan["target"] / plan["source_size"]).fillna(0)
    assert ((plan["copies"] - expected).abs() < 1).all() and plan["copies"].max() <= 3


@pytest.mark.parametrize(
    ("sources", "budget", "targets"),
    [
        ([(10, 5.0), (90, 2.0), (900, 1.0)], 1.0, [30, 270, 700]),
        ([(10, 5.0), (490, 2.0), (500, 1.0)], 1.0, [30, 970 * 2 / 3, 970 / 3]),
        ([(0, 5.0), (10, 0.0), (90, 1.0)], 0.5, [0, 0, 50]),
        ([(10, 1.0), (20, 1.0)], 10.0, [30, 60]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(
    table, sources, budget, targets
):
    targets_df = compute_source_targets(
        table("source_size bigint, weight double", sources), budget, 3
    )
    assert [row[-1] for row in rows(targets_df)] == pytest.approx(targets)


def test_assigns_weights_in_code_point_order_with_nulls_last(table):
    docs = table(
        TEXT_WITH_SOURCE_SCHEMA,
        [(1, "w " * 16, source) for source in (None, "é", "a", "B", "😀", "￿")],
    )
    targets = dict(rows(plan_mix(docs, [5, 2, 1]).select("source", "target")))
    assert targets == {"B": 30, "a": 12, "é": 6, "￿": 30, "😀": 12, None: 6}
    sampled_sizes = dict(
        rows(
            plan_mix(docs, {"a": 1, None: 1})
            .where("taken > 0")
            .select("source", "taken")
        )
    )
    assert sampled_sizes == {"a": 48, None: 48}


def test_sources_are_near_targets_regardless_of_partitioning(table, scattered_table):
    plan = plan_mix(table(TEXT_WITH_SOURCE_SCHEMA, make_corpus()), [5, 2, 1])
    assert len(to_pandas(plan)) == len(make_corpus())
    assert_near_targets(to_pandas(plan))
    assert rows(
        plan_mix(
            scattered_table(TEXT_WITH_SOURCE_SCHEMA, make_corpus()[::-1]), [5, 2, 1]
        )
    ) == rows(plan)


def test_mix_matches_planned_copy_counts(table):
    docs = table(
        TEXT_WITH_SOURCE_SCHEMA + ", key int, position int, row int, size int",
        [(*row, 1, 2, 3, 4) for row in make_corpus()],
    )
    mixed = mix_sources(docs, [5, 2, 1])
    planned_counts = Counter()
    for doc_id, copies in (
        plan_mix(docs, [5, 2, 1]).select("doc_id", "copies").collect()
    ):
        planned_counts[doc_id] += copies
    assert mixed.columns == [*docs.columns, "copy"]
    assert Counter(row["doc_id"] for row in mixed.collect()) == +planned_counts


def test_sampling_is_order_independent_for_rows_differing_only_in_extra_columns(table):
    duplicates = [
        (1, "the same text", "web", lang) for lang in ("de", "en", None, "fr")
    ]
    mixes = [
        rows(
            mix_sources(
                table(TEXT_WITH_SOURCE_SCHEMA + ", lang string", duplicates[::step]),
                [1],
                budget=0.5,
            )
        )
        for step in (1, -1)
    ]
    assert mixes[0] == mixes[1] and len(mixes[0]) == 2


def test_collapsing_duplicate_rows_does_not_change_mix(table):
    timestamps = [
        datetime(2024, 1, 1, microsecond=microsecond) for microsecond in (1, 2)
    ]
    duplicates = [
        (None, "the same text", "hot", timestamp) for timestamp in timestamps
    ] * 150
    docs = table(
        TEXT_WITH_SOURCE_SCHEMA + ", content timestamp_ntz",
        [*[(*row, None) for row in make_corpus()], *duplicates],
    )
    docs = docs.withColumn("odd.name", F.create_map(F.lit("id"), "doc_id"))
    collapsed, uncollapsed = (
        mix_sources(docs, [5, 2, 1], crowd=threshold).drop("odd.name")
        for threshold in (3, 1000)
    )
    assert Counter(collapsed.collect()) == Counter(uncollapsed.collect())


def test_duplicate_rows_do_not_skew_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = session.range(4000).selectExpr(
        "7L AS doc_id", "'the same text' AS text", "'web' AS source"
    )
    for result in (
        plan_mix(duplicates_df, [1]),
        mix_sources(duplicates_df, [1], crowd=100),
    ):
        partition_sizes = Counter(result.select(F.spark_partition_id()).collect())
        assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 1500


def test_empty_table(table):
    assert (
        plan_mix(table(TEXT_WITH_SOURCE_SCHEMA), [1]).count()
        == mix_sources(table(TEXT_WITH_SOURCE_SCHEMA), [1]).count()
        == 0
    )


def test_sample_mix(spark):
    assert_near_targets(to_pandas(source_mix(spark, get_data_dir(SAMPLE_DATASET))))


def test_preserves_input_column_named_copy(table):
    docs = table(
        "doc_id bigint, text string, source string, Copy string",
        [(1, "a b", "web", "mine")],
    )
    mixed = mix_sources(docs, [1], budget=2).collect()
    assert [(row.Copy, row["_copy"]) for row in mixed] == [("mine", 1), ("mine", 2)]


def test_copy_counts_match_systematic_sampling_per_source(scattered_table):
    sizes = {"a": range(1, 40), "b": range(2, 70, 3), "c": range(5, 30)}
    docs = [
        (size, "w " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    df = scattered_table(f"{TEXT_SCHEMA}, source string", docs)
    weights = {"a": 5, "b": 2, "c": 1}
    expected = []
    for source, offset in rows(
        df.select("source", uniform("mix", "source")).distinct()
    ):
        sampling_rate = (
            weights[source] / 8 * sum(map(sum, sizes.values())) / sum(sizes[source])
        )
        for size in sizes[source]:
            expected.append(
                (source, size, math.floor(offset + sampling_rate) - math.floor(offset))
            )
            offset += sampling_rate
    assert rows(plan_mix(df, weights).select("source", "size", "copies")) == expected

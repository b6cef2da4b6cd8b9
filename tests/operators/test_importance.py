"""Tests that permutation importance scales its partition count with the number of rows and repeats."""

from pyspark.sql import functions as F

from tallyworks.operators.models.explanations import permutation_importance


def test_partition_count_scales_with_rows_and_repeats(spark, capsys):
    df = spark.range(3_000_000).withColumn("x", F.col("id") % 7)
    result = permutation_importance(
        df,
        "id",
        lambda input_df: input_df.withColumn("prediction", F.col("x")),
        F.col("x"),
        ["x"],
    )
    result.explain()
    assert ", 30), REPARTITION_BY_NUM" in capsys.readouterr().out

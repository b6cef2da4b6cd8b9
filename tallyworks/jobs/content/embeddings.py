"""Dimensionality reduction and classification of embedding vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import first_match
from tallyworks.jobs import job
from tallyworks.operators.aggregates import group_mode
from tallyworks.operators.features.imputation import knn_predict
from tallyworks.operators.features.recipe import Recipe
from tallyworks.operators.features.transforms import PrincipalComponents
from tallyworks.operators.joins import union_rows
from tallyworks.operators.models.metrics import multiclass_metrics
from tallyworks.operators.models.sampling import split_labelled
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import load


def _load_and_validate_embeddings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return the valid embeddings, the invalid ones with a ``rejected`` reason, and the most common vector length."""
    df = load(spark, data_dir, "embeddings").withColumn(
        "length", F.array_size("embedding")
    )
    mode_row = group_mode(df, [], "length").first()
    length = mode_row.length if mode_row else 1
    df = df.withColumn(
        "rejected",
        first_match(
            [
                ("no vector", F.isnull("embedding")),
                ("unusual length", F.col("length") != length),
                ("gap", F.expr("exists(embedding, x -> x IS NULL OR isnan(x - x))")),
            ]
        ),
    )
    return (
        df.filter("rejected IS NULL"),
        df.select("vec_id", "label", "rejected").dropna(subset="rejected"),
        length,
    )


@job
def embedding_components(
    spark: SparkSession, data_dir: str, components: int = 2
) -> DataFrame:
    """Project embeddings onto the top principal components, e.g. for plotting. Invalid ones get a rejection reason."""
    valid_df, rejected_df, length = _load_and_validate_embeddings(spark, data_dir)
    wide_df = valid_df.selectExpr(
        "vec_id",
        "label",
        *[f"double(embedding[{index}]) AS e{index}" for index in range(length)],
    )
    return union_rows(
        Recipe(wide_df.columns[2:], [PrincipalComponents(k=components)])
        .fit(wide_df)
        .transform(wide_df),
        rejected_df,
    )


@job
def embedding_label_vote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Classify the held-out and unlabelled embeddings by a k-nearest-neighbour vote.

    Invalid embeddings get a ``rejected`` reason instead of a prediction. Writes per-class metrics as ``test_classes``.
    """
    valid_df, rejected_df, _ = _load_and_validate_embeddings(spark, data_dir)
    split_df = split_labelled(
        valid_df, "vec_id", F.col("label"), {"train": 0.8, "test": 0.2}
    )
    vector = F.col("embedding").cast("array<double>")
    votes = knn_predict(
        split_df.filter("split != 'train'"),
        split_df.filter("split = 'train'"),
        "vec_id",
        vector,
        "label",
        k,
        vote=True,
    )
    writer = OutputWriter(spark, "embedding_label_vote", out_dir)
    predictions = split_df.join(votes, "vec_id", "left").selectExpr(
        "vec_id", "label", "split", "estimate AS predicted"
    )
    result = writer.table("votes", union_rows(predictions, rejected_df))
    writer.tables(
        test_classes=multiclass_metrics(
            result.filter("split = 'test'"), "label", "predicted"
        )
    )
    return result

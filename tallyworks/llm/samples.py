"""Size-limited sampling of labelled rows for training the small classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.draws import uniform
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize


def bounded_sample(
    df: DataFrame, size: int, *key_columns: str, by: str | None = None
) -> DataFrame:
    """Return the ``size`` rows with the smallest key hash, ordered by hash, either overall or per ``by`` group.

    A pre-filter reduces the input to slightly more than ``size`` rows, so the sort cost is independent of input size.
    """
    sample_key = uniform("sample", *key_columns)
    oversample_size = 1.1 * size + 100
    if by is None:
        return (
            df.filter(sample_key * df.count() < oversample_size)
            .orderBy(sample_key)
            .limit(size)
        )
    with_counts = join_group_summary(
        df, materialize(df.groupBy(by).agg(F.count("*").alias("_rows"))), [by]
    )
    candidates = with_counts.filter(sample_key * F.col("_rows") < oversample_size).drop(
        "_rows"
    )
    ranked = candidates.withColumn(
        "_place", F.row_number().over(Window.partitionBy(by).orderBy(sample_key))
    )
    return ranked.filter(F.col("_place") <= size).drop("_place").orderBy(sample_key, by)

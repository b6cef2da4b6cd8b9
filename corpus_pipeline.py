"""Five-stage pipeline from raw documents to a training mix: ``python corpus_pipeline.py --data <dir> --out <dir>``.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages preserve
the input columns, and the last one adds ``copy``. Edge cases are handled as documented by each operator in
``tallyworks.llm``, and empty input produces empty output. Only ``text`` and ``n_chars`` are ever overwritten:
temporary columns use non-conflicting names, and if ``copy`` already exists, the new column is named ``_copy``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tallyworks.__main__ import main
from tallyworks.llm.credentials import redact_secrets
from tallyworks.llm.decontamination import decontaminate
from tallyworks.llm.jobs import SOURCE_WEIGHTS, read_table
from tallyworks.llm.language import drop_rejected, fit_language_identifier
from tallyworks.llm.mixing import mix_sources
from tallyworks.llm.simhash import drop_near_duplicates
from tallyworks.plans.lineage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier and drop texts that are null, contain no letters, or match no labelled language.

    If no rows are labelled, every text containing a letter is kept.
    """
    return drop_rejected(docs, fit_language_identifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages account for at least 5% of the words."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` without dropping any documents."""
    return redact_secrets(docs, length_column="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight, targeting the input's total word count, with at most three copies per document."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", blank_out_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(["pipeline", *sys.argv[1:]], {"pipeline": run})

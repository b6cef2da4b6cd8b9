"""Text extraction and analysis for web pages and documents. Texts are processed in full, without truncation."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import job
from tallyworks.operators.custom import map_columns
from tallyworks.operators.joins import semi_join
from tallyworks.operators.markup import Extract, html_extract
from tallyworks.operators.ranking import sort_limit
from tallyworks.operators.text import (
    STOP_WORDS,
    count_top_stems,
    keyword_enrichment,
    term_frequency,
    text_features,
    word_counts,
    explode_words,
    extract_words,
)
from tallyworks.plans.bounded import distinct_values
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import ensure_parallelism
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import load

PARAGRAPHS_AND_LINKS = {"paragraph": Extract("p"), "link": Extract("a", "href")}
NUM_KEYWORDS = 20
KEYWORD_PATTERN = r"\p{L}{5,}"


class CustomFeature(NamedTuple):
    """A user-defined feature: its input columns, a vectorised function and the function's SQL return type."""

    columns: Sequence[str]
    function: Callable[..., pd.Series]
    dtype: str


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load(spark, data_dir, "documents"), "doc_id")


@job
def page_paragraphs_links(
    spark: SparkSession,
    data_dir: str,
    kinds: Mapping[str, Extract] = PARAGRAPHS_AND_LINKS,
) -> DataFrame:
    """Extract the paragraphs and link targets from every stored page, in document order."""
    return html_extract(
        ensure_parallelism(load(spark, data_dir, "pages"), "page_id"),
        ["page_id"],
        "html",
        kinds,
    )


@job
def text_term_frequency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
    top_n: int = 100,
) -> DataFrame:
    """Return the most frequent stems per language. Writes their per-document counts as ``document_terms``."""
    writer = OutputWriter(spark, "text_term_frequency", out_dir)
    documents = _load_documents(spark, data_dir).fillna("(missing)", ["lang"])
    tokenized = documents.select("doc_id", "lang", extract_words("text").alias("words"))
    tokens = explode_words(tokenized, ["doc_id", "lang"], "words", stop_words)
    document_terms = writer.table(
        "document_terms", count_top_stems(tokens, ["lang"], top_n)
    )
    return term_frequency(document_terms, ["lang"], top_n)


@job
def text_document_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    custom: Mapping[str, CustomFeature] | None = None,
) -> DataFrame:
    """Compute numeric features per document, using the long words with the highest document frequency as keywords.

    Writes ``document_keywords`` with a presence flag and a count for every document-keyword pair.
    """
    documents = _load_documents(spark, data_dir)
    long_words = documents.select(
        F.explode(
            F.array_distinct(
                extract_words("text", strip_tags=False, pattern=KEYWORD_PATTERN)
            )
        ).alias("word")
    )
    keywords = distinct_values(
        sort_limit(
            long_words.groupBy("word").count(), ["-count", "word"], NUM_KEYWORDS
        ),
        "word",
        NUM_KEYWORDS,
    )
    features_df = text_features(documents, "text", keywords)
    for name, feature in (custom or {}).items():
        features_df = map_columns(features_df, *feature, name=name)
    features_df = materialize(
        features_df.select(
            "doc_id",
            "chars",
            "log_length",
            "digits",
            "commas",
            "periods",
            "exclamations",
            "words",
            "distinct_words",
            "has_link",
            "keyword_hits",
            "keywords_present",
            "keyword_counts",
            *(custom or {}),
        )
    )
    keyword_counts = features_df.select(
        "doc_id", F.explode("keyword_counts").alias("keyword", "occurrences")
    )
    OutputWriter(spark, "text_document_features", out_dir).tables(
        document_keywords=keyword_counts.selectExpr("*", "occurrences > 0 AS present")
    )
    return features_df.drop("keyword_counts")


@job
def text_keyword_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_docs: int = 50
) -> DataFrame:
    """Find the frequent words that distinguish high-quality from low-quality documents, using exact tests.

    Writes these ``words`` and a sparse ``keyword_features`` table with a flag and count for each keyword in a document.
    """
    writer = OutputWriter(spark, "text_keyword_enrichment", out_dir)
    labelled = _load_documents(spark, data_dir).join(
        load(spark, data_dir, "labels").where("quality IN (0, 1)"), "doc_id"
    )
    counts = materialize(
        word_counts(labelled, ["doc_id", "quality"], extract_words("text"))
    )
    words = writer.table(
        "words", keyword_enrichment(counts, "doc_id", "quality", min_docs)
    )
    writer.tables(
        keyword_features=semi_join(
            counts, words.where("keyword"), {"term": "word"}
        ).withColumn("present", F.lit(True))
    )
    return words.drop("sample_odds_ratio")

"""Tokenization, term counts, numeric text features and keywords that distinguish two classes of documents."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.distributions import MIN_P_VALUE, evaluate
from tallyworks.functions.stemming import stem
from tallyworks.operators.inference.pairwise import adjust_p_values
from tallyworks.operators.joins import semi_join
from tallyworks.operators.ranking import top_k
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import spread

HTML_TAG_PATTERN = "<[^>]*>"
WORD_PATTERN = r"\p{L}+"
LINK_PATTERN = r"href|www\.[A-Za-z]"
# The most common English function words.
STOP_WORDS = tuple(
    "a an and are as at be by for from in is it of on or that the this to with".split()
)
COUNTED_CHARACTERS = {
    "digits": "[0-9]",
    "commas": ",",
    "periods": r"\.",
    "exclamations": "!",
}
# Approximate size of a text exploded to one row per word, relative to its compressed file size.
WORD_EXPANSION_FACTOR = 32


def extract_words(
    text: ColumnOrName, strip_tags: bool = True, pattern: str = WORD_PATTERN
) -> Column:
    """Split a text into an array of lower-case words."""
    plain_text = F.regexp_replace(text, HTML_TAG_PATTERN, " ") if strip_tags else text
    return F.regexp_extract_all(F.lower(plain_text), F.lit(pattern), 0)


def explode_words(
    df: DataFrame,
    keys: Sequence[str],
    words: ColumnOrName,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``term`` occurrence, with ``occurrences`` of 1. ``keys`` identify and describe a document."""
    # With a plain explode, Spark would add a filter on the array's size and tokenize every text a second time for it.
    tokens_df = df.select(
        *keys, F.explode_outer(words).alias("term"), F.lit(1).alias("occurrences")
    )
    return tokens_df.filter(F.isnotnull("term") & ~F.col("term").isin(list(stop_words)))


def word_counts(
    df: DataFrame,
    keys: Sequence[str],
    words: ColumnOrName,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the output of ``explode_words`` to one row per document and term.

    Texts are repartitioned before tokenization, so words are never shuffled and each task's aggregation is bounded.
    """
    partitioned = spread(df, *keys, growth=WORD_EXPANSION_FACTOR)
    return (
        explode_words(partitioned, keys, words, stop_words)
        .groupBy(*keys, "term")
        .agg(F.count("*").alias("occurrences"))
    )


def _merge_by_stem(
    counts: DataFrame, stems: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Sum the occurrences of terms with the same ``_stem``, dropping terms that are not in ``stems``."""
    keys = [name for name in counts.columns if name not in ("term", "occurrences")]
    grouped = join_group_summary(counts, stems, join_keys, "inner").groupBy(
        *keys, F.col("_stem").alias("term")
    )
    return grouped.agg(F.sum("occurrences").alias("occurrences"))


def tokenize(
    df: DataFrame, keys: Sequence[str], words: Column, stop_words: Sequence[str] = ()
) -> DataFrame:
    """Return ``word_counts`` aggregated by stem. Only the distinct vocabulary passes through Python."""
    counts = materialize(word_counts(df, keys, words, stop_words))
    vocabulary = spread(counts.select("term").distinct(), "term")
    return _merge_by_stem(
        counts, materialize(vocabulary.withColumn("_stem", stem("term"))), ["term"]
    )


def count_top_stems(counts: DataFrame, groups: Sequence[str], top_n: int) -> DataFrame:
    """Aggregate ``explode_words`` or ``word_counts`` output by stem, keeping the ``top_n`` stems per document group.

    The top stems are selected from the vocabulary, so only the matching document rows are shuffled.
    """
    vocabulary = spread(
        counts.groupBy(*groups, "term").agg(F.sum("occurrences").alias("_uses")), "term"
    )
    stemmed_df = materialize(vocabulary.withColumn("_stem", stem("term")))
    totals_df = stemmed_df.groupBy(*groups, "_stem").agg(F.sum("_uses").alias("_uses"))
    top_stems_df = semi_join(
        stemmed_df,
        top_k(totals_df, groups, ["-_uses", "_stem"], top_n),
        [*groups, "_stem"],
    )
    return _merge_by_stem(
        counts, materialize(top_stems_df.drop("_uses")), [*groups, "term"]
    )


def term_frequency(
    counts: DataFrame, keys: Sequence[str], top_n: int, by: str = "occurrences"
) -> DataFrame:
    """Return the ``top_n`` terms per document group, ranked by ``occurrences`` or by number of ``documents``."""
    totals_df = counts.groupBy(*keys, "term").agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("documents")
    )
    ranked_df = top_k(totals_df, keys, [f"-{by}", "term"], top_n, position="position")
    return ranked_df.select(*keys, "position", "term", "occurrences", "documents")


def text_features(df: DataFrame, text: str, keywords: Sequence[str]) -> DataFrame:
    """Add length, character-class, word, link and keyword features of a text column, without a shuffle."""
    body = F.coalesce(text, F.lit(""))
    words_df = df.withColumn("_words", extract_words(body, strip_tags=False))
    hits_df = words_df.withColumn(
        "_hits", F.filter("_words", lambda word: word.isin(list(keywords)))
    )
    counts = {
        "chars": F.length(body),
        **{
            name: F.regexp_count(body, F.lit(pattern))
            for name, pattern in COUNTED_CHARACTERS.items()
        },
        "words": F.size("_words"),
        "distinct_words": F.size(F.array_distinct("_words")),
        "keyword_hits": F.size("_hits"),
        "keywords_present": F.size(F.array_distinct("_hits")),
    }
    features = {name: count.cast("bigint") for name, count in counts.items()}
    features |= {
        "log_length": F.log10(1 + F.length(body)),
        "has_link": body.rlike(LINK_PATTERN),
    }
    keyword_array = F.lit(list(keywords)).cast("array<string>")
    keyword_counts = F.transform(
        keyword_array,
        lambda word: F.size("_hits") - F.size(F.array_remove("_hits", word)),
    )
    features["keyword_counts"] = F.map_from_arrays(keyword_array, keyword_counts)
    return hits_df.withColumns(features).drop("_words", "_hits")


def _hypergeometric_log_weights(
    centre: float, doc_freq: float, size_1: float, size_0: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the possible class 1 counts given the margins, and their unnormalised log-probabilities.

    Counts so far from ``centre`` that their probability underflows are omitted.
    """
    low = max(0, doc_freq - size_0)
    high = min(doc_freq, size_1)
    radius = 100 + 20 * math.sqrt(high - low)
    counts = np.arange(
        max(low, math.floor(centre - radius)),
        min(high, math.ceil(centre + radius)) + 1,
        dtype=float,
    )
    prev = counts[:-1]
    log_ratios = np.log(
        (doc_freq - prev)
        * (size_1 - prev)
        / ((prev + 1) * (size_0 - doc_freq + prev + 1))
    )
    return counts, np.append(0, log_ratios.cumsum())


def fisher_exact(docs_1: float, docs_0: float, size_1: float, size_0: float) -> float:
    """Return the two-sided exact p-value: the total probability of all tables no more likely than the observed one."""
    doc_freq = docs_1 + docs_0
    counts, log_weights = _hypergeometric_log_weights(
        doc_freq * size_1 / (size_1 + size_0), doc_freq, size_1, size_0
    )
    weights = np.exp(log_weights - log_weights.max())
    observed = weights[counts == docs_1].sum()
    return weights[weights <= observed * (1 + 1e-7)].sum() / weights.sum()


def conditional_odds_ratio(
    docs_1: float, docs_0: float, size_1: float, size_0: float
) -> float:
    """Return the conditional maximum-likelihood estimate of the odds ratio, or NaN if any cell is zero."""
    if min(docs_1, docs_0, size_1 - docs_1, size_0 - docs_0) == 0:
        return math.nan
    counts, log_weights = _hypergeometric_log_weights(
        docs_1, docs_1 + docs_0, size_1, size_0
    )
    deviations = counts - docs_1
    log_odds = math.log(docs_1 * (size_0 - docs_0) / (docs_0 * (size_1 - docs_1)))
    step = math.inf
    while abs(step) > 1e-10:
        tilted = log_weights + log_odds * deviations
        weights = np.exp(tilted - tilted.max())
        mean = np.average(deviations, weights=weights)
        step = mean / np.average((deviations - mean) ** 2, weights=weights)
        log_odds -= np.clip(step, -1, 1)
    return math.exp(log_odds)


def keyword_enrichment(
    counts: DataFrame,
    document: str,
    label: str,
    min_docs: int = 50,
    max_p: float = 1e-5,
    min_odds: float = 2,
) -> DataFrame:
    """Test each frequent word in ``word_counts`` output for association with a 0/1 document label.

    A word is a ``keyword`` if its Holm-adjusted exact p-value is below ``max_p`` and its odds ratio exceeds
    ``min_odds`` in either direction.
    """
    class_counts = [
        F.count_if(F.col(label) == value).alias(f"docs_{value}") for value in (1, 0)
    ]
    size_1, size_0 = (
        counts.select(document, label).distinct().agg(*class_counts).first()
    )
    frequent_df = (
        counts.groupBy(F.col("term").alias("word"))
        .agg(*class_counts)
        .filter(f"docs_1 + docs_0 >= {min_docs}")
    )
    contingency_cols = "docs_1", "docs_0", F.lit(size_1), F.lit(size_0)
    sample_odds = (
        f"try_divide(docs_1 * ({size_0}D - docs_0), docs_0 * ({size_1}D - docs_1))"
    )
    tested_df = spread(frequent_df, "docs_1", "docs_0").withColumns(
        {
            "sample_odds_ratio": F.expr(sample_odds),
            "odds_ratio": evaluate(conditional_odds_ratio, *contingency_cols),
            "p_value": evaluate(fisher_exact, *contingency_cols),
        }
    )
    adjusted_df = adjust_p_values(materialize(tested_df), [], "p_value").drop("p_bh")
    has_large_effect = F.isnull("odds_ratio") | ~F.col("odds_ratio").between(
        1 / min_odds, min_odds
    )
    p_values = {
        name: F.when(F.col(name) < MIN_P_VALUE, 0.0).otherwise(F.col(name))
        for name in ("p_value", "p_holm")
    }
    return adjusted_df.withColumns(
        {**p_values, "keyword": (F.col("p_holm") < max_p) & has_large_effect}
    )

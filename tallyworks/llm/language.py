"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1998).

Spark counts the character n-grams of all training texts and smooths the counts. The n-grams are stored unpruned in the
sorted hash arrays of a ``gram_store``, which tasks query to compute a text's cross-entropy in bits per character. The
language with the lowest cross-entropy is predicted, and the text is rejected if that value exceeds a threshold
calibrated on held-out texts. N-grams are never collected to the driver or broadcast.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.draws import uniform
from tallyworks.llm import batches
from tallyworks.llm.columns import with_fields
from tallyworks.llm.gram_store import GramStore, row_hashes, store_folder
from tallyworks.llm.sharing import share
from tallyworks.plans.bounded import collect_bounded
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import map_concurrently

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
# Approximate number of Unicode letters and marks. The mass for unseen characters is spread uniformly over them.
ALPHABET_SIZE = 150_000
# A text is rejected only if it exceeds its language's threshold by this many standard errors, so short ones get leeway.
REJECTION_MARGIN = 3.0
_SPACE_CODE_POINT = ord(" ")


def _normalise_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE_CODE_POINT
    )


@dataclass(frozen=True)
class Grams:
    """N-grams of a batch of texts: one row per ``distinct`` n-gram, each occurrence's row index, and counts per text.

    Letters are lower-cased and the characters between words collapse to a single space. Texts are also left-padded
    with spaces, so every letter and every word-ending space is the last symbol of exactly one n-gram.
    """

    distinct: np.ndarray
    occurrences: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], order: int) -> "Grams":
        """Extract the n-grams of the given order. A text with no letters yields none."""
        decoded = (text.decode(errors="replace") for text in texts)
        padded = [
            " " * (order - 1) + (f"{text} " if any(map(str.isalpha, text)) else "")
            for text in decoded
        ]
        lengths = np.array([len(text) for text in padded], np.int64)
        symbols = batches.map_characters(
            batches.code_points(padded), _normalise_character, np.uint32
        )

        is_padding = np.zeros(len(symbols), bool)
        is_padding[(np.cumsum(lengths) - lengths)[:, None] + np.arange(order - 1)] = (
            True
        )
        is_target = symbols != _SPACE_CODE_POINT
        is_target[1:] |= symbols[:-1] != _SPACE_CODE_POINT
        keep_mask = is_padding | is_target
        symbols = symbols[keep_mask]
        starts = np.flatnonzero(is_target[keep_mask]) - (order - 1)

        hashes = batches.rolling_reduce(
            symbols.astype(np.uint64), order, batches.combine_hashes
        )
        occurrences, unique_hashes = pd.factorize(hashes[starts], size_hint=1 << 15)
        unique_starts = np.empty(len(unique_hashes), np.int64)
        unique_starts[occurrences] = starts
        counts = batches.segment_sums(is_target, lengths).astype(np.int64)
        return cls(
            symbols[unique_starts[:, None] + np.arange(order)], occurrences, counts
        )


@dataclass(frozen=True)
class CharacterModels:
    """Character n-gram models, one per language."""

    order: int
    store: GramStore

    @property
    def languages(self) -> list[str]:
        """The languages seen in training, in sorted order."""
        return list(self.store.files)

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each language, the probability of each n-gram's last symbol given its context."""
        suffixes = [ngrams[:, start:] for start in reversed(range(self.order))]
        hashes, contexts = (
            np.concatenate([row_hashes(suffix[:, :end]) for suffix in suffixes])
            for end in (None, -1)
        )
        hashes, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        for language in self.languages:
            prob = 1 / ALPHABET_SIZE
            lookup_result = self.store.look_up(
                language, hashes, contexts[first_indices]
            )
            for discounted_prob, context_mass in zip(
                *lookup_result[:, inverse.reshape(self.order, -1)]
            ):
                prob = discounted_prob + (1 - context_mass) * prob
            yield prob

    def cross_entropies(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol for each text (row) and language (column), and the symbol count of each text."""
        ngrams = Grams.of(texts, self.order)
        bits = np.zeros((len(texts), len(self.languages)))
        for column, prob in enumerate(self.probabilities(ngrams.distinct)):
            bits[:, column] = batches.segment_sums(
                (-np.log2(prob)).take(ngrams.occurrences), ngrams.counts
            )
        return bits / np.maximum(ngrams.counts, 1)[:, None], ngrams.counts


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models with each language's cross-entropy threshold and per-symbol standard deviation."""

    models: CharacterModels
    limits: np.ndarray
    spreads: np.ndarray

    def identify(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Compute the output columns of ``identify_languages`` for a batch of texts."""
        entropies, lengths = self.models.cross_entropies(texts)
        scorable = (lengths > 0) & bool(self.models.languages)
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        min_bits = np.zeros(len(texts))
        rejected = lengths == 0
        if scorable.any():
            entropies = entropies[scorable]
            lengths = lengths[scorable]
            best, min_bits[scorable] = entropies.argmin(axis=1), entropies.min(axis=1)
            posterior = 1 / np.exp2(
                (min_bits[scorable, None] - entropies) * lengths[:, None]
            ).sum(axis=1)
            excess = (min_bits[scorable] - self.limits[best]) * np.sqrt(
                lengths
            ) / self.spreads[best] - REJECTION_MARGIN
            language[scorable] = np.array(self.models.languages, object)[best]
            score[scorable], rejected[scorable] = (
                posterior * (1 - np.tanh(excess / 2)) / 2,
                excess > 0,
            )
        cross_entropy = np.ma.masked_array(min_bits, ~scorable)
        return {
            "lang_pred": language,
            "score": score,
            "cross_entropy": cross_entropy,
            "rejected": rejected,
        }


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams into ``(lang, reserved, gram, count)`` rows, pre-aggregating within tasks before the shuffle."""

    def count_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            labels = batch.select(["lang", "reserved"])
            for rows in (
                labels.to_pandas().groupby(["lang", "reserved"]).indices.values()
            ):
                texts = batch["text"].take(rows)
                for batch_slice in batches.iter_batch_slices(texts):
                    ngrams = Grams.of(texts[batch_slice].to_pylist(), order)
                    ngram_strings = pa.array(
                        ngrams.distinct.view(f"U{order}").ravel(), pa.string()
                    )
                    keys = labels.take(
                        np.full(len(ngram_strings), rows[0])
                    ).append_column("gram", ngram_strings)
                    yield keys.append_column(
                        "count", pa.array(np.bincount(ngrams.occurrences))
                    )

    texts_df = labelled_df.select(
        "lang", "reserved", batches.text_bytes().alias("text")
    )
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "lang string, reserved boolean, gram string, count bigint"
    )
    return partial_counts_df.groupBy("lang", "reserved", "gram").agg(
        F.sum("count").alias("count")
    )


def _add_continuation_counts(counts_df: DataFrame, order: int) -> DataFrame:
    """Add the lower-order n-grams with their continuation counts (the number of distinct preceding symbols)."""
    highest_order_df = counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    suffixes = F.array(
        *[F.substring("gram", start, order) for start in range(1, order)]
    )
    suffixes_df = highest_order_df.select(
        "lang", F.explode(suffixes).alias("gram")
    ).distinct()
    return highest_order_df.union(
        suffixes_df.groupBy("lang", F.substring("gram", 2, order).alias("gram")).count()
    )


def _compute_discounts(ngrams_df: DataFrame) -> DataFrame:
    """Estimate the Kneser-Ney ``discount`` for each language and n-gram length."""
    n1, n2 = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    return ngrams_df.groupBy("lang", F.length("gram").alias("length")).agg(
        discount.alias("discount")
    )


def _build_smoothed_models(
    counts_df: DataFrame, folder: str, order: int, shard_grams: int
) -> CharacterModels:
    """Build smoothed models from all n-grams. The mass removed by discounting goes to the next lower order."""
    ngrams_df = materialize(_add_continuation_counts(counts_df, order))
    sizes = dict(
        collect_bounded(ngrams_df.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    # Window partitions are bounded by the alphabet size, as a context has at most one n-gram per character.
    context_window = Window.partitionBy("lang", F.left("gram", F.length("gram") - 1))
    totals_df = ngrams_df.withColumns(
        {"total": F.sum("count").over(context_window), "length": F.length("gram")}
    )
    joined_df = totals_df.join(
        materialize(_compute_discounts(ngrams_df)), ["lang", "length"]
    )
    probs_df = joined_df.selectExpr(
        "lang", "gram", "(count - discount) / total AS share"
    )
    return CharacterModels(
        order, GramStore.write(probs_df, folder, sizes, order, shard_grams)
    )


def _entropy_histogram(held_out_df: DataFrame, models: CharacterModels) -> pd.DataFrame:
    """Count texts per model by binned cross-entropy and length. ``own`` flags texts in the model's language."""
    shared_models = share(held_out_df.sparkSession, models)

    def score_batch(texts: list[bytes]) -> dict[str, object]:
        entropies, lengths = shared_models.value.cross_entropies(texts)
        return {"entropies": entropies.tolist(), "symbols": lengths}

    wide_df = with_fields(
        held_out_df,
        batches.map_texts(score_batch, "entropies array<double>, symbols bigint"),
    )
    long_df = wide_df.where("symbols > 0").select(
        "lang", "symbols", F.posexplode("entropies").alias("column", "bits")
    )
    model = F.get(F.lit(models.languages).cast("array<string>"), F.col("column"))
    bins = long_df.groupBy(
        model.alias("model"),
        (model == F.col("lang")).alias("own"),
        (F.rint(F.col("bits") * 64) / 64).alias("bits"),
        F.pow(2.0, F.rint(F.log2("symbols"))).alias("symbols"),
    )
    return bins.count().toArrow().to_pandas()


def _calibrate(bins: pd.DataFrame, false_rejection: float) -> tuple[float, float]:
    """Estimate one model's rejection threshold and per-symbol standard deviation.

    If its language has no held-out texts, the threshold falls back to the entropy of a uniform distribution.
    """

    def weighted_quantile(values: pd.Series, q: float) -> float:
        return float(
            np.quantile(
                values, q, weights=bins["count"][values.index], method="inverted_cdf"
            )
        )

    uniform_entropy = float(np.log2(ALPHABET_SIZE))
    positives = bins[bins["own"]]
    negatives = bins[~bins["own"]]
    if positives.empty:
        return uniform_entropy, 1.0
    median = weighted_quantile(positives["bits"], 0.5)
    midpoint = (
        median
        + (
            uniform_entropy
            if negatives.empty
            else weighted_quantile(negatives["bits"], 0.5)
        )
    ) / 2
    robust_std = 1.4826 * weighted_quantile(
        (positives["bits"] - median).abs() * np.sqrt(positives["symbols"]), 0.5
    )
    return max(
        weighted_quantile(positives["bits"], 1 - false_rejection), midpoint
    ), max(robust_std, 1.0)


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    shard_grams: int = 2_000_000,
    reserved_share: float = 0.1,
    false_rejection: float = 0.001,
) -> LanguageIdentifier:
    """Fit a language identifier on ``text`` and ``lang``. Rows with a null in either are dropped; duplicates are kept.

    The models are not pruned. ``shard_grams`` bounds the number of n-grams that one task sorts and writes, and does
    not affect the results.

    Rejection is calibrated on a held-out ``reserved_share`` of the texts, scored by models trained without those texts
    or their duplicates. A language's threshold is the cross-entropy exceeded by at most a ``false_rejection`` fraction
    of its own texts, but no lower than the midpoint between their median and the median for texts in other languages.
    The final models are trained on all texts, including the held-out ones.
    """
    if order < 2:
        raise ValueError("a character model needs n-grams of at least two symbols")
    if shard_grams < 1:
        raise ValueError("a shard needs room for at least one n-gram")
    is_held_out = uniform("calibration", "text") < reserved_share
    labelled_df = docs.select(
        F.col("lang").cast("string"), "text", is_held_out.alias("reserved")
    ).dropna()
    counts_df = materialize(_count_ngrams(labelled_df, order))
    spark = docs.sparkSession
    with store_folder(spark, keep=False) as interim_folder, store_folder(
        spark, keep=True
    ) as folder:
        inputs = (counts_df.where("NOT reserved"), interim_folder), (counts_df, folder)
        interim, final = map_concurrently(
            spark,
            lambda args: _build_smoothed_models(*args, order, shard_grams),
            inputs,
        )
        bins = _entropy_histogram(labelled_df.where("reserved"), interim)
    calibrations = [
        _calibrate(bins[bins["model"] == language], false_rejection)
        for language in final.languages
    ]
    return LanguageIdentifier(final, *np.reshape(calibrations, (-1, 2)).T)


def _predict_language(
    docs: DataFrame, identifier: LanguageIdentifier, schema: str
) -> Column:
    shared_identifier = share(docs.sparkSession, identifier)
    return batches.map_texts(
        lambda texts: shared_identifier.value.identify(texts), schema
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, based only on each row's full ``text``.

    ``lang_pred`` is the most likely language, even for a ``rejected`` text. ``score``, from 0 to 1, is that language's
    posterior, scaled down as the text nears the rejection threshold and below 0.5 beyond it. A text that is null or
    has no letters is ``und``, scores 0 and is rejected. If the identifier has no languages, for example because no
    training row had a label, all other texts are also ``und`` but are not rejected.

    Rows are scored independently, so duplicates are preserved and empty input gives empty output. The four columns
    overwrite input columns of the same name. Memory use is proportional to text length.
    """
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_fields(docs, _predict_language(docs, identifier, schema))


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that ``identify_languages`` would reject. The schema is unchanged."""
    return docs.where(
        ~_predict_language(docs, identifier, "rejected boolean")["rejected"]
    )

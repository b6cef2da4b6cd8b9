"""Text quality scoring with an additive model over character, word, line and repetition features.

The features are language-agnostic. Spark extracts them from the labelled sample for training and from every text for
scoring. The model is a small set of lookup tables (see ``additive``) that can be inspected to explain a score.
"""

import unicodedata
from collections import Counter
from itertools import product
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.draws import uniform
from tallyworks.llm.additive import AdditiveModel, fit_additive_model, sigmoid
from tallyworks.llm.batches import code_points, map_characters, map_texts
from tallyworks.llm.columns import with_fields
from tallyworks.llm.samples import bounded_sample
from tallyworks.plans.bounded import create_local_dataframe

MAX_TRAINING_ROWS = 100_000

_CHARACTER_KINDS = ("lower", "upper", "digit", "space", "stop", "pause", "symbol")
_STOPS, _PAUSES = ".!?。！？…", ",;:、，"
_SENTENCE_ENDS = tuple(mark.encode() for mark in _STOPS + '"”')

FEATURES = (
    *(f"{kind}_share" for kind in _CHARACTER_KINDS),
    "words",
    "mean_word_length",
    "word_length_spread",
    "longest_word",
    "short_word_share",
    "alphabetic_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "lines",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    checks = {
        "upper": category in ("Lu", "Lt"),
        "lower": category[0] in "LM",
        "digit": category[0] == "N",
        "space": character.isspace(),
        "stop": character in _STOPS,
        "pause": character in _PAUSES,
    }
    return _CHARACTER_KINDS.index(
        next((kind for kind, is_match in checks.items() if is_match), "symbol")
    )


def _character_ratios(texts: list[bytes]) -> np.ndarray:
    decoded = [text.decode(errors="replace") for text in texts]
    lengths = np.array([len(text) for text in decoded], np.int64)
    num_kinds = len(_CHARACTER_KINDS)
    flat_indices = np.repeat(
        np.arange(len(texts)) * num_kinds, lengths
    ) + map_characters(code_points(decoded), _classify_char, np.uint8)
    return (
        np.bincount(flat_indices, minlength=len(texts) * num_kinds).reshape(
            -1, num_kinds
        )
        / np.maximum(lengths, 1)[:, None]
    )


def _word_and_line_features(text: bytes) -> tuple[float, ...]:
    words = text.split()
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    if not words:
        return (0.0,) * (len(FEATURES) - len(_CHARACTER_KINDS))
    num_words = len(words)
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64)
    mean_length = lengths.sum() / num_words
    return (
        num_words,
        mean_length,
        max(lengths @ lengths / num_words - mean_length**2, 0) ** 0.5,
        lengths.max(),
        np.count_nonzero(lengths <= 3) / num_words,
        sum(map(bytes.isalpha, words)) / num_words,
        len(word_counts) / num_words,
        max(word_counts.values()) / num_words,
        sum(map(eq, words, words[1:])) / num_words,
        len(lines),
        num_words / len(lines),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    )


def text_features(texts: list[bytes]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Empty texts get all zeros."""
    word_line_features = np.reshape(
        [_word_and_line_features(text) for text in texts],
        (-1, len(FEATURES) - len(_CHARACTER_KINDS)),
    )
    return np.hstack([_character_ratios(texts), word_line_features])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    **options: int,
) -> AdditiveModel:
    """Fit a quality model on ``(doc_id, text)`` docs and ``(doc_id, quality)`` labels, where 1 is good and 0 is bad.

    Training uses a deterministic sample of at most ``max_training_rows`` labelled texts. Other label values and labels
    with no matching document are ignored. Rows are deduplicated, and null texts are treated as empty. If there are no
    valid labels, every text scores 0.5. See ``fit_additive_model`` for ``options``.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        bounded_sample(matched_labels, max_training_rows, "doc_id", "quality")
    )
    features_struct = map_texts(
        lambda texts: {"features": text_features(texts).tolist()},
        "features array<double>",
    )
    examples = with_fields(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"), features_struct
    ).drop("text")
    # Multiple texts can share a doc_id, so reapply the row limit after the join.
    sample = (
        examples.distinct()
        .orderBy(uniform("sample", *examples.columns))
        .limit(max_training_rows)
        .toArrow()
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, sample["quality"].to_numpy(), **options)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, based only on its full ``text``.

    Null texts are scored as empty. Duplicates are preserved, empty input gives empty output, and an existing ``score``
    column is overwritten. Memory use is linear in text length.
    """
    score_struct = map_texts(
        lambda texts: {"score": sigmoid(model.log_odds(text_features(texts)))},
        "score double",
    )
    return with_fields(docs, score_struct)


def shape_functions(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return one row per lookup table cell, with its ``features``, upper bin edges and log-odds contribution."""
    rows = [
        (
            [FEATURES[feature_index] for feature_index in term.features],
            list(upper_edges),
            float(log_odds),
        )
        for term in model.terms
        for upper_edges, log_odds in zip(
            product(*[[*edges, np.inf] for edges in term.edges]), term.table.flat
        )
    ]
    return create_local_dataframe(
        spark, rows, "features array<string>, up_to array<double>, log_odds double"
    )

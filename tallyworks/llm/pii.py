"""PII detection using weak supervision.

In the first pass, regex, gazetteer and context labelers vote on every candidate span in the corpus. Labeler accuracies
are estimated from all the votes, and the resulting soft labels train a span classifier (see ``weak_labels``). The
second pass applies the classifier. Neither pass shuffles text, and no PII values are stored between passes.

Valid email addresses, IP addresses, card numbers and international phone numbers are always reported. The classifier
detects the other kinds, and reports mistyped values of those four as ``likely_<kind>``.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_texts
from tallyworks.llm.columns import unique_column_name, with_fields
from tallyworks.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    Candidate,
    Labeler,
    candidates,
    extend_labelers,
    validity,
)
from tallyworks.llm.samples import bounded_sample
from tallyworks.llm.spans import SPANS_SCHEMA, replace_spans
from tallyworks.llm.weak_labels import (
    FEATURE_SLOTS,
    LabelModel,
    hash_features,
    fit_label_model,
    fit_logistic,
    collect_vote_arrays,
)
from tallyworks.plans.bounded import collect_bounded
from tallyworks.plans.lineage import materialize

MAX_EXAMPLES = 55_000
MAX_GAZETTEER_NAMES = 2_000_000

_EXAMPLE_SCHEMA = "struct<kind: int, start: int, votes: array<tinyint>, certain: boolean, slots: array<int>>"


def _is_certain(candidate: Candidate) -> bool:
    return candidate.kind in BASE_KINDS and validity(candidate) > 0


def _extract_votes_and_features(
    candidate: Candidate, labelers: Sequence[Labeler]
) -> tuple[list[int], list[int]]:
    """Return a candidate's labeler votes and hashed feature indices (kind, votes, shape and context words)."""
    votes = [labeler.vote(candidate) for labeler in labelers]
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "0", candidate.value))
    features = [
        f"kind {candidate.kind}",
        f"shape {shape}",
        *(f"{labeler.name} {vote}" for labeler, vote in zip(labelers, votes) if vote),
        *(f"before {candidate.kind} {word}" for word in candidate.before[-2:]),
        *(f"after {candidate.kind} {word}" for word in candidate.after),
    ]
    return votes, hash_features(features)


@dataclass(frozen=True)
class SpanClassifier:
    """A trained PII span classifier: its labelers, fitted label model and logistic regression weights."""

    labelers: Sequence[Labeler]
    label_model: LabelModel
    weights: np.ndarray

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return all valid ``BASE_KINDS`` spans, plus non-overlapping predicted spans chosen greedily by score."""
        selected, predicted = [], []
        for candidate in candidates(text):
            span = (candidate.start, KINDS.index(candidate.kind), candidate.end)
            if _is_certain(candidate):
                selected.append((*span, candidate.kind))
            elif (
                log_odds := self.weights[
                    _extract_votes_and_features(candidate, self.labelers)[1]
                ].sum()
            ) > 0:
                predicted.append(
                    (
                        -log_odds,
                        *span,
                        (
                            f"likely_{candidate.kind}"
                            if candidate.kind in BASE_KINDS
                            else candidate.kind
                        ),
                    )
                )

        covered = np.zeros(len(text) if predicted else 0, bool)
        for start, _, end, _ in selected:
            covered[start:end] = True
        for _, start, kind_index, end, kind in sorted(predicted):
            if not covered[start:end].any():
                covered[start:end] = True
                selected.append((start, kind_index, end, kind))
        return [(kind, start, end) for start, _, end, kind in sorted(selected)]


def _label_candidates(docs: DataFrame, labelers: Sequence[Labeler]) -> DataFrame:
    def iter_examples(text: bytes) -> Iterator[tuple]:
        for candidate in candidates(text.decode(errors="replace")):
            votes, feature_indices = _extract_votes_and_features(candidate, labelers)
            yield KINDS.index(candidate.kind), candidate.start, votes, _is_certain(
                candidate
            ), feature_indices

    examples_struct = map_texts(
        lambda texts: {"found": [list(iter_examples(text)) for text in texts]},
        f"found array<{_EXAMPLE_SCHEMA}>",
    )
    return with_fields(docs.select("text"), examples_struct).select(
        F.xxhash64("text").alias("origin"), F.inline("found")
    )


def _label_model_weights(labelers: Sequence[Labeler], model: LabelModel) -> np.ndarray:
    """Return initial weights that reproduce the label model. Features absent from the sample keep these weights."""
    log_odds = {
        f"kind {kind}": np.log(prior / (1 - prior))
        for kind, prior in zip(KINDS, model.shares)
    }
    for labeler, accuracy in zip(labelers, model.reliabilities):
        log_odds |= {
            f"{labeler.name} {vote}": vote * np.log(accuracy / (1 - accuracy))
            for vote in (1, -1)
        }
    return np.bincount(hash_features(log_odds), list(log_odds.values()), FEATURE_SLOTS)


def gazetteer_labelers(names: DataFrame) -> list[Labeler]:
    """Return the default labelers, extended with each ``name`` whose ``kind`` is ``given`` or ``family``."""
    name_rows = collect_bounded(
        names.select("kind", F.lower("name")).dropna().distinct(),
        MAX_GAZETTEER_NAMES,
        "names",
    )
    return extend_labelers(
        *[
            {name for kind, name in name_rows if kind == target_kind}
            for target_kind in ("given", "family")
        ]
    )


def fit_span_classifier(
    docs: DataFrame,
    labelers: Sequence[Labeler] = LABELERS,
    max_examples: int = MAX_EXAMPLES,
) -> SpanClassifier:
    """Train a span classifier on the unlabelled ``text`` column.

    Labeler accuracies are estimated from all candidates. The classifier is fitted on a deterministic sample of at most
    ``max_examples``, with an equal quota per kind. If there are no candidates, each labeler keeps its prior ``trust``.
    """
    candidate_votes = materialize(_label_candidates(docs, labelers))
    model = fit_label_model(
        candidate_votes, len(KINDS), [labeler.trust for labeler in labelers]
    )
    sample = bounded_sample(
        candidate_votes, max_examples // len(KINDS), "origin", "start", by="kind"
    )
    *vote_arrays, feature_indices = collect_vote_arrays(sample, len(labelers), "slots")
    weights = fit_logistic(
        feature_indices,
        model.chances(*vote_arrays),
        _label_model_weights(labelers, model),
    )
    return SpanClassifier(labelers, model, weights)


def detect_pii(
    docs: DataFrame, classifier: SpanClassifier, column: str = "spans"
) -> DataFrame:
    """Add the ``(kind, start, end)`` PII spans in each full ``text``, sorted by start and then by ``KINDS`` order.

    Null and empty texts have no spans. Rows are processed independently, so duplicates are preserved and empty input
    gives empty output. ``column`` is overwritten if it already exists. Memory use is linear in text length.
    """

    def find_spans(texts: list[bytes]) -> dict[str, list]:
        return {
            "spans": [classifier.spans(text.decode(errors="replace")) for text in texts]
        }

    return docs.withColumn(
        column, map_texts(find_spans, f"spans {SPANS_SCHEMA}")["spans"]
    )


def redact_pii(
    docs: DataFrame, classifier: SpanClassifier, replacement: str = "[PERSONAL]"
) -> DataFrame:
    """Redact all detected PII in ``text``. No rows are dropped; null texts and texts without PII are unchanged."""
    spans_column = unique_column_name(docs, "spans")
    docs_with_spans = detect_pii(docs, classifier, spans_column)
    return docs_with_spans.withColumn(
        "text", replace_spans(F.col("text"), F.col(spans_column), replacement)
    ).drop(spans_column)

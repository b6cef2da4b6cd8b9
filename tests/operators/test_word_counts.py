"""Test word counting, where the task count scales with the input text size."""

from tallyworks.operators.text import word_counts, extract_words
from tests.traffic import shuffled


def test_word_counts_aggregate_per_document_without_shuffling_tokens(spark, table):
    words = [first + second for first in "abcdefghij" for second in "klmnopqrst"]
    docs_df = table(
        "id int, text string",
        [(1, " ".join(words)), (2, " ".join(words)), (1, " ".join(words)), (3, None)],
    )
    with shuffled(spark) as shuffle_metrics:
        counts = sorted(
            map(tuple, word_counts(docs_df, ["id"], extract_words("text")).collect())
        )
    assert counts == [(doc_id, word, 3 - doc_id) for doc_id in (1, 2) for word in words]
    assert 0 < shuffle_metrics.rows < len(words)

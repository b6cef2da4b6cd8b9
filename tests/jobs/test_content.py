from collections import Counter
from fractions import Fraction
from html.parser import HTMLParser
from math import comb, log

import numpy as np
import pandas as pd
import pytest
import regex

from tallyworks.functions.stemming import stem_word
from tallyworks.jobs.content import documents, embeddings
from tallyworks.operators.markup import BLOCK_TAGS
from tallyworks.operators.text import STOP_WORDS
from tests import brute_force
from tests.made_up import write_tables
from tests.support import assert_same_rows, rows, parametrize_runs


def words(text, strip_tags=True):
    plain_text = regex.sub("<[^>]*>", " ", text or "") if strip_tags else text or ""
    return regex.findall(r"\p{L}+", plain_text.lower())


class ReferenceHtmlParser(HTMLParser):
    """Extract a page's paragraphs and links using the standard library HTML parser."""

    def __init__(self, page):
        super().__init__()
        self.paragraphs = []
        self.links = []
        self.inside = False
        self.feed(regex.sub("</?[a-zA-Z!][^>]*$", "", page))
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside = tag == "p" or (self.inside and tag not in BLOCK_TAGS)
        self.paragraphs += [""] * (tag == "p")
        self.links += [value for name, value in attrs if (tag, name) == ("a", "href")]
        self.handle_data(" " * (tag == "br"))

    def handle_endtag(self, tag):
        self.inside &= tag not in BLOCK_TAGS

    def handle_data(self, data):
        if self.inside and not self.cdata_elem:
            self.paragraphs[-1] += data


@parametrize_runs(documents.page_paragraphs_links)
def test_paragraphs_and_links_match_stdlib_parser(run):
    expected = []
    for page in run.sql("FROM pages WHERE html IS NOT NULL").itertuples():
        parser = ReferenceHtmlParser(page.html)
        texts = filter(
            None,
            (
                regex.sub("[ \t\n\f\r]+", " ", text).strip(" ")
                for text in parser.paragraphs
            ),
        )
        for kind, values in (("paragraph", texts), ("link", parser.links)):
            expected += [
                (page.page_id, kind, position, value)
                for position, value in enumerate(values, 1)
            ]
    assert_same_rows(run.table, pd.DataFrame(expected, columns=run.table.column_names))


@parametrize_runs(documents.text_term_frequency)
def test_top_terms_match_reference_counts(run):
    expected = []
    for lang, texts in (
        run.sql("SELECT coalesce(lang, '(missing)') AS lang, text FROM documents")
        .groupby("lang")
        .text
    ):
        tokens = [
            [word for word in words(text) if word not in STOP_WORDS] for text in texts
        ]
        stems = {word: stem_word(word) for word in set().union(*tokens)}
        term_freq = Counter(stems[word] for document in tokens for word in document)
        doc_freq = Counter(
            term for document in tokens for term in set(map(stems.get, document))
        )
        top_terms = sorted(term_freq, key=lambda term: (-term_freq[term], term))[:100]
        expected += [
            (lang, rank, term, term_freq[term], doc_freq[term])
            for rank, term in enumerate(top_terms, 1)
        ]
    assert_same_rows(run.table, pd.DataFrame(expected, columns=run.table.column_names))
    assert (
        run.output("document_terms").occurrences.sum() == run.rows().occurrences.sum()
    )


@parametrize_runs(documents.text_document_features)
def test_document_features_match_reference_counts(run):
    texts = run.sql("FROM documents").set_index("doc_id").text.fillna("")
    tokens = texts.map(lambda text: words(text, strip_tags=False))
    doc_freq = Counter(
        word for document in tokens for word in set(document) if len(word) >= 5
    )
    keywords = set(sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:20])
    expected = [
        (
            doc_id,
            len(text),
            np.log10(1 + len(text)),
            sum(map(text.count, "0123456789")),
            *map(text.count, ",.!"),
            len(doc_tokens),
            len(set(doc_tokens)),
            bool(regex.search(r"href|www\.[A-Za-z]", text)),
            sum(word in keywords for word in doc_tokens),
            len(keywords.intersection(doc_tokens)),
        )
        for (doc_id, text), doc_tokens in zip(texts.items(), tokens)
    ]
    assert_same_rows(run.table, pd.DataFrame(expected, columns=run.table.column_names))
    keyword_counts = run.output("document_keywords")
    assert len(keyword_counts) == len(texts) * len(keywords)
    assert keyword_counts.occurrences.sum() == run.rows().keyword_hits.sum()


def test_supports_custom_document_features(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {
            "documents": [
                (1, "Why? Why not?", "en", "web", 13),
                (2, None, None, None, 0),
            ]
        },
    )
    custom = {
        "questions": documents.CustomFeature(
            ["text"], lambda text: text.str.count(r"\?"), "int"
        )
    }
    features = documents.text_document_features(spark, data_dir, custom=custom)
    assert rows(features.select("doc_id", "questions", "keyword_hits")) == [
        (1, 2, 0),
        (2, None, 0),
    ]


@parametrize_runs(documents.text_keyword_enrichment)
def test_keyword_enrichment_matches_fisher_exact_test(run):
    labelled = run.sql(
        "FROM documents JOIN labels USING (doc_id) WHERE quality IN (0, 1)"
    )
    classes = [
        [
            set(tokens)
            for tokens in map(words, labelled.text[labelled.quality == q])
            if tokens
        ]
        for q in (1, 0)
    ]
    pos_freq, neg_freq = (
        Counter(word for document in group for word in document) for group in classes
    )
    result = run.rows("p_value")
    expected = {
        (word, pos_freq[word], neg_freq[word])
        for word, count in (pos_freq + neg_freq).items()
        if count >= 50
    }
    assert set(zip(result.word, result.docs_1, result.docs_0)) == expected
    for row in result.iloc[:: 1 + len(result) // 100].itertuples():
        doc_freq = row.docs_1 + row.docs_0
        weights = {
            k: w
            for k in range(doc_freq + 1)
            if (w := comb(len(classes[0]), k) * comb(len(classes[1]), doc_freq - k))
        }
        p = Fraction(
            sum(w for w in weights.values() if w <= weights[row.docs_1]),
            sum(weights.values()),
        )
        assert row.p_value == pytest.approx(float(p), rel=1e-7, abs=1e-12)
        assert np.isnan(row.odds_ratio) == (row.docs_1 in (min(weights), max(weights)))
        if not np.isnan(row.odds_ratio):
            log_w = np.array(
                [log(w) + k * log(row.odds_ratio) for k, w in weights.items()]
            )
            assert np.average(
                list(weights), weights=np.exp(log_w - log_w.max())
            ) == pytest.approx(row.docs_1, rel=1e-9)
    assert np.allclose(
        result.p_holm, brute_force.holm(result.p_value), atol=1e-12 * len(result)
    )
    assert (
        result.keyword == ((result.p_holm < 1e-5) & ~result.odds_ratio.between(0.5, 2))
    ).all()


def get_valid_embeddings(run):
    """Return the valid rows after checking the row count and that exactly the invalid embeddings were rejected."""
    input_df = run.sql("SELECT vec_id, embedding FROM embeddings")
    result = run.rows().merge(input_df)
    dimensions = result.embedding.map(
        lambda x: len(x) if np.ndim(x) and np.isfinite(x).all() else -1
    )
    assert len(result) == len(input_df)
    assert (result.rejected.isna() == (dimensions == dimensions.mode()[0])).all()
    return result[result.rejected.isna()]


@parametrize_runs(embeddings.embedding_components)
def test_embedding_components_match_svd(run):
    result = get_valid_embeddings(run)
    points = np.stack(result.embedding).astype(float)
    u, singular_values, _ = np.linalg.svd(
        (points - points.mean(0)) / points.std(0, ddof=1), full_matrices=False
    )
    assert np.allclose(
        result[["pc1", "pc2"]].abs(), np.abs(u * singular_values)[:, :2], atol=1e-7
    )


@parametrize_runs(embeddings.embedding_label_vote)
def test_predicted_labels_match_brute_force_knn(run):
    result = get_valid_embeddings(run)
    train = result[result.split == "train"]
    queries = result[result.split != "train"]
    distances = brute_force.squared_distances(
        *(np.stack(df.embedding).astype(float) for df in (queries, train))
    )
    assert list(queries.predicted) == [
        train.label.iloc[nearest].mode()[0] for nearest in distances.argsort()[:, :5]
    ]
    assert (
        run.output("test_classes").tp.sum()
        == (queries.predicted == queries.label).sum()
    )

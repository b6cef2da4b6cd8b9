"""End-to-end tests for the corpus pipeline. The credential is synthetic."""

import corpus_pipeline
from tallyworks.plans.lineage import materialize
from tests.llm.corpus import SCHEMAS, SYLLABLES, generate_text, write_tables

QUESTION = generate_text("question", 40)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 120, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 30)
]
BAD_DOCS_BY_STAGE = {
    "language_id": [
        (100, None, "aa"),
        (101, "", None),
        (102, "Съешь же ещё этих мягких булок. " * 9, None),
    ],
    "simhash_near_dedup": [
        (110, CLEAN_DOCS[0][1], "aa"),
        (111, CLEAN_DOCS[3][1].upper(), "aa"),
        CLEAN_DOCS[5],
    ],
    "benchmark_decontamination": [
        (120, f"{generate_text('host', 100)} {QUESTION}", "aa")
    ],
    "secret_scan": [],
}
DOC_WITH_SECRET = (130, f"{generate_text('leak', 200)} token={'5e' * 10}", "aa")


def test_each_stage_removes_its_injected_bad_data(spark, table, tmp_path):
    data_dir = write_tables(tmp_path, benchmark=[(1, QUESTION)])
    remaining_docs = [
        *CLEAN_DOCS,
        DOC_WITH_SECRET,
        *(row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs),
    ]
    schema = (
        SCHEMAS["documents"] + ", score int, key int, row int, spans int, `a.b` int"
    )
    docs = table(
        schema,
        [
            (*row, [None, "books", "web"][row[0] % 3], None, 1, 2, 3, 4, 5)
            for row in remaining_docs
        ],
    )

    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, data_dir))
        for row in BAD_DOCS_BY_STAGE[name]:
            remaining_docs.remove(row)
        assert docs.dtypes == table(schema).dtypes
        assert sorted(row["doc_id"] for row in docs.collect()) == sorted(
            row[0] for row in remaining_docs
        )

    redacted = f"{generate_text('leak', 200)} [REDACTED]"
    texts = {row["doc_id"]: (row["text"], row["n_chars"]) for row in docs.collect()}
    assert texts == {
        **{doc_id: (text, None) for doc_id, text, _ in CLEAN_DOCS},
        130: (redacted, len(redacted)),
    }
    word_counts = {"books": 0, "web": 0, None: 0}
    for row in mix_stage(spark, docs, data_dir).collect():
        word_counts[row["source"]] += len(row["text"].split())
    assert all(
        abs(count - 11_001 * weight / 8) <= 201
        for count, weight in zip(word_counts.values(), (5, 2, 1))
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    mixed = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=[], benchmark=[])
    )
    assert mixed.count() == 0 and mixed.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy",
    ]

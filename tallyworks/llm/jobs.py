"""Jobs that run each corpus operator on a directory of Parquet tables and report one row per document or match."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.alignment import (
    SentencePieceVocabulary,
    align_tokenizers,
    count_links,
    score_links,
)
from tallyworks.llm.byte_pairs import BytePairs, decode_tokens, encode_texts
from tallyworks.llm.collocations import count_phrases, mine_collocations
from tallyworks.llm.credentials import PATTERN_KINDS, find_secrets
from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.language import fit_language_identifier, identify_languages
from tallyworks.llm.licences import scan_licences
from tallyworks.llm.mixing import plan_mix
from tallyworks.llm.pii import detect_pii, fit_span_classifier
from tallyworks.llm.pii_labelers import BASE_KINDS
from tallyworks.llm.quality import fit_quality_model, score_quality
from tallyworks.llm.search import quantise, top_inner_products
from tallyworks.llm.simhash import near_duplicate_groups
from tallyworks.llm.spans import format_spans
from tallyworks.llm.substrings import remove_repeated_passages
from tallyworks.plans.lineage import materialize

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and select the given columns, or all columns if none are given."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")


def _load_texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text", *extra_columns)


def _held_out(n_folds: int, fold: int) -> Column:
    """Flag the rows assigned to ``fold`` by the CRC-32 of their ``doc_id``. Rows with a null id belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _tokenizer_path(file_name: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "name the folder of the tokenizer files, as tokenizer_dir or in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, file_name)


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report all spans, plus counts and a digest of the pattern-matched spans for comparing runs."""
    counts = [
        F.expr(f"size(filter(spans, span -> span.kind = '{kind}'))").cast("bigint")
        for kind in base_kinds
    ]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(*base_kinds))
    return spans_df.select(
        "doc_id",
        *[count.alias(f"n_{kind}") for kind, count in zip(base_kinds, counts)],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and holding out the rest to evaluate."""
    docs = _load_texts(spark, data_dir, "lang").select("*", _held_out(3, 1))
    predictions_df = identify_languages(
        docs, fit_language_identifier(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, with a count and digest of those items."""
    overlap_df = find_contamination(
        _load_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = F.size("items").cast("bigint")
    digest = F.sha2(F.array_join("items", ","), 256)
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Plan how many words to sample per document for a corpus-sized mix, with at most three copies of a document."""
    plan_df = plan_mix(_load_texts(spark, data_dir, "source"), weights)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licences, the most restrictive one, and the matching sentence ids."""
    scan_df = scan_licences(_load_texts(spark, data_dir))
    return scan_df.select(
        "doc_id",
        "licence",
        "terms",
        F.array_join("licences", ",").alias("licences"),
        "sentence_ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report the words removed and a digest of the text left."""
    deduplicated_df = remove_repeated_passages(_load_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_load_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, keys and other high-entropy tokens in each document."""
    return _build_span_report(find_secrets(_load_texts(spark, data_dir)), PATTERN_KINDS)


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, training on 80% of the labels and holding out the rest to evaluate."""
    docs = _load_texts(spark, data_dir)
    held_out = _held_out(5, 0)
    model = fit_quality_model(
        docs,
        read_table(spark, data_dir, "labels", "doc_id", "quality").filter(~held_out),
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def embedding_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` neighbours by fixed-point inner product for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(
        vectors.filter("vec_id % 100 = 0").toDF("query_id", "vector"), vectors, k
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of addresses, card and phone numbers, names and other PII in each document."""
    docs = _load_texts(spark, data_dir)
    return _build_span_report(detect_pii(docs, fit_span_classifier(docs)), BASE_KINDS)


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    byte_pair_file: str = BYTE_PAIR_FILE,
) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and the decoded text."""
    vocabulary = BytePairs.load(_tokenizer_path(byte_pair_file, tokenizer_dir))
    return decode_tokens(
        encode_texts(_load_texts(spark, data_dir), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    byte_pair_file: str = BYTE_PAIR_FILE,
    piece_file: str = PIECE_FILE,
) -> DataFrame:
    """Align two tokenizations of each document and score the alignment links by their corpus frequency."""
    vocab_a = BytePairs.load(_tokenizer_path(byte_pair_file, tokenizer_dir))
    vocab_b = SentencePieceVocabulary(_tokenizer_path(piece_file, tokenizer_dir))
    count_columns = ["n_a", "n_b", "n_groups"]
    aligned_df = align_tokenizers(
        _load_texts(spark, data_dir),
        vocab_a,
        vocab_b,
        [*count_columns, "links", "groups"],
    )
    digest = F.expr("if(groups = '', '', sha2(groups, 256)) AS groups_sha256")
    summary_df = materialize(
        aligned_df.select("doc_id", *count_columns, digest, "links")
    )
    return score_links(summary_df, count_links(summary_df)).selectExpr(
        "doc_id",
        *count_columns,
        "bigint(size(links)) AS n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def phrase_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 30, top: int = 2_000
) -> DataFrame:
    """Find each language's top collocations of two to four words, excluding those contained in a longer one."""
    counts_df = count_phrases(
        read_table(spark, data_dir, "documents", "text", "lang"), "lang", min_count
    )
    return mine_collocations(counts_df, top).withColumnRenamed("group", "lang")


JOBS = (
    document_languages,
    benchmark_contamination,
    source_mix,
    document_licences,
    repeated_passages,
    near_duplicates,
    document_secrets,
    document_quality,
    embedding_matches,
    document_personal_data,
    document_tokens,
    token_alignment,
    phrase_collocations,
)

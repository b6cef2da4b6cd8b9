"""Small test corpora and helpers. All text, names, numbers and credentials in these tests are synthetic."""

import hashlib
import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import SAMPLE_DATASET, get_data_dir

TEXT_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>",
}
SYLLABLES = {
    "aa": "ka ki ko ku na ni no ta te to shi ra ri mo yu".split(),
    "bb": "sch ein ung ber keit ach pf tz lich en ö ü ver ge st".split(),
    "cc": "eau oi que ment é è tre ier aux ç ou elle an ré vi".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\x00",
    "1234 ?!",
    "İİ ß ǅ 𝒜𝒷 😀",
    "x" * 100_000,
]


def generate_text(seed: int | str, num_words: int, language: str = "aa") -> str:
    """Generate sentences of random words in one of the synthetic languages."""
    rng = random.Random(f"{seed}{language}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def documents(
    texts: Iterable[str | None], language: str | None = "aa", source: str | None = "web"
) -> list[tuple]:
    """Build rows for the ``documents`` table with sequential IDs starting at 0."""
    return [
        (doc_id, text, language, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write rows as a job's Parquet input tables and return the directory path."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_sample_rows(name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        Path(get_data_dir(SAMPLE_DATASET)) / f"{name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in ``TOKENIZER_DIR``, or skip the calling test if the variable is unset."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def generate_fuzz_text(seed: int, num_fragments: int) -> str:
    """Concatenate random fragments that exercise tokenizer edge cases."""
    fragments = [
        *"   \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\x00",
        *"''''stmdS",
        "re",
        "ve",
        "ll",
        "the",
        "ing",
        "tion",
        "aaa",
        "...",
        "--",
        "12",
        "٣",
        "½",
        "é",
        "e\u0301",
        "語",
        "😀",
        "\u088f",
        "<|endoftext|>",
        "<|end",
        "<s>",
        "<0x41>",
    ]
    return "".join(random.Random(seed).choices(fragments, k=num_fragments))


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest used in the reports."""
    return hashlib.sha256(text.encode()).hexdigest()


def span_digest(spans: Iterable[tuple[str, int, int]], kinds: Sequence[str]) -> tuple:
    """Return the per-kind counts and the digest expected in a span report."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    counts = [sum(span[0] == kind for span in sorted_spans) for kind in kinds]
    return *counts, sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)
    )


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the DataFrame's physical plan as a string."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def assert_runs_in_one_native_stage(df: DataFrame, capsys) -> None:
    """Assert that the physical plan contains no Python UDFs or shuffles."""
    plan = get_physical_plan(df, capsys)
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "Exchange")
        if keyword in plan
    ]

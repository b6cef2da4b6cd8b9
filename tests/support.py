"""Helpers for comparing Spark results with independent reference results."""

import inspect
import os
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

SYNTHETIC_DATASET = "made_up"
SAMPLE_DATASET = "sf0.01"


def get_data_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``, skipping the test if the variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def patch_in_current_thread(
    monkeypatch: pytest.MonkeyPatch, module: object, name: str, replacement: Callable
) -> None:
    """Patch a function in the current thread only, since other tests' jobs run in the background."""
    original = getattr(module, name)
    by_thread = {threading.get_ident(): replacement}
    monkeypatch.setattr(
        module,
        name,
        lambda *args: by_thread.get(threading.get_ident(), original)(*args),
    )


def get_sql_path(job: Callable) -> Path:
    """Return the path of a job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def _without_nan(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """Replace NaN with null, and add 0 to normalize -0.0 to 0.0 so that zeros also match as strings."""
    return (
        pc.if_else(pc.is_nan(column), None, pc.add(column, 0.0))
        if column.type == pa.float64()
        else column
    )


def run_sql(text: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``, treating NaN as null."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in text:
                table = pq.read_table(path)
                connection.register(
                    path.stem,
                    pa.table(
                        list(map(_without_nan, table.columns)), table.column_names
                    ),
                )
        return pa.table(connection.sql(text))


def to_pandas(
    result: DataFrame | pa.Table | pd.DataFrame, *order_by: str
) -> pd.DataFrame:
    """Convert a result to a pandas DataFrame sorted by the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    pdf = table.to_pandas() if isinstance(table, pa.Table) else table
    return pdf.sort_values(list(order_by)).reset_index(drop=True)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _sort_for_comparison(
    pdf: pd.DataFrame, exact_cols: list[str], float_cols: list[str]
) -> pd.DataFrame:
    sort_keys = pd.concat([pdf[exact_cols], pdf[float_cols].astype("float32")], axis=1)
    return pdf.loc[sort_keys.sort_values(exact_cols + float_cols).index].reset_index(
        drop=True
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | pd.DataFrame,
    expected: DataFrame | pa.Table | pd.DataFrame,
    rtol: float = 1e-7,
    atol: float = 1e-9,
) -> None:
    """Assert that rows match on the columns of ``expected``, ignoring order and comparing floats with a tolerance."""
    expected = to_pandas(expected)
    actual = to_pandas(actual)[list(expected.columns)]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    float_cols = [
        name
        for name in expected
        if "f" in (expected[name].dtype.kind, actual[name].dtype.kind)
    ]
    exact_cols = [name for name in expected if name not in float_cols]
    actual, expected = (
        _sort_for_comparison(pdf, exact_cols, float_cols) for pdf in (actual, expected)
    )
    for name in expected:
        left, right = actual[name], expected[name]
        equal = (
            np.isclose(left.astype(float), right.astype(float), rtol, atol)
            if name in float_cols
            else left == right
        )
        mismatch = ~(equal | (left.isna() & right.isna()))
        examples = (
            "\n".join(pdf[mismatch].head(3).to_string() for pdf in (actual, expected))
            if mismatch.any()
            else ""
        )
        assert (
            not mismatch.any()
        ), f"{name} differs in {mismatch.sum()} rows:\n{examples}"


def assert_matches_sql(actual: pa.Table, text: str, data_dir: str) -> None:
    """Assert that a result has the same columns, types and rows as the reference query's output."""
    expected = run_sql(text, data_dir)
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)


@dataclass(frozen=True)
class Run:
    """A completed job run, with its result and its input and output directories."""

    job: Callable
    table: pa.Table
    data_dir: str
    out_dir: Path

    @classmethod
    def of(
        cls, spark: SparkSession, job: Callable, data_dir: str, out_dir: Path
    ) -> "Run":
        """Run a job and collect its result."""
        options = (
            {"out_dir": str(out_dir)}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        )
        return cls(job, job(spark, data_dir, **options).toArrow(), data_dir, out_dir)

    def rows(self, *order_by: str) -> pd.DataFrame:
        """Return the job's result, sorted by the given columns."""
        return to_pandas(self.table, *order_by)

    def sql(self, text: str) -> pd.DataFrame:
        """Query the job's input tables with DuckDB."""
        return to_pandas(run_sql(text, self.data_dir))

    def output(self, name: str, *order_by: str) -> pd.DataFrame:
        """Read a Parquet table written by the job."""
        return to_pandas(pd.read_parquet(self.out_dir / name), *order_by)

    def export(self, name: str, **options: object) -> pd.DataFrame:
        """Read a CSV export written by the job, concatenating its part files in name order."""
        parts = [
            pd.read_csv(path, **options)
            for path in sorted((self.out_dir / name).glob("*.csv"))
        ]
        return pd.concat(
            [part for part in parts if len(part)] or parts, ignore_index=True
        )


def parametrize_runs(
    *jobs: Callable, on: Sequence[str] = (SYNTHETIC_DATASET,)
) -> pytest.MarkDecorator:
    """Parametrize the ``run`` fixture by job and dataset. ``TEST_DATA_SETS`` overrides the datasets for all tests."""
    datasets = os.environ.get("TEST_DATA_SETS", ",".join(on)).split(",")
    cases = [
        pytest.param((job, name), id=f"{job.__name__}-{name}")
        for job in jobs
        for name in datasets
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)

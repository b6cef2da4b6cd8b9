import pandas as pd
import pytest

from tallyworks.__main__ import main
from tests.made_up import SyntheticDataGenerator, write_tables


@pytest.mark.usefixtures("spark")
def test_runs_job_with_parameter_override_and_writes_result(tmp_path):
    data_dir = write_tables(
        tmp_path / "data", {"subscribers": SyntheticDataGenerator(1).subscribers()[:20]}
    )
    main(
        [
            "churn_retention_actions",
            "--data",
            data_dir,
            "--out",
            str(tmp_path),
            "--set",
            'main_rules={"call": "true"}',
        ]
    )
    assert list(pd.read_parquet(tmp_path / "result").main_action) == ["call"] * 20


@pytest.mark.parametrize(
    "arguments", ["no_such_job", "web_daily_traffic", "web_sql --data a --out b"]
)
def test_invalid_arguments_exit_with_error_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert "error:" in capsys.readouterr().err

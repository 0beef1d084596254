"""Test the command-line interface."""

import subprocess
import sys
from datetime import date, datetime, timedelta
from pathlib import Path

import pandas as pd
import pytest

from guestkeep.cli import main, parse_options
from guestkeep.jobs import JOBS

ROOT = Path(__file__).parent.parent


def test_job_docs_include_every_docstring_summary():
    job_docs = (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    jobs = [job for job_group in JOBS.values() for job in job_group]
    assert [
        job.__name__
        for job in jobs
        if job.__doc__.splitlines()[0].replace("``", "`") not in job_docs
    ] == []


def test_options_are_passed_to_job_and_settings(spark, worked_example, tmp_path):
    options = [
        "--data-dir",
        worked_example,
        "--max-booking-amount",
        "1000",
        "--save-result",
        str(tmp_path),
    ]
    assert main(["failure_cases", *options]) == 0
    assert sorted(pd.read_parquet(tmp_path / "failure_cases").failure_value) == [
        "1050.00",
        "2100.00",
    ]


def test_config_precedence_is_cli_then_job_section_then_top_level(tmp_path):
    config = tmp_path / "settings.toml"
    config.write_text(
        'data_dir = "top"\nas_of = 2024-06-01T08:00:00\n[churn_labels]\ndata_dir = "own"\nstrict = true'
    )
    options = parse_options(["churn_labels", "--config", str(config)])
    assert (options.data_dir, options.as_of, options.strict) == (
        "own",
        datetime(2024, 6, 1, 8),
        True,
    )
    assert parse_options(["rfm_features", "--config", str(config)]).data_dir == "top"
    assert not parse_options(
        ["churn_labels", "--config", str(config), "--no-strict"]
    ).strict


@pytest.mark.parametrize("content", ["max_nihgts = 3", "[churn_labels]\nseed = 1"])
def test_unknown_config_key_is_rejected(tmp_path, content):
    (tmp_path / "settings.toml").write_text(content)
    with pytest.raises(SystemExit):
        parse_options(
            [
                "churn_labels",
                "--data-dir",
                "any",
                "--config",
                str(tmp_path / "settings.toml"),
            ]
        )


def test_time_options_default_to_current_time():
    def get_default(job, name):
        return getattr(parse_options([job, "--data-dir", "any"]), name)

    for job, name in (
        ("weekly_refresh", "run_time"),
        ("weekly_marketing_run", "run_time"),
        ("churn_labels", "as_of"),
    ):
        assert abs(get_default(job, name) - datetime.now()) < timedelta(minutes=1)
    assert get_default("churn_backtest", "until") == date.today()
    assert get_default("forecast_walk_forward", "cutoffs")[
        -1
    ] == date.today() - timedelta(days=90)


def test_example_config_is_valid():
    options = parse_options(
        ["weekly_refresh", "--config", str(ROOT / "guestkeep.example.toml")]
    )
    assert options.retention_days == 1825 and isinstance(options.run_time, datetime)


def test_pipeline_stages_read_upstream_outputs(spark, small, tmp_path):
    features_dir, prepared_dir, model_dir = (
        str(tmp_path / name) for name in ("features", "prepared", "model")
    )
    assert (
        main(
            [
                "master_dataset",
                "--data-dir",
                small,
                "--output-dir",
                features_dir,
                "--as-of",
                "2024-12-31T12",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "split_saved_master",
                "--input-dir",
                features_dir,
                "--train-ratio",
                "0.7",
                "--seed",
                "1",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "prepare_saved_splits",
                "--input-dir",
                features_dir,
                "--output-dir",
                prepared_dir,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "train_on_prepared",
                "--input-dir",
                prepared_dir,
                "--model-dir",
                model_dir,
                "--features",
                "age",
            ]
        )
        == 0
    )
    assert (
        main(["weekly_churn_scoring", "--data-dir", small, "--model-dir", model_dir])
        == 0
    )


def test_failed_job_exits_with_nonzero_status(tmp_path):
    command = [
        sys.executable,
        "-m",
        "guestkeep",
        "weekly_refresh",
        "--data-dir",
        str(tmp_path),
    ]
    result = subprocess.run(
        command, cwd=ROOT, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 1 and "No customers table" in result.stderr

"""Test the command-line interface."""

from __future__ import annotations

import pytest

from tallymark import Store
from tallymark.cli import main
from tallymark.jobs import discover_jobs
from tests.examples import partially_graded_course
from tests.support import collect_by_key, write_tables


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_options_are_passed_to_job_with_correct_types(spark, tmp_path):
    data_dir = write_tables(tmp_path / "input", **partially_graded_course())
    output_dir = str(tmp_path / "out")
    options = ["--assignment-id", "4", "--points", "0.25", "--name-contains", "z"]
    main(["curve_scores_by_name", data_dir, *options, "--output", output_dir])
    changed = spark.read.parquet(output_dir).filter("changed")
    assert collect_by_key(changed, "last_name", "score") == {
        "Vasquez": 40.25,
        "Zhang": 0.25,
    }


def test_options_configure_streaming_source(spark, school_dir, store_dir, capsys):
    main(
        [
            "stream_daily_entries",
            school_dir,
            "--store-dir",
            store_dir,
            "--playback-batches",
            "1",
        ]
    )
    assert "entry_day" in capsys.readouterr().out
    assert not Store(spark, store_dir).applied("daily_entries", 1)


def test_failed_validation_exits_with_nonzero_status(spark, school_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["check_weight_totals", school_dir, "--stop-on-failure"])
    assert exc_info.value.code == 1
    assert "fail the weight gate" in capsys.readouterr().err

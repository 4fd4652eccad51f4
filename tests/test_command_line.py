"""Test running jobs from the command line."""

import pytest

from answerlake.__main__ import main
from answerlake.jobs import discover_jobs
from answerlake.plans.listings import list_projects_by_template
from tests.lakes import collect_tuples


def test_lists_and_describes_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )
    main(["describe", "sync_projects"])
    assert "as_of = '2021-06-30'" in capsys.readouterr().out


def test_runs_job_with_options_and_writes_output(
    spark, awkward_lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("answerlake.__main__.get_session", lambda: spark)
    output_path = str(tmp_path / "result")
    options = ["template=Fee Study", "start_date=null", "end_date=2021-07-01"]
    main(
        [
            "run",
            "list_projects_by_template",
            awkward_lake,
            *options,
            "--output",
            output_path,
        ]
    )
    expected_df = list_projects_by_template(
        spark,
        awkward_lake,
        template="Fee Study",
        start_date=None,
        end_date="2021-07-01",
    )
    assert (
        collect_tuples(spark.read.parquet(output_path))
        == collect_tuples(expected_df)
        != []
    )


def test_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "flatten_responses", "nowhere", "template=x"])
    assert "has no option template" in capsys.readouterr().err

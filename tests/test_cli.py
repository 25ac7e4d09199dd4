"""Tests for the CLI and the session helpers it uses."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import samples
from tests.comparison import assert_rows
from tillflow import cli, session
from tillflow.jobs import JOBS
from tillflow.sinks.folders import OutputFolders


def test_help_documents_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_cli_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    options = parse(
        "transaction_fanout_backfill --data-dir in --last-day 2024-03-07".split()
    )
    assert (options.first_day, options.last_day) == (None, dt.date(2024, 3, 7))
    assert (
        parse("application --data-dir in --output-dir out".split()).run_seconds == 135
    )


def test_application_runs_until_done(spark, tmp_path):
    samples.add_file(
        tmp_path, "txn_messages", [samples.make_message(0, samples.make_payload())]
    )
    dir_args = ["--data-dir", str(tmp_path), "--output-dir", str(tmp_path)]
    cli.main(["application", *dir_args, "--application-id", "shop", "--until-done"])
    rewards = OutputFolders(spark, f"{tmp_path}/shop").read("rewards")
    assert_rows(rewards, [(0, 0, "k", "Voss,Ila", 12.5, 12, 12)])


@pytest.mark.parametrize("name", ["masked_purchase_archive", "zip_item_daily_demand"])
def test_rerun_overwrites_table(spark, tmp_path, name):
    samples.add_file(tmp_path, "purchase_records", [samples.make_purchase(1)])
    command = [name, "--data-dir", str(tmp_path), "--output-dir", f"{tmp_path}/out"]
    cli.main(command)
    cli.main([*command, "--save", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

    cluster = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert session.resolve_output_dir(cluster, None).startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]

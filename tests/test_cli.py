from datetime import date

import pyarrow.parquet as pq
import pytest

from recordmill import cli
from recordmill.jobs import JOBS
from tests.support import sample_data_dir


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


@pytest.mark.parametrize(
    ("command", "option", "value"),
    [
        ("bond_recent_trades --cusips A B", "cusips", ["A", "B"]),
        ("bond_recent_trades --since 2021-02-03", "since", date(2021, 2, 3)),
        ("bond_trades_load_typed --append", "append", True),
        ("hourly_weather_extract --years 2020 2021", "years", [2020, 2021]),
        ('bike_model_usage --ranges [[1,5,"old"]]', "ranges", [[1, 5, "old"]]),
        ("task_top_keywords", "top", 25),
    ],
)
def test_options_are_derived_from_job_signatures(command, option, value):
    assert (
        getattr(
            cli.build_parser().parse_args([*command.split(), "--data", "here"]), option
        )
        == value
    )


def test_job_publishes_to_given_warehouse_and_writes_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    destination_args = [
        "--warehouse",
        str(tmp_path / "published"),
        "--database",
        "cli_test",
        "--output",
        str(tmp_path / "result"),
    ]
    cli.main(
        ["task_reward_buckets", "--data", sample_data_dir("sf0.001"), *destination_args]
    )
    assert pq.read_table(tmp_path / "result").num_rows > 0
    published = pq.read_table(tmp_path / "published/task_reward_counts")
    assert published.num_rows == spark.table("cli_test.task_reward_counts").count()

import csv

import pytest

from footfall import cli
from tests.support import make_event


def test_every_job_is_listed_in_help_and_has_a_docstring(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_passes_options_to_job_and_exports_result(spark, data_of, tmp_path):
    data = data_of(
        make_event("search", cid="sem"),
        make_event("search", day="2023-05-06", cid="afl"),
    )
    window_args = ["--start", "2023-05-01", "--end", "2023-05-31"]
    export_args = ["--export", f"{tmp_path}/result", "--format", "csv"]
    cli.run(
        spark,
        cli.parse_arguments(["session_channels", data, *window_args, *export_args]),
    )

    (file,) = tmp_path.glob("result/*.csv")
    (row,) = csv.DictReader(file.read_text().splitlines())
    assert row == {"max_session_id": "s1", "cid": "afl", "channel_group3": "Affiliate"}


def test_streaming_job_accepts_files_per_batch_option(spark, data_of, capsys):
    command = [
        "stream_clean_events",
        data_of(make_event("Search")),
        "--files-per-batch",
        "1",
    ]
    cli.run(spark, cli.parse_arguments(command))
    assert "search" in capsys.readouterr().out

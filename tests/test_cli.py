"""Tests for running individual pipeline stages through the CLI."""

import pyarrow.parquet as pq
import pytest

from hazeline.cli import main
from hazeline.sources.inputs import FEED_RESPONSES, STATION_READINGS
from tests.building import (
    append_input_rows,
    at_hour,
    make_document,
    make_readings_for_aqi,
    records,
    make_response,
)


def test_stages_run_separately_and_serve_sql_and_dashboards(spark, tmp_path, capsys):
    append_input_rows(
        tmp_path,
        FEED_RESPONSES,
        [make_response(1, make_document(records(at_hour(7), 123)))],
    )
    landing_arg = f"--landing={tmp_path}/landing"
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"

    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out

    assert "landed" in run_cli("land", f"--data={tmp_path}", landing_arg)
    assert "air_quality_data_2024_03_05_07_00_00.json.gz" in run_cli(
        "files", landing_arg
    )
    assert "loaded" in run_cli("load", landing_arg, warehouse_arg)
    main(["refresh", warehouse_arg])
    assert "18450" in run_cli(
        "map", warehouse_arg, "--state=Test State", "--day=2024-03-05"
    )
    assert "|61 " in run_cli(
        "sql", warehouse_arg, "SELECT get_int(aqi / 2) AS half FROM city_day"
    )
    assert "|Alpha|123|" in run_cli("report", warehouse_arg, "worst_cities")
    assert "air_quality_data_2024_03_05_07_00_00.json.gz" in run_cli(
        "lineage", warehouse_arg
    )
    assert "Compacted 0 folders" in run_cli("compact", warehouse_arg)


def test_failed_poll_is_logged_and_exits_nonzero(spark, tmp_path, monkeypatch, caplog):
    # Use a dummy API key and a URL that the transport rejects without making a network call.
    monkeypatch.setenv("HAZELINE_API_KEY", "not-a-real-key")
    (tmp_path / "feeds.csv").write_text(
        "feed,endpoint,record_limit\nnorth,nowhere://feed.invalid,\n"
    )
    for _ in range(2):
        with pytest.raises(SystemExit) as exc_info:
            main(
                [
                    "poll",
                    f"--feeds={tmp_path}/feeds.csv",
                    f"--landing={tmp_path}/landing",
                ]
            )
        assert exc_info.value.code == 1
    assert "The poll of north failed: http_error" in caplog.text
    logged_responses = FEED_RESPONSES.read(spark, f"{tmp_path}/landing/_log").collect()
    assert (
        len({row.response_id for row in logged_responses}) == len(logged_responses) == 2
    )


def test_run_rejects_warehouse_option_when_job_does_not_use_it(spark, tmp_path):
    with pytest.raises(SystemExit, match="Use the report command"):
        main(["run", "worst_cities", f"--data={tmp_path}", f"--warehouse={tmp_path}"])


def test_job_writes_output_and_warehouse_tables(spark, tmp_path):
    append_input_rows(tmp_path, STATION_READINGS, make_readings_for_aqi(at_hour(23), 5))
    main(
        [
            "run",
            "dim_date",
            f"--data={tmp_path}",
            f"--warehouse={tmp_path}/w",
            f"--output={tmp_path}/result",
        ]
    )

    for output_dir in ("result", "w/consumption/dim_date"):
        assert pq.read_table(tmp_path / output_dir)["aqi_hour"].to_pylist() == [24]

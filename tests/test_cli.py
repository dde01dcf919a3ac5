"""End-to-end CLI tests, from landing directory ingestion to queries."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.cli import main
from skyledger.plans import discover_plans
from skyledger.warehouse.catalog import generate_temp_schema_name
from tests.builders import land_csv, land_dimensions, make_station_line

pytestmark = pytest.mark.usefixtures("spark")


def test_ingest_merge_and_query_end_to_end(tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    corrections_dir = tmp_path / "fixes"
    location_args = ["--location", str(tmp_path / "climate")]
    warehouse_args = [*location_args, "--schema", generate_temp_schema_name()]
    land_dimensions(landing_dir, make_station_line("USC00000001", name="PASS"))
    land_csv(landing_dir, "2020.csv", "USC00000001,20200101,TMAX,999,,,,")
    land_csv(corrections_dir, "2020.csv", "USC00000001,20200101,TMAX,215,,,,")

    def run_cli(*argv):
        main([str(argument) for argument in argv])
        return capsys.readouterr().out

    assert "weather" in run_cli("ingest", "--source", landing_dir, *warehouse_args)
    assert "true" in run_cli("gate", "--source", corrections_dir, *warehouse_args)
    assert "changed" in run_cli(
        "audit", "rewrites", "--source", corrections_dir, *location_args
    )
    assert "USC" not in run_cli(
        "audit", "stations", "--source", landing_dir, *location_args
    )
    assert "USC" not in run_cli(
        "audit", "keys", "--source", landing_dir, *location_args
    )
    assert "n_updated" in run_cli(
        "merge", "--source", corrections_dir, "--years", 2020, 2021, *warehouse_args
    )
    assert "2020" in run_cli(
        "load-years",
        "--source",
        corrections_dir,
        "--years",
        2020,
        2020,
        *warehouse_args
    )
    land_csv(landing_dir, "2021.csv", "USC00000001,20210101,SNOW,77,,X,,")
    run_cli("ingest", "--source", landing_dir, *warehouse_args)
    assert "77" in run_cli("report", "stream_flagged_feed", *location_args)
    assert "upkeep-" in run_cli("cluster", *warehouse_args)
    assert "load=merge-" in run_cli("unused", *location_args)
    assert "clean" in run_cli("screen", *warehouse_args)
    assert "215" in run_cli("deduplicate", *warehouse_args)
    inbox_dir = tmp_path / "climate" / "weather_latest.parquet"
    assert "215" in run_cli(
        "stream", "latest_readings", "--inbox", inbox_dir, *location_args
    )
    assert "predicted_c" in run_cli("train", "monthly_high_model", *warehouse_args)
    assert "MISSING" not in run_cli("document", *warehouse_args)
    join_query = (
        "SELECT station_name, data_value FROM weather JOIN stations USING (station_id)"
    )
    assert "|PASS        |215       |" in run_cli("sql", join_query, *location_args)
    assert "Day that the reading describes." in run_cli(
        "sql", "DESCRIBE weather", *location_args
    )
    target_args = [
        "--location",
        tmp_path / "copy",
        "--schema",
        generate_temp_schema_name(),
    ]
    assert "stations.station_id" in run_cli(
        "publish", tmp_path / "climate", *target_args
    )
    assert "sample_question" in run_cli("setup", *warehouse_args)
    assert "21.5" in run_cli(
        "ask", "What was the hottest day in Colorado?", *warehouse_args
    )
    trend_args = ["ask", "What is the temperature trend?", *warehouse_args]
    assert "21.5" not in run_cli(*trend_args)
    assert "Why?" in run_cli(
        "setup", "--question", "Why?", "--min-coverage-percent", 0, *warehouse_args
    )
    assert "21.5" in run_cli(*trend_args)

    run_cli(
        "report", "temperature_trend", *location_args, "--output", tmp_path / "trend"
    )
    assert pq.read_table(tmp_path / "trend").to_pylist() == [
        {"year": 2020, "avg_high_c": 21.5, "n_stations": 1, "n_obs": 1}
    ]


def test_reports_are_listed_with_descriptions(capsys):
    main(["reports"])
    assert "The number of stations in each country." in capsys.readouterr().out


def test_docs_list_every_report():
    guide = (Path(__file__).parents[1] / "docs" / "reports.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)) == sorted(
        discover_plans()
    )


def test_invalid_schema_name_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["setup", "--location", str(tmp_path), "--schema", "a;b"])
    assert "only ASCII letters" in capsys.readouterr().err

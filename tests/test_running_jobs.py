"""Tests for the CLI, supported input formats and output directory resolution."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from frostline import cli, session
from frostline.catalog import get_all_jobs, get_sql_definitions
from frostline.plans import dashboard, master_log
from frostline.sources import inputs, schemas
from frostline.sources.inputs import read_table
from frostline.streaming import positions
from tests.support import assert_rows_equal, readings, write_tables


@pytest.fixture
def command(spark):
    with mock.patch.object(cli, "build_session", return_value=spark):
        yield lambda *args: cli.main([str(arg) for arg in args])


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    assert set(get_sql_definitions()) <= set(get_all_jobs())
    for name in get_all_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out
    assert (
        parser.parse_args(["archive_worker_stream", "--data-dir", "x"]).interval_seconds
        == 30
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"| `{name}` |" not in readme] == []


def test_cli_forwards_options_and_prints_result(command, odd_dir, capsys):
    command("frozen_cargo_status", "--data-dir", odd_dir, "--limit", 5000)
    stdout = capsys.readouterr().out
    assert "SAFE" in stdout
    assert "SPOILED" not in stdout


def test_missing_required_input_raises(spark, command, tmp_path):
    with pytest.raises(FileNotFoundError, match="telemetry"):
        dashboard.road_surface_mix(spark, str(tmp_path))
    with pytest.raises(SystemExit, match="no table telemetry"):
        command("road_surface_mix", "--data-dir", tmp_path)


def test_read_table_returns_snapshot(spark, tmp_path):
    telemetry_df = read_table(
        spark, write_tables(tmp_path, telemetry=readings({})), "telemetry"
    )
    write_tables(tmp_path, telemetry=readings({}, first_id=2))
    assert telemetry_df.count() == 1


@pytest.mark.parametrize("header", ["device_id,latitude,longitude,timestamp\n", ""])
def test_reads_location_log_from_single_csv_with_optional_header(
    spark, tmp_path, header
):
    (tmp_path / "location_log.csv").write_text(
        f"{header}a,47.5,8.25,2025-05-12T12:00:01Z\na,1,2,1747051200\n"
    )
    assert_rows_equal(
        dashboard.live_gps_ticker(spark, str(tmp_path)).select("ticker"),
        [("GPS: 47.5000 | 8.2500",)],
    )
    assert_rows_equal(
        positions.stream_latest_position(spark, str(tmp_path)).select("latitude"),
        [(47.5,)],
    )


def test_csv_rows_are_assigned_unique_ids(spark, tmp_path):
    (tmp_path / "spoilage_samples.csv").write_text(
        "temp_c,humidity,target_spoilage\n4.5,50,0\n4.5,50,0\nzz,90,1\n"
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "spoilage_samples"),
        [(0, 4.5, 50.0, 0), (1, 4.5, 50.0, 0), (2, None, 90.0, 1)],
    )

    (tmp_path / "master_log_lines.csv").mkdir()
    for filename in ("may.csv", "june.csv"):
        (tmp_path / "master_log_lines.csv" / filename).write_text(
            'device_id,temp_c\na,4,50,0,"Bumpy, wet",0,1,2,3,x,y\n'
        )
    replayed_df = master_log.master_log_replay(spark, str(tmp_path))
    assert_rows_equal(replayed_df.select("ml_road_surface"), [("Bumpy, wet",)] * 2)
    assert replayed_df.select("line_id").distinct().count() == 2


@pytest.mark.parametrize("bits", ["PARTITION_BITS", "ROW_BITS", "BATCH_BITS"])
def test_row_id_overflow_raises_instead_of_duplicating_ids(spark, monkeypatch, bits):
    df = spark.range(0, 9, numPartitions=3)
    schema = schemas.INPUTS["staging_lines"]
    assert (
        len({row.line_id for row in inputs.assign_row_ids(df, schema, 2).collect()})
        == 9
    )
    monkeypatch.setattr(inputs, bits, 1)
    with pytest.raises(Exception, match="run out of row numbers"):
        inputs.assign_row_ids(df, schema, 2).collect()


def test_default_output_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    cluster_spark.conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.resolve_output_dir(cluster_spark, None)
    cluster_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert session.resolve_output_dir(cluster_spark, None).startswith(
        "hdfs:///shared/frostline-"
    )

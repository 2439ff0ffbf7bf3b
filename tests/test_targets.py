"""Tests for target configuration and the CLI."""

from pathlib import Path

import pytest

from compare import assert_same_rows
from tripflow.cli import main
from tripflow.queries import all_queries
from tripflow.sources.inputs import ParquetSource, TableSource
from tripflow.targets import ConfigError, load_targets, parse_targets, select_target

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "conf" / "targets.toml"


def test_example_config_defines_three_targets():
    targets = load_targets(EXAMPLE_CONFIG_PATH)
    assert list(targets) == ["dev", "staging", "prod"]
    assert isinstance(targets["dev"].source, ParquetSource)
    assert targets["prod"].table_names() == [
        "bronze.raw_trips",
        "silver.trips",
        "gold.weekday_metrics",
    ]
    with pytest.raises(ConfigError, match="dev, staging, prod"):
        select_target(targets, "test")


def test_targets_inherit_defaults_and_may_differ_by_catalog_alone():
    targets = parse_targets(
        {
            "defaults": {"source_table": "landing.trips", "files_per_batch": 5},
            "targets": {
                name: {"root": f"/lake/{name}", "catalog": name}
                for name in ("dev", "prod")
            },
        }
    )
    assert targets["dev"].source == TableSource("landing.trips", 5)
    assert targets["prod"].table_names()[0] == "prod.bronze.raw_trips"


@pytest.mark.parametrize(
    ("second", "message"),
    [
        ({"root": "/b", "catalog": "b"}, "exactly one of"),
        (
            {"root": "/b", "catalog": "b", "source_path": "/p", "source_table": "t"},
            "exactly one of",
        ),
        ({"catalog": "b", "source_table": "t"}, "root"),
        (
            {"root": "/b", "catalog": "b", "source_table": "t", "colour": "red"},
            "colour",
        ),
        ({"root": "/a/", "catalog": "b", "source_table": "t"}, "uses /a"),
        (
            {"root": "/b", "source_table": "t", "bronze_schema": "BRONZE"},
            "uses bronze.raw_trips",
        ),
        (
            {"root": "/b", "catalog": "b", "source_table": "b.Silver.trips"},
            "its own tables",
        ),
        (
            {"root": "/b", "catalog": "b", "source_path": "/b/generation-1/bronze"},
            "its own tables",
        ),
        (
            {
                "root": "/b",
                "catalog": "b",
                "source_table": "spark_catalog.silver.`trips`",
            },
            "target 'a' writes",
        ),
        (
            {"root": "/b", "catalog": "b", "source_path": "/a/generation-1"},
            "target 'a' writes",
        ),
    ],
)
def test_rejects_incomplete_or_overlapping_targets(second, message):
    with pytest.raises(ConfigError, match=message):
        parse_targets(
            {"targets": {"a": {"root": "/a", "source_table": "t"}, "b": second}}
        )


def test_cli_reports_unreadable_config(tmp_path, capsys):
    assert main(["update", "--config", str(tmp_path / "missing.toml")]) == 1
    assert "Cannot read the targets" in capsys.readouterr().err


def test_cli_loads_and_inspects_target(spark, small_data, store, tmp_path, capsys):
    config = tmp_path / "targets.toml"
    schemas = "".join(
        f'{layer}_schema = "{store.schema}_{layer}"\n'
        for layer in ("bronze", "silver", "gold")
    )
    paths = f'source_path = "{small_data}/taxi_trips.parquet"\nroot = "{store.root}"\n'
    config.write_text(f"[targets.dev]\n{paths}{schemas}")

    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "fleet.csv").write_text(
        "2024-01-07,2024-01-08,00907,00908,2.5,12\n"
    )

    def run_cli(command):
        status = main([*command.split(), "--config", str(config), "--target", "dev"])
        return status, "".join(capsys.readouterr())

    for command, expected_status, expected_output in [
        ("validate", 1, "has not been written yet"),
        ("rebuild", 0, "Saturday"),
        ("update", 1, "full refresh"),
        ("full-refresh", 0, "Saturday"),
        ("validate", 0, "valid_trips"),
        ("preview", 0, "row_json"),
        ("live reject-rates", 0, "reject_rate"),
        (f"ingest-csv {tmp_path}/landing", 0, "fleet.csv"),
    ]:
        result = run_cli(command)
        assert result[0] == expected_status and expected_output in result[1], (
            command,
            result,
        )


def test_live_tables_use_target_time_zone_and_reject_rebuilt_bronze(
    spark, small_data, store, tmp_path, capsys
):
    config = tmp_path / "targets.toml"
    schema = store.schema
    schemas = "".join(
        f'{layer}_schema = "{schema}"\n' for layer in ("bronze", "silver", "gold")
    )
    paths = f'source_path = "{small_data}/taxi_trips.parquet"\nroot = "{store.root}"\n'
    config.write_text(f'[targets.dev]\n{paths}{schemas}time_zone = "America/Chicago"\n')
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "fleet.csv").write_text(
        "2024-01-07T03:00:00Z,2024-01-07T03:10:00Z,1,2,2.5,12\n"
    )

    def run_cli(*commands):
        return [
            main([*command.split(), "--config", str(config)]) for command in commands
        ]

    def assert_live_equals_gold():
        live, gold = (
            spark.table(f"{schema}.{name}")
            for name in ("live_weekday_metrics", "weekday_metrics")
        )
        assert_same_rows(live, gold, margin=0.0101)

    assert run_cli(
        "update", "live weekday-report", f"ingest-csv {tmp_path}/landing"
    ) == [0, 0, 0]
    assert_live_equals_gold()
    assert_same_rows(
        spark.table(f"{schema}.landed_trips").select(
            "pickup_hour", "pickup_day_of_week"
        ),
        [(21, 7)],
    )
    assert run_cli("rebuild", "live weekday-report") == [0, 1]
    assert "Run a full refresh first" in capsys.readouterr().err
    assert run_cli("full-refresh", "live weekday-report") == [0, 0]
    assert_live_equals_gold()


def test_cli_lists_queries_and_writes_results(spark, small_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert (
        main(
            [
                "query",
                "metrics_by_hour",
                small_data,
                "--output",
                str(tmp_path / "hours"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 24

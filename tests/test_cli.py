"""Tests for the CLI commands, run in pipeline order."""

import json
from urllib.parse import parse_qs, urlsplit

import pytest

from barolake.cli import commands
from barolake.cli.main import main
from barolake.sources.dataset import Dataset
from barolake.sources.endpoints import Endpoint
from barolake.sources.lake import Lake
from tests.building import TODAY, utc_time
from tests.comparing import collect_sorted_rows

EXPECTED_GOLD_ROWS = [
    ("a", utc_time("09:00"), 9.0, 1),
    ("a", utc_time("10:00"), 15.0, 2),
]
DATE_RANGE_ARGS = f"--start-date {TODAY} --end-date {TODAY}"


class OfflineEndpoint:
    """Stub factory for endpoints that return canned responses."""

    @staticmethod
    def live(url, **kwargs):
        def fake_transport(request, _timeout_seconds):
            hours = [f"{TODAY}T09:00", f"{TODAY}T10:00"]
            sections = {
                "current": {"time": hours[1], "temperature_2m": 20, "precipitation": 1},
                "hourly": {"time": hours, "temperature_2m": [9, 10]},
            }
            query_params = parse_qs(urlsplit(request["url"]).query)
            return 200, json.dumps(
                {name: sections[name] for name in sections if name in query_params}
            )

        return Endpoint.live(url, transport=fake_transport, **kwargs)

    archive = live


def run(lake_root, command_line):
    return main([*command_line.split(), "--lake", str(lake_root)])


def collect_gold_rows(df):
    return sorted(
        collect_sorted_rows(
            df, "city", "hour_start", "avg_temperature_c", "records_count"
        )
    )


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Build a lake from one poll and one backfill using the core commands, and return its path."""
    lake_root = tmp_path_factory.mktemp("lake")
    (lake_root / "places.yaml").write_text(
        "cities: [{name: a, latitude: 1, longitude: 2}]"
    )
    source_args = f"--locations {lake_root}/places.yaml --url https://weather.invalid"
    command_lines = [f"ingest --once {source_args}", "bronze --once", "silver --once"]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(commands, "Endpoint", OfflineEndpoint)
        for line in [
            *command_lines,
            "compact-in-place",
            f"backfill {DATE_RANGE_ARGS} {source_args}",
            "gold",
        ]:
            assert run(lake_root, line) == 0
    return str(lake_root)


def test_core_commands_populate_gold(spark, root):
    assert collect_gold_rows(Dataset(spark, root).gold) == EXPECTED_GOLD_ROWS


def test_quality_check_sets_exit_code(root, tmp_path, caplog):
    assert run(root, "quality") == 0 and "all 3 Silver rows pass" in caplog.text
    assert run(tmp_path, "quality") == 1 and "breaks the rule total_rows" in caplog.text


def test_query_saves_or_prints_report(spark, root, tmp_path, capsys):
    run(root, f"query --name gold_coverage --save-to {tmp_path}/result")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (utc_time("09:00"), utc_time("10:00"), 2)
    ]
    run(root, "query --name precipitation_daily")
    assert "total_precipitation_mm" in capsys.readouterr().out


def test_rebuild_recreates_lake_from_raw_layers(spark, root, tmp_path):
    run(root, f"rebuild --locations {root}/places.yaml --new-lake {tmp_path}")
    assert collect_gold_rows(Dataset(spark, str(tmp_path)).gold) == EXPECTED_GOLD_ROWS


def test_live_command_runs_pipeline_end_to_end(spark, root, tmp_path):
    run(
        tmp_path,
        f"live --locations {root}/places.yaml --responses {Lake(root).current_responses}",
    )
    assert collect_gold_rows(Dataset(spark, str(tmp_path)).gold) == [
        ("a", utc_time("10:00"), 20.0, 1)
    ]


def test_forecast_uses_saved_model(spark, root, tmp_path):
    run(root, f"train-forecast --cutoff {TODAY} --model {tmp_path}/model")
    run(root, f"forecast --model {tmp_path}/model --save-to {tmp_path}/result")
    forecast_hours = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "hour_start"
    )
    assert forecast_hours == [
        (utc_time("11:00"),),
        (utc_time("12:00"),),
        (utc_time("13:00"),),
    ]


@pytest.mark.parametrize(
    ("line", "rows"),
    [
        ("backfill-to-gold --locations {root}/places.yaml --gold", 2),
        ("gold-incremental --gold", 2),
        ("gold-validated --gold", 2),
        ("catch-up --bronze", 1),
        ("quarantine --output", 0),
        ("recover-late --silver", 1),
        ("repair --save-to", 0),
        ("expire --landed-before 2000-01-01 --observed-before 2000-01-01 --save-to", 3),
        ("retire --locations {root}/places.yaml --save-to", 4),
        ("location-history --output", 1),
        ("merge --output", 2),
        ("compact --rows-per-file 2 --output", 3),
        ("watch-gold --once --lateness 90 --gold", 1),
        ("watch-conditions --once --buckets 3 --output", 1),
        ("watch-quality --once --output", 1),
        ("watch-precipitation --once --alert-mm 1 --output", 12),
        ("watch-sessions --once --silence 5 --output", 1),
        ("watch-records --once --output", 0),
    ],
)
def test_command_writes_to_given_output_path(spark, root, tmp_path, line, rows):
    assert run(root, f"{line.format(root=root)} {tmp_path}/table") == 0
    assert spark.read.schema("city string").parquet(f"{tmp_path}/table").count() == rows


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("gold --silver one --history two", "gold needs --gold or --lake"),
        (
            "gold --lake one --start-date 2026-09-02 --end-date 2026-09-01",
            "before the start date",
        ),
        (
            "backfill --lake one --url https://weather.invalid",
            "needs --start-date and --end-date",
        ),
    ],
)
def test_invalid_arguments_fail_fast(capsys, line, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("command", ["ingest", "backfill"])
def test_new_lake_requires_url(spark, tmp_path, capsys, command):
    with pytest.raises(SystemExit, match="2"):
        run(tmp_path, command)
    assert "--url is needed" in capsys.readouterr().err

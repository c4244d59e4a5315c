"""End-to-end CLI tests that chain commands, using each job's output as the next job's input."""

from __future__ import annotations

import json
import shlex

import pytest

from shelfwise.cli import main
from shelfwise.cli.commands import COMMANDS
from shelfwise.sources.snapshots import SnapshotStore
from shelfwise.sources.topics import ParquetTopic
from tests.builders import at, messages, product, raw, view
from tests.comparison import values


@pytest.fixture
def shell(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns captured stdout."""

    def run_command(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def catalog_file(tmp_path):
    products = [product("1", name="Red kettle"), product("2", name="Toy kettle")]
    (tmp_path / "catalog.json").write_text(json.dumps(products))


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: shelfwise {name}" in capsys.readouterr().out


@pytest.mark.usefixtures("catalog_file")
def test_catalog_file_to_search_end_to_end(shell):
    shell("publish-feed --files ~/catalog.json --feed ~/feed")
    assert "added" in shell("ban --denylist ~/denylist --ids 2 3")
    assert "removed" in shell("unban --denylist ~/denylist --ids 3")
    shell(
        "moderate --feed ~/feed --filtered ~/filtered --denylist ~/denylist"
        " --folder ~/moderation --checkpoint ~/progress"
    )
    shell("build-index --feed ~/filtered --denylist ~/none --index ~/index")
    output = shell("search --index ~/index --requests ~/requests --text KETTLE")
    assert "Red kettle - 10.00 RUB" in output
    assert "Toy" not in output


@pytest.mark.usefixtures("catalog_file")
def test_catalog_import_and_merge_end_to_end(spark, shell, tmp_path):
    ParquetTopic(spark, str(tmp_path / "feed")).forward(
        messages(spark, [(0, product("3"))]), "new"
    )
    shell("import-catalog --files ~/catalog.json --store ~/store")
    assert "inserted" in shell(
        "merge-feed --store ~/store --feed ~/feed --denylist ~/none"
    )
    shell("show --store ~/store --table catalog --output ~/copy")
    assert values(spark.read.parquet(str(tmp_path / "copy")), "product_id") == [
        "1",
        "2",
        "3",
    ]


def test_streamed_catalog_shows_only_latest_versions(spark, shell, tmp_path):
    feed = ParquetTopic(spark, str(tmp_path / "feed"))
    for offset, name in enumerate(["Outdated", "Current"]):
        feed.forward(messages(spark, [(offset, product("1", name=name))], offset), name)
        shell(
            "stream-catalog --feed ~/feed --denylist ~/none --store ~/store --checkpoint ~/at"
        )
    output = shell("show --store ~/store --table products")
    assert "Current" in output
    assert "Outdated" not in output
    shell("compact-store --store ~/store")
    assert shell("show --store ~/store --table products") == output
    assert len(shell("unused-folders --store ~/store").splitlines()) == 2


@pytest.mark.usefixtures("catalog_file")
def test_views_to_recommendations_end_to_end(spark, shell, tmp_path):
    ParquetTopic(spark, str(tmp_path / "requests")).forward(
        messages(spark, [(0, view(7, 1))]), "a"
    )
    shell("publish-feed --files ~/catalog.json --feed ~/feed")
    shell("stream-log --requests ~/requests --folder ~/log --checkpoint ~/progress")
    shell("train --log ~/log --store ~/model --implicit")
    shell(
        "publish-from-model --store ~/model --feed ~/feed --denylist ~/none --responses ~/lists"
    )
    output = shell("recommend --user 7 --requests ~/requests --responses ~/lists")
    assert "Red kettle - 10.00 RUB" in output


def test_dashboard_accepts_metric_step_and_range_options(spark, shell, tmp_path):
    raw(spark, "metric_samples", [("leaders", None, at(0), 1.0)]).write.parquet(
        f"{tmp_path}/in"
    )
    shell(
        "dashboard --samples ~/in --store ~/store --controllers leaders --step-seconds 60"
        " --start 2025-03-03T00:01 --end 2025-03-03T03:03+03:00"
    )
    shell("show --store ~/store --table panels --output ~/out")
    assert values(spark.read.parquet(str(tmp_path / "out")), "eval_ts") == [
        at(60),
        at(120),
    ]


def test_export_metrics_accepts_custom_rules_and_labels(spark, shell, tmp_path):
    readings_df = raw(spark, "broker_readings", [("queue=Orders", None, at(0), 1.0)])
    readings_df.write.parquet(f"{tmp_path}/in")
    shell(
        "export-metrics --readings ~/in --store ~/store --rules 'q_$1=queue=(.+)' --labels a=b"
    )
    assert "|q_orders|GAUGE      |{a -> b}|" in shell(
        "show --store ~/store --table samples"
    )


def test_list_queries_includes_descriptions(shell):
    assert "allowed_catalog: The catalog entries whose id is not banned." in shell(
        "list-queries"
    )


def test_query_runs_by_name(shell, data_dir):
    assert "entry_no" in shell(
        f"query --name allowed_catalog --data-dir {data_dir} --rows 1"
    )
    with pytest.raises(SystemExit, match="choose from: allowed_catalog"):
        shell(f"query --name nonsense --data-dir {data_dir}")


def test_search_requires_text_or_table(shell):
    with pytest.raises(SystemExit, match="exactly one of --text and --table"):
        shell("search --index ~/index")


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("validate-feed --feed @/product_messages.parquet", "quarantine"),
        ("build-history --feed @/product_messages.parquet", "history"),
        ("roll-up --samples @/metric_samples.parquet", "rollup"),
        ("stream-rates --samples @/metric_samples.parquet --checkpoint ~/at", "rates"),
        (
            "stream-sessions --requests @/request_messages.parquet --checkpoint ~/at",
            "sessions",
        ),
        (
            "stream-trending --requests @/request_messages.parquet --checkpoint ~/at"
            " --denylist @/banned_products.parquet",
            "trending",
        ),
        (
            "stream-outcomes --requests @/request_messages.parquet --checkpoint ~/at"
            " --responses @/response_messages.parquet --period-seconds 86400",
            "outcomes",
        ),
    ],
    ids=lambda text: text.split()[0],
)
def test_job_populates_output_table(spark, shell, data_root, tmp_path, line, table):
    shell(f"{line.replace('@', str(data_root / 'sf0.001'))} --store ~/store")
    assert not SnapshotStore(spark, f"{tmp_path}/store").read(table).isEmpty()


def test_archive_can_be_compacted_and_purged_between_streaming_runs(
    spark, shell, tmp_path
):
    feed = ParquetTopic(spark, f"{tmp_path}/feed")
    feed.forward(messages(spark, enumerate(map(product, "1122"))), "first")
    shell("stream-archive --feed ~/feed --archive ~/archive --checkpoint ~/at")
    shell("compact-archive --archive ~/archive")
    (tmp_path / "banned.json").write_text(json.dumps({"banned_ids": ["2"]}))
    shell("purge-archive --archive ~/archive --denylist ~/banned.json")
    feed.forward(messages(spark, [(9, product("3"))], first_offset=4), "second")
    shell("stream-archive --feed ~/feed --archive ~/archive --checkpoint ~/at")
    archive_df = spark.read.parquet(shell("archive-folder --archive ~/archive").strip())
    assert values(archive_df, "product_id") == ["1", "3"]
    assert len(shell("archive-folder --unused --archive ~/archive").splitlines()) == 2

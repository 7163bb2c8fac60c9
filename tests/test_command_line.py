import json
from types import SimpleNamespace

import pytest

from ledgerflow import cli, scratch
from ledgerflow.commands import COMMANDS
from ledgerflow.locations import LocationResolver
from ledgerflow.sinks import CatalogTable, JdbcTable, ParquetTable
from ledgerflow.sources.topics import FolderTopic, KafkaTopic
from tests.support import collect_rows, make_workbook


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@name` to a path under `tmp_path` and returns the captured stdout."""

    def run_command(command):
        cli.run(
            spark,
            cli.build_parser().parse_args(
                [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
            ),
        )
        return capsys.readouterr().out

    (tmp_path / "landing").mkdir()
    sheet = [
        ["Account No", "DATE", "WITHDRAWAL AMT"],
        ["7'", "31/01/2025", 5],
        ["7'", "2025-02-01", 8],
    ]
    (tmp_path / "landing" / "a.xlsx").write_bytes(make_workbook(sheet))
    return run_command


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for args in [[], *[[name] for name in COMMANDS]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "A TABLE is" in capsys.readouterr().out


def test_landing_folder_to_database_report_end_to_end(spark, run, tmp_path, database):
    table_args = f"--staging @staging --rejects @rejects --unreadable @unreadable --warehouse {database}#warehouse"
    results = json.loads(
        run(f"daily-run --landing @landing --loaded-files @loaded {table_args}")
    )
    assert [result["counts"]["rows_written"] for result in results] == [2, 2]
    run(
        f"largest-withdrawals --ledger {database}#warehouse --places 1 --output @largest"
    )
    largest_df = ParquetTable(str(tmp_path / "largest")).read(spark)
    assert collect_rows(largest_df.select("account_number", "withdrawal_amount")) == [
        ("7", 8.0)
    ]


def test_date_formats_are_configurable(run):
    run(
        "ingest-workbooks --landing @landing --staging @s --rejects @r --unreadable @u --date-formats day_first iso"
    )
    output = run("monthly-totals --ledger @s")
    assert "2025-01-01" in output and "2025-02-01" in output


@pytest.mark.parametrize(
    "lines",
    [
        [
            "daily-run --landing @landing --staging @out --rejects @r --unreadable @u --warehouse @w --loaded-files @l",
            "reload-rejects --rejects @r --staging @out --repair-log @log",
        ],
        [
            "watch-landing-folder --landing @landing --staging @out --rejects @r --load-log @l --checkpoint @c --drain"
        ],
        [
            "route-workbooks --landing @landing --topic @t --sink @out --unreadable @u --checkpoint @c --drain"
        ],
    ],
)
def test_every_ingestion_command_uses_configured_date_formats(
    spark, run, tmp_path, lines
):
    sheet = [["DATE", "DEPOSIT AMT"], ["3/5/2025", 1], ["3/5/2025", "Rs. 2"]]
    (tmp_path / "landing" / "a.xlsx").write_bytes(make_workbook(sheet))
    for command in lines:
        run(f"{command} --date-formats day_first")
    dates_df = (
        ParquetTable(str(tmp_path / "out")).read(spark).select("transaction_date")
    )
    assert {(date.month, date.day) for (date,) in collect_rows(dates_df)} == {(5, 3)}


def test_landing_folder_to_stream_sink_end_to_end(spark, run, tmp_path):
    run(
        "route-workbooks --landing @landing --topic @topic --sink @sink --unreadable @u --checkpoint @c --drain"
    )
    assert ParquetTable(str(tmp_path / "sink")).read(spark).count() == 2
    assert "WITHDRAWAL AMT" in run(
        "field-types --messages @topic --topic-name payments"
    )


def test_location_resolver_supports_all_table_and_topic_types():
    resolver = LocationResolver(jdbc={"user": "loader"})
    assert resolver.table("s3a://bank/staging") == ParquetTable("s3a://bank/staging")
    assert resolver.table("jdbc:postgresql://db/bank#t") == JdbcTable(
        "jdbc:postgresql://db/bank", "t", resolver.jdbc
    )
    assert resolver.table("cassandra:ring.bank.staging") == CatalogTable(
        "ring.bank.staging", "cassandra"
    )
    assert resolver.topic("kafka://a:9092,b:9092/payments") == KafkaTopic(
        "a:9092,b:9092", "payments"
    )
    assert resolver.topic("/data/topic") == FolderTopic("/data/topic")
    with pytest.raises(ValueError, match="jdbc:URL#NAME"):
        resolver.table("jdbc:postgresql://db/bank")


def test_cluster_requires_shared_folder_config():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={scratch.SHARED_FOLDER_SETTING: "hdfs:///shared/"},
        sparkContext=spark_context,
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))

"""End-to-end tests for every CLI command."""

import shutil

import pytest

from ringfence.catalog import named_queries
from ringfence.cli import main
from tests.support.folders import read_files

AS_OF_OPTION = "--as-of 2026-06-01"


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(named_queries()) and all(
        line.endswith(".") for line in lines
    )


@pytest.mark.parametrize(
    "command, written",
    [
        (f"query call_counts {AS_OF_OPTION}", "call_counts/*.parquet"),
        ("query answer_rate", "answer_rate/*.parquet"),
        (
            f"mailing --sheet base_ATIVA --areas medicina {AS_OF_OPTION}",
            "_1605_medicina_Ativa_01062026_*",
        ),
        (f"daily-run --call-limit 3 {AS_OF_OPTION}", "*_Carrinho_01062026_V*.csv"),
        (
            f"screen --sheet base_ATIVA --program-pattern enf --name enf {AS_OF_OPTION}",
            "enf/*.parquet",
        ),
        (f"screen-standard {AS_OF_OPTION}", "carrinho/*.parquet"),
        (
            f"enrollment --stages inscrito --parts 2 --no-dialer {AS_OF_OPTION}",
            "messages/*_Pt2.csv",
        ),
        (f"enrollment --no-cap --no-messages {AS_OF_OPTION}", "dialer/CAP_OPS_*"),
        ("split messages", "mensagens_v20_pt10.csv"),
        ("backfill 2026-04-01 2026-05-01", "run_date=2026-05-01/*.parquet"),
        (f"registry {AS_OF_OPTION}", "*/*.parquet"),
        ("merge-applicants", "current/*/*.parquet"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_its_output(spark, samples, tmp_path, command, written):
    path_args = ["--data", str(samples / "sf0.001"), "--output", str(tmp_path)]
    assert main([*command.split(), *path_args]) == 0
    assert any(tmp_path.glob(written))


def test_stream_processes_available_files(spark, samples, tmp_path, capsys):
    (tmp_path / "calls.parquet").mkdir()
    shutil.copyfile(
        samples / "sf0.001/calls.parquet", tmp_path / "calls.parquet/first.parquet"
    )
    path_args = ["--data", str(tmp_path), "--output", f"{tmp_path}/out"]
    assert main(["stream", "dialer-hourly", *path_args]) == 0
    assert "2026-05-" in capsys.readouterr().out

    shutil.copyfile(
        samples / "sf0.001/calls.parquet", tmp_path / "calls.parquet/again.parquet"
    )
    assert main(["stream", "dialer-hourly", *path_args]) == 0
    assert main(["compact", "dialer-hourly", *path_args[2:]]) == 0
    assert any(tmp_path.glob("out/table/snapshot-1/*.parquet"))


@pytest.mark.parametrize(
    "query, first, last",
    [
        (
            "disposition_share --since 2026-04-01 --day 2026-04-14",
            "2026-04-14",
            "2026-04-14",
        ),
        ("dialer_hourly --since 2026-05-20", "2026-05-20", "2026-05-31"),
        ("daily_sales --since 2026-05-20", "2026-05-20", "2026-06-01"),
    ],
)
def test_report_applies_date_filters(spark, samples, tmp_path, query, first, last):
    path_args = ["--data", str(samples / "sf0.01"), "--output", str(tmp_path)]
    assert main(["query", *query.split(), *path_args]) == 0
    rows = spark.read.parquet(f"{tmp_path}/{query.split()[0]}").collect()
    assert rows and all(first <= str(row.data) <= last for row in rows)


def test_query_rejects_unsupported_date_option(spark, caplog):
    assert (
        main(["query", "phone_forms", "--data", "anywhere", *AS_OF_OPTION.split()]) == 1
    )
    assert "phone_forms takes no --as-of" in caplog.text


def test_split_file_preserves_csv_and_parquet_columns(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(b"position;E.mail\r\n3;c\r\n1;\r\n2;b\r\n")
    spark.range(3, numPartitions=2).write.parquet(f"{tmp_path}/ids.parquet")
    for name in ("list.csv", "ids.parquet"):
        options = f"--by rows --number 2 --name {name[:3]} --output {tmp_path}/out"
        assert main(["split-file", f"{tmp_path}/{name}", *options.split()]) == 0
    assert read_files(tmp_path / "out") == {
        "lis_V2_pt1.csv": b"position;E.mail\n3;c\n1;\n",
        "lis_V1_pt2.csv": b"position;E.mail\n2;b\n",
        "ids_V2_pt1.csv": b"id\n0\n1\n",
        "ids_V1_pt2.csv": b"id\n2\n",
    }


def test_missing_drive_logs_error_and_writes_nothing(spark, samples, tmp_path, caplog):
    path_args = ["--data", str(samples / "sf0.001"), "--output", f"{tmp_path}/out"]
    assert main(["daily-run", *path_args, "--drive", f"{tmp_path}/drive"]) == 1
    assert "drive/upload does not exist" in caplog.text and not any(tmp_path.iterdir())

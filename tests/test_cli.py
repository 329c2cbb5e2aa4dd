import duckdb
import pytest

from fieldtally import cli, folders, queries
from tests.support import make_entry, write_source


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for arguments in [[], *([name] for name in queries.JOBS_BY_NAME)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
        assert " ".join(["usage: fieldtally", *arguments]) in capsys.readouterr().out


def test_reports_run_on_ingested_ledger(spark, tmp_path):
    duplicate_entry = make_entry(20160105, 5)
    source = write_source(
        tmp_path,
        premium_entries=[duplicate_entry, duplicate_entry, make_entry(20160132, 7)],
    )
    ledger = tmp_path / "ledger"
    output = str(tmp_path / "names")

    cli.main(["premium_entry_ingest", f"--source={source}", f"--target={ledger}"])
    cli.main(
        [
            "team_display_names",
            f"--source={source}",
            f"--ledger={ledger}",
            "--output",
            output,
        ]
    )

    assert [team.entries for team in spark.read.parquet(output).collect()] == [1]


def test_report_directory_accepts_text_files_and_custom_rules(spark, tmp_path, capsys):
    files = {
        "log": "r1  ##u##2017-01-01\n",
        "catalog": "r1##Sales\n",
        "rules": '{"S": ["r"]}',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)

    cli.main(
        [
            "report_directory",
            "--pattern=2017",
            *(f"--{name}={tmp_path / name}" for name in files),
        ]
    )

    assert "|r1       |Sales|1     |" in capsys.readouterr().out

"""Tests for the command-line interface."""

import inspect

import pytest

from cotalake.cli import COMMANDS, OPTIONS, main
from cotalake.streaming.folders import WatchedFolder
from tests.builders import (
    make_fund_cells,
    make_fund_page,
    make_html_table,
    page,
    make_snapshot,
    write_parquet_file,
)


@pytest.mark.parametrize("command", COMMANDS)
def test_required_job_arguments_have_cli_options(command, capsys):
    _, *parameters = inspect.signature(COMMANDS[command]).parameters.values()
    for parameter in parameters:
        if (
            parameter.default is parameter.empty
            and parameter.annotation is not WatchedFolder
        ):
            assert parameter.name in OPTIONS
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert command in capsys.readouterr().out


def test_daily_run_partitioned_by_ticker_is_queryable_with_sql(
    spark, database, tmp_path, capsys
):
    pages_path = write_parquet_file(
        tmp_path / "pages.parquet", "fund_pages", [make_fund_page(1, "AB")]
    )
    main(
        f"daily-run --pages-path {pages_path} --raw-folder {tmp_path}/raw --database {database} "
        f"--output-folder {tmp_path}/refined --partition-by dt,papel".split()
    )
    assert spark.table(f"{database}.fund_temporal").count() == 2
    assert (tmp_path / "refined/fund_detail/dt=2024-01-05/papel=B").is_dir()

    spark.sql(f"DROP DATABASE {database} CASCADE")
    options = f"--database {database} --refined-folder {tmp_path}/refined --partition-by dt,papel"
    main(
        [
            "sql",
            f"SELECT sum(cotacao_media) FROM {database}.fund_summary",
            *options.split(),
        ]
    )
    assert "2469.12" in capsys.readouterr().out


def test_scrape_then_clean_drops_only_the_invalid_page(spark, tmp_path, capsys):
    invalid_page = page(2, make_html_table([make_fund_cells("TYPO11", pvp="-")]))
    pages_path = write_parquet_file(
        tmp_path / "pages.parquet",
        "fund_pages",
        [make_fund_page(1, ["AAAA11"]), invalid_page],
    )
    scraped_dir = tmp_path / "text"
    main(
        f"scrape --listing fund --pages-path {pages_path} --output-folder {scraped_dir}".split()
    )
    assert "1.234,56" in capsys.readouterr().out
    main(
        f"clean --listing fund --input-folder {scraped_dir} --output-folder {tmp_path}/out".split()
    )
    stdout = capsys.readouterr().out
    assert "1234.56" in stdout
    assert "TYPO11" not in stdout


def test_stream_command_exits_after_processing_available_data(spark, tmp_path):
    write_parquet_file(
        tmp_path / "inbox" / "a.parquet",
        "fund_snapshots",
        [make_snapshot(0), make_snapshot(0)],
    )
    main(
        f"stream-summary --folder {tmp_path}/inbox --state-folder {tmp_path}/state "
        f"--output-folder {tmp_path}/summary".split()
    )
    assert spark.read.parquet(f"{tmp_path}/summary").first().qtd_registros == 2


def test_lists_and_runs_named_queries(spark, odd_dir, tmp_path, capsys):
    main(["queries"])
    assert "fund_monthly_bars: Monthly open" in capsys.readouterr().out
    main(
        f"query fund_monthly_bars --data-dir {odd_dir} --output-folder {tmp_path}/bars".split()
    )
    assert spark.read.parquet(f"{tmp_path}/bars").count() > 0


def test_rejects_invalid_option_choices(capsys):
    with pytest.raises(SystemExit, match="2"):
        main("scrape --listing bond --pages-path a --output-folder b".split())
    assert "fund stock" in capsys.readouterr().err

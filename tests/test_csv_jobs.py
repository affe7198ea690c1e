"""Tests for the CSV output of the scrape and clean jobs, as read by downstream consumers."""

import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from cotalake.jobs.clean import run_clean
from cotalake.jobs.scrape import run_scrape
from cotalake.operators.listing_files import validate_files
from cotalake.plans.inputs import table_path
from cotalake.schemas import DOUBLE, FUNDS, PAGE_LINEAGE_SCHEMA, STRING, build_schema
from cotalake.sources.csv_files import (
    read_csv_text,
    read_spreadsheet_csv,
    write_csv,
    write_spreadsheet_csv,
)
from cotalake.sources.reports import RejectedInputError
from tests.builders import make_fund_cells, make_html_table, page, write_parquet_file
from tests.comparing import assert_same_rows

EDGE_CASE_TEXTS = (
    "a,b",
    "a;b",
    'say "x"',
    '"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    " a ",
    "\\",
    "#a",
    "ação",
    "\0a",
    "a\0b",
    "a\0",
)


def csv_files(folder, **dialect) -> list[list[list[str]]]:
    files = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file, **dialect)))
    return files


def write_input_csv(folder: Path, filename: str, records, header=FUNDS.headers) -> None:
    folder.mkdir(exist_ok=True)
    with (folder / filename).open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([header, *records])


def test_special_characters_round_trip_in_both_csv_formats(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, text) for text in EDGE_CASE_TEXTS], "a string, b string"
    )
    write_csv(df, str(tmp_path / "text"))
    write_spreadsheet_csv(df, str(tmp_path / "sheet"))
    assert_same_rows(
        read_csv_text(spark, str(tmp_path / "text"), df.schema), df.collect()
    )
    assert_same_rows(
        read_spreadsheet_csv(spark, str(tmp_path / "sheet"), df.schema), df.collect()
    )
    stdlib_records = [
        record for file in csv_files(tmp_path / "text") for record in file[1:]
    ]
    assert_same_rows(stdlib_records, df.collect())


def test_each_spreadsheet_file_has_bom_header_and_plain_numbers(spark, tmp_path):
    numbers = [1500000000.0, -12345678.901, 0.085, 1e300]
    df = spark.createDataFrame(
        [("A", n) for n in numbers], build_schema(Papel=STRING, Valor=DOUBLE)
    )
    write_spreadsheet_csv(df.repartition(2), str(tmp_path))
    files = csv_files(tmp_path, delimiter=";")
    assert [file[0] for file in files] == [["\ufeffPapel", "Valor"]] * 2
    formatted_numbers = {record[1] for file in files for record in file[1:]}
    assert formatted_numbers == {"1500000000.0", "-12345678.901", "0.085", "1.0E300"}


def test_read_with_schema_fails_on_header_mismatch(spark, tmp_path):
    write_input_csv(tmp_path, "a.csv", [["1", "2"]], header=["b", "a"])
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv_text(spark, str(tmp_path), build_schema(a=STRING, b=STRING)).collect()


def test_read_with_schema_pads_missing_fields_and_rejects_extra_fields(spark, tmp_path):
    schema = build_schema(a=STRING, b=STRING)
    write_input_csv(tmp_path, "a.csv", [["1,2,3"], ["4", "5"]], header=schema.names)
    assert_same_rows(
        read_csv_text(spark, str(tmp_path), schema), [("1,2,3", None), ("4", "5")]
    )
    write_input_csv(tmp_path, "b.csv", [["10", "50", ""]], header=schema.names)
    with pytest.raises(Exception, match="too_wide"):
        read_csv_text(spark, str(tmp_path), schema).select("a").collect()


def test_large_file_with_long_fields_is_fully_parsed(spark):
    text = (
        ",".join(FUNDS.headers) + '\n"' + 'a""\n' * 100_000 + '"\n' + "A,B\n" * 50_000
    )
    files_df = spark.createDataFrame([("fund", text)], "kind string, csv_text string")
    assert_same_rows(
        validate_files(files_df).select("status", "n_records"), [("ok", 50_001)]
    )


def test_scraped_csv_has_listing_columns_and_can_be_cleaned(spark, tmp_path):
    cells = make_fund_cells(segmento="")
    pages = [
        page(1, make_html_table([cells, ["Nota"]]), status=500),
        page(2, "<p></p>"),
    ]
    pages_path = write_parquet_file(tmp_path / "pages.parquet", "fund_pages", pages)
    for _ in range(2):
        run_scrape(spark, FUNDS, pages_path, str(tmp_path / "text"), keep_origin=False)
    assert csv_files(tmp_path / "text") == [
        [list(FUNDS.headers), cells, ["Nota", *[""] * 12]]
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "text_rejected"))
    assert_same_rows(rejected_df.select("page_id", "reason"), [(2, "no_table")])

    for _ in range(2):
        cleaned_df = run_clean(
            spark, FUNDS, str(tmp_path / "text"), str(tmp_path / "clean")
        )
    assert csv_files(tmp_path / "clean", delimiter=";")[0][0] == [
        "\ufeffPapel",
        *FUNDS.headers[1:],
    ]
    numbers = (
        1234.56,
        0.085,
        0.091,
        0.95,
        1.5e9,
        2.3e6,
        12,
        4100.25,
        310.4,
        0.0757,
        0.032,
    )
    assert_same_rows(cleaned_df, [("AAAA11", None, *numbers), ("Nota", *[None] * 12)])


def test_clean_drops_and_reports_invalid_files_or_fails_on_rejects(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "new" / "clean"
    write_input_csv(input_dir, "good.csv", [make_fund_cells("GOOD11", pvp="N/A")])
    write_input_csv(
        input_dir,
        "typo.csv",
        [make_fund_cells(), make_fund_cells(cotacao="12d", cap_rate="1.234,5%")],
    )
    write_input_csv(input_dir, "other.csv", [["x"]], header=["Outro"])
    with pytest.raises(RejectedInputError):
        run_clean(spark, FUNDS, str(input_dir), str(output_dir), fail_on_rejects=True)
    assert not output_dir.exists()

    cleaned_df = run_clean(spark, FUNDS, str(input_dir), str(output_dir))
    assert_same_rows(cleaned_df.select("papel", "pvp"), [("GOOD11", None)])
    rejected_cells, rejected_files = (
        spark.read.parquet(f"{output_dir}_rejected/{subdir}")
        for subdir in ("cells", "files")
    )
    assert_same_rows(
        [(Path(row.unit).name, *row[1:4]) for row in rejected_cells.collect()],
        [("typo.csv", 2, "cotacao", "12d"), ("typo.csv", 2, "cap_rate", "1.234,5%")],
    )
    assert [(Path(r.file_id).name, r.reason) for r in rejected_files.collect()] == [
        ("other.csv", "bad_header")
    ]


def test_clean_output_is_independent_of_file_boundaries(
    spark, sample_dir, tmp_path, monkeypatch
):
    results, scraped_dir = [], str(tmp_path / "text")
    for records_per_file in (10**6, 7):
        monkeypatch.setattr(
            "cotalake.sources.csv_files.RECORDS_PER_FILE", records_per_file
        )
        scraped_df = run_scrape(
            spark, FUNDS, table_path(sample_dir, "fund_pages"), scraped_dir
        )
        results.append(
            run_clean(spark, FUNDS, scraped_dir, str(tmp_path / "clean")).collect()
        )
    assert len(csv_files(scraped_dir)) > 20
    assert 0.5 * scraped_df.count() < len(results[0]) < scraped_df.count()
    assert_same_rows(*results)


def test_clean_uses_per_file_headers_and_rejects_records_with_extra_fields(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "clean")
    wide_record = ["WIDE11", "S", "10", "50", *["1"] * 10]
    page_records = [
        [1, 1, *make_fund_cells("A")],
        [2, 1, *make_fund_cells("LOST")],
        [2, 2, *wide_record],
        [3, 1, "B"],
    ]
    write_input_csv(
        input_dir,
        "pages.csv",
        page_records,
        header=[*PAGE_LINEAGE_SCHEMA.names, *FUNDS.headers],
    )
    write_input_csv(
        input_dir, "plain.csv", [make_fund_cells("C"), make_fund_cells("D")]
    )
    write_input_csv(input_dir, "wide.csv", [make_fund_cells("LOST"), wide_record])

    cleaned_df = run_clean(spark, FUNDS, str(input_dir), output_dir).select(
        "page_id", "papel", "pvp"
    )
    assert_same_rows(
        cleaned_df,
        [(1, "A", 0.95), (3, "B", None), (None, "C", 0.95), (None, "D", 0.95)],
    )
    rejected_cells, rejected_files = (
        spark.read.parquet(f"{output_dir}_rejected/{subdir}")
        for subdir in ("cells", "files")
    )
    assert_same_rows(
        rejected_cells.select("unit", "line", "reason"), [("page_id=2", 2, "too_wide")]
    )
    assert [(Path(r.file_id).name, r.reason) for r in rejected_files.collect()] == [
        ("wide.csv", "too_wide")
    ]

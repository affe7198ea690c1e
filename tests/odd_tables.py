"""Small input tables that cover many edge cases.

All data is synthetic, including the corrupted pages, files and messages.
"""

import random

from cotalake.schemas import FUNDS, STOCKS
from tests.builders import (
    STOCK_CELLS,
    day,
    make_fund_cells,
    make_fund_page,
    make_html_row,
    make_html_table,
    make_notification,
    page,
    payload,
    make_record,
    make_snapshot,
    parse_utc,
)

TICKERS = (
    "AAAA11",
    "AAAA11",
    "AAAA11",
    "aaaa11",
    "BBBB11 *",
    "CC/R",
    "",
    "\U0001f3e2",
    "\uff21",
)
SECTORS = ("Logística", "Logi\u0301stica", "", 'Terras, "Agro"; e\nmais')
PARSEABLE_NUMBERS = (
    "0",
    "0,00",
    "12",
    " 7,0 ",
    "10.5",
    "+3,10",
    "-0,75",
    "7,08E+02",
    "\xa00,5\u2003",
    ",5",
    "5,",
    "",
    "NA",
    "N/A",
    None,
)
MALFORMED_NUMBERS = (
    "-",
    "12d",
    "1,2,3",
    "n/d",
    "R$ 10,00",
    "\u22123,0",
    "8,50 %",
    "1.234,56%",
    "nan",
    "inf",
    "Infinity",
    "0x1p3",
    "1e999",
    "1_0",
    "١٢",
    " ",
    "na",
    "1 0",
)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "fund_snapshots": _make_snapshots(rng),
        "fund_pages": _make_fund_pages(),
        "stock_pages": _make_stock_pages(),
        "fund_listings": _make_records(rng, FUNDS),
        "stock_listings": _make_records(rng, STOCKS),
        "listing_files": _files(),
        "arrival_notifications": _make_notifications(),
        "price_bars": _make_price_bars(rng),
    }


def _make_snapshots(rng):
    # Two date ranges separated by a gap that covers all of February.
    day_offsets = [*range(0, 12), *range(14, 19), *range(60, 68)]
    rows = []
    for day_offset in day_offsets:
        for ticker in TICKERS:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2, 3])):
                measures = {
                    name: rng.choice([None, 0.0, -1.5, 2.25, 8.0, 11.5, 1e9])
                    for name in FUNDS.measures[1:]
                }
                price = rng.choice(
                    [None, 0.0, 1000.0, *(10 + step / 4 for step in range(25))]
                )
                ingestion_date = rng.choice(
                    [
                        *[str(day(day_offset))] * 5,
                        str(day(day_offset + 9)),
                        "31/01/2024",
                    ]
                )
                sector = rng.choice(SECTORS)
                rows.append(
                    make_snapshot(
                        day_offset,
                        ticker,
                        price,
                        sector,
                        data_ingestao=ingestion_date,
                        **measures,
                    )
                )
        rows.append(make_snapshot(day_offset, "FLAT11", 5.0, "Parado"))
    fingerprint = {"qtd_de_imoveis": 3.0, "aluguel_m2": 44.5, "vacancia_media": 0.0}
    for ticker, day_offset in (("OLD11", 1), ("MID11", 8), ("NEW11", 9), ("FAR11", 17)):
        rows.append(make_snapshot(day_offset, ticker, **fingerprint))
    rows += [
        make_snapshot(3, None),
        make_snapshot(3, segmento=None),
        make_snapshot(20, None, segmento=None),
    ]
    rows += [
        make_snapshot(text)
        for text in (None, "", "latest", "2024-02-30", "2024-1-05", "20240105")
    ]
    rows += [
        make_snapshot(text) for text in ("2024-01-05 ", "2024-01-05T00", "0000-01-01")
    ]
    rows += [
        make_snapshot(67, "TIME11", timestamp_ingestao=text)
        for text in ("2024-03-08T10:00:00", "2024-03-08 25:00:00", "08/03/2024 10:00")
    ]
    return rows + rng.sample(rows, 20)


def _make_fund_pages():
    address_cell = '<td class="texto endereco">Rua Inventada, 1</td>'
    address_row = make_html_row(make_fund_cells("ADDR11")).replace(
        "<td>", address_cell + "<td>", 1
    )
    nested_row = (
        f"<tr><td class=endereco><table><tr>{address_cell}</tr></table></td></tr>"
    )
    decoy = make_html_table([["DECOY"]])
    edge_case_cells = make_fund_cells(
        ' A,"B";&#13;\nC ', segmento="Hot&eacute;is &amp; Lazer&nbsp;", pvp="NA"
    )
    return [
        make_fund_page(1, ["AAAA11", "AAAA11", "GONE11"]),
        make_fund_page(2, ["AAAA11", ""], at="2024-01-05 23:59:59.999999"),
        make_fund_page(3, ["TIED11"], url="list-b"),
        make_fund_page(4, ["WINS11"], url="list-b"),
        make_fund_page(
            5, ["ERROR11"], url="list-b", at="2024-01-05 18:00:00", status=503
        ),
        make_fund_page(6, ["AAAA11"], at="2024-03-20 00:00:00", status=399),
        make_fund_page(7, ["OLDER11"], at="2024-01-08 09:00:00"),
        make_fund_page(8, [], at="2024-01-08 10:00:00"),
        page(9, None, url="list-c"),
        page(10, "<p>sem tabela</p>", url="list-c"),
        page(11, make_html_table([make_fund_cells() + ["x"]]), url="list-c"),
        page(12, make_html_table([make_fund_cells()[:-1]]), url="list-c"),
        page(
            13,
            make_html_table(
                [address_row, nested_row, ["Nota"], make_html_row("ab", "th")]
            ),
            url="list-d",
        ),
        page(
            14,
            f"<!--{decoy}--><script>'{decoy}'</script>{make_html_table([edge_case_cells])}{decoy}",
            "list-e",
        ),
        page(
            15,
            make_html_table(
                [make_fund_cells("BAD11", cotacao="12d"), make_fund_cells()]
            ),
            url="list-f",
        ),
        page(16, make_html_table([make_fund_cells("CUT11")])[:-21], url="list-g"),
    ]


def _make_stock_pages():
    uppercase_tag_html = make_html_table([STOCK_CELLS], STOCKS).replace(
        "<td>", "<TD CLASS=endereco>"
    )
    return [
        page(1, make_html_table([STOCK_CELLS, STOCK_CELLS[:3]], STOCKS)),
        page(2, uppercase_tag_html, status=404),
        page(3, make_html_table([STOCK_CELLS[:-1] + ("-",)], STOCKS)),
        page(4, make_html_table([STOCK_CELLS], STOCKS, table_id="Resultado")),
        page(5, ""),
    ]


def _make_records(rng, listing):
    rows = []
    for file_id in range(40):
        day_offset = rng.choice([0, 3, 4, 9, 30])
        for line_no in rng.sample(range(3, 40), rng.randint(1, 7)):
            fields = {name: rng.choice(PARSEABLE_NUMBERS) for name in listing.measures}
            fields |= {
                name: rng.choice(["12", "1.000", "3,0", "2e1", ""])
                for name in listing.counts
            }
            fields["papel"] = rng.choice([*TICKERS, None, "NA"])
            if listing is FUNDS:
                fields["segmento"] = rng.choice(
                    [*SECTORS, " a\r\nb\\", "\r", "#", '"', None]
                )
            rows.append(make_record(listing, file_id, line_no, day_offset, **fields))
    for file_id, text in enumerate(MALFORMED_NUMBERS):
        rows.append(
            make_record(
                listing, 100 + file_id, 1, **{rng.choice(listing.measures): text}
            )
        )
        rows.append(make_record(listing, 100 + file_id, 2))
    return [*rows, make_record(listing, 200, 1, on=6, papel="N/A")]


def _files():
    header = ",".join(FUNDS.headers)
    line = ",".join(f'"{cell}"' if "," in cell else cell for cell in make_fund_cells())
    csv_texts = [
        f"{header}\n{line}\n{line}",
        f"{header}\n{line}\n{line}",
        f"\ufeff\r\n{header.upper()}\r\n\r\n{line}\r\n",
        f'{header}\n"A ""x"", y","two\r\n\r\nlines","NA",N/A, NA,""""\n""\n \n,,\n',
        f'"Papel"{header[5:]}\nSHORT,1.230',
        f"{header}\n{line},\n",
        f'{header}\n{line},extra\n"cut, her',
        header.replace(",", ";"),
        f'"{header}',
        f"{header},",
        header,
        "\ufeff\n\r\n",
        "",
        "",
        None,
        None,
    ]
    files = [("fund", 0, text) for text in csv_texts]
    files += [
        ("fund", 1, csv_texts[0]),
        ("stock", 0, csv_texts[0]),
        ("bond", 0, csv_texts[0]),
        ("bond", 0, ""),
    ]
    files.append(("stock", 0, ",".join(STOCKS.headers) + "\nBBBB3\n"))
    return [
        {
            "file_id": 50 - i,
            "kind": kind,
            "listed_on": day(day_offset),
            "csv_text": text,
        }
        for i, (kind, day_offset, text) in enumerate(files)
    ]


def _make_notifications():
    valid_payload = payload(("lake", "raw/dt%3D2024-01-02/x+y.parquet"))
    two_file_payload = payload(("a", "1.parquet"), ("b", "2.parquet"))
    object_keys = [
        "100%.parquet",
        "%2541%2Eparquet",
        "%E3o%C3%A3%ED%A0%80%+1%-2%4.parquet",
        "ação%C3.parquet",
        "1.PARQUET",
        "x.parquet\n",
        "dt=latest/dt=2024-01-03/x.parquet",
        "xdt=2024-01-03/x.parquet",
        "dt=2024-02-30/x.parquet",
        "dt=2024-02-29/x.parquet",
        "dt=2024-01-04.parquet",
        "",
    ]
    payloads = [
        valid_payload,
        valid_payload,
        f" \n{valid_payload}\n",
        *(payload(("lake", key)) for key in object_keys),
        payload(
            ("a", "2.parquet"),
            ("a", "1.parquet"),
            ("a", "2.parquet"),
            ("b", "notes.csv"),
        ),
        payload(("", "x.parquet")),
        payload(("a", "1.parquet"), ("a", 7)),
        payload(("a", "1.parquet"), (None, "2.parquet")),
        payload(({"nested": "name"}, "1.parquet")),
        valid_payload.replace("]}", ", null]}"),
        valid_payload.replace("]}", ', {"s3": "text"}]}'),
        valid_payload.replace("]}", ", 5]}"),
        valid_payload.replace('"', "'"),
        valid_payload.replace("Records", "records"),
        two_file_payload.replace('a"', "a\\").replace(', {"s3', ', "s3'),
        valid_payload[:-1],
        valid_payload[:40],
        valid_payload + " trailing",
        valid_payload + "]",
        f"{valid_payload},{valid_payload}",
        f"[{valid_payload}]",
        '{"Records": []}',
        '{"Records": {}}',
        '{"Event": "test"}',
        "null",
        "",
        None,
    ]
    # Gaps just under, exactly at and just over five minutes, crossing a month boundary.
    gap_seconds = [0, 299.999999, 300, 300.000001, 20, 600]
    time_offsets = [
        sum(gap_seconds[i % len(gap_seconds)] for i in range(n))
        for n in range(len(payloads))
    ]
    return [
        make_notification(90 - n, text, time_offsets[n])
        for n, text in enumerate(payloads)
    ]


def _make_price_bars(rng):
    processing_times = [
        None,
        parse_utc("2024-03-01 10:00:00"),
        parse_utc("2024-03-01 10:00:00.000001"),
    ]
    price_columns = ("close_price", "high_price", "low_price", "open_price")
    return [
        {
            "papel": rng.choice([*TICKERS, None, "NA"]),
            "trade_date": rng.choice([None, *map(day, range(-2, 12))]),
            **{
                name: rng.choice([None, 0.0, 9.5, 10.0, 12.25])
                for name in price_columns
            },
            "volume": rng.choice([None, 0, 2**40]),
            "data_processamento": rng.choice(processing_times),
        }
        for _ in range(300)
    ]

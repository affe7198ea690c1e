"""Tests for HTML table extraction. All markup, valid or malformed, is synthetic."""

import random
import re

from cotalake.operators.page_recovery import recover_rows, find_unrecoverable_pages
from cotalake.operators.pages import extract_html_table
from cotalake.plans.listings import audit_listing_pages, recover_changed_pages
from cotalake.schemas import FUNDS, STOCKS
from tests import brute_force
from tests.builders import (
    STOCK_CELLS,
    make_dataframe,
    make_fund_cells,
    make_fund_page,
    make_html_row,
    make_html_table,
    page,
)
from tests.comparing import assert_same_rows

TABLE_START_HTML = '<table id="t"><tr><th>head</th></tr>'


def extract_table_rows(spark, html_docs):
    pages_df = make_dataframe(
        spark, "fund_pages", [page(n, html) for n, html in enumerate(html_docs)]
    )
    tables = extract_html_table(pages_df, "t").select("page_id", "rows").collect()
    return [
        rows and [list(map(tuple, row)) for row in rows] for _, rows in sorted(tables)
    ]


def test_extracts_cell_text(spark):
    cases = {
        f"{TABLE_START_HTML}<tr><td> <span><a>AAAA11</a></span>&nbsp;</td></tr>": [
            ["AAAA11"]
        ],
        f"{TABLE_START_HTML}<tr><td>A &amp;amp; B &#237; 1 < 2</td><td></td></tr>": [
            ["A &amp; B í 1 < 2", ""]
        ],
        f"{TABLE_START_HTML}<tr><td>a<!-- <td>b</td> -->c<script>'</td>'</script>d</td></tr>": [
            ["acd"]
        ],
        f"""{TABLE_START_HTML}<tr><td title="a > b" lang='>'>c</td></tr>""": [["c"]],
        f"{TABLE_START_HTML}<tr><th>only</th></tr><tr><th>x</th><td>a</td></tr>": [
            ["a"]
        ],
        f"{TABLE_START_HTML}<tr><td>a<table><tr><td>b</td></tr></table>c</td></tr>": [
            ["abc", "b"],
            ["b"],
        ],
        f"{TABLE_START_HTML}<tr><td>a</td></tr></table>{TABLE_START_HTML}<tr><td>second</td></tr>": [
            ["a"]
        ],
        f"{TABLE_START_HTML}<tr><td>a<td>b<tr><td>c": [["a", "b"], ["c"]],
        f'{TABLE_START_HTML}<tr><td>a</td><td class="cut': [["a"]],
        f"{TABLE_START_HTML}</table>": [],
        "<TABLE\n ID = t><TR><TD>skipped</TD></TR><TR><TD>a</TD></TR>": [["a"]],
        f"<table><tr><td>{TABLE_START_HTML}<tr><td>inner</td></tr></table></td></tr></table>": [
            ["inner"]
        ],
        '<table data-id="t" id="T" title=" id=t "><tr></tr><tr><td>a</td></tr></table>': None,
        f"<!-- {TABLE_START_HTML} --><style>{TABLE_START_HTML}</style><div id='t'></div>": None,
    }
    cell_texts = [
        rows and [[text for text, _ in row] for row in rows]
        for rows in extract_table_rows(spark, cases)
    ]
    assert dict(zip(cases, cell_texts)) == cases


def test_matches_reference_parser_on_random_documents(spark):
    rng = random.Random(3)
    fragments = [
        "x",
        " ",
        "\xa0",
        "&lt;b&gt;",
        "&ccedil;",
        "<b>y</b>",
        "<br/>",
        "<!--<tr>-->",
        "1 < 2",
    ]
    attributes = [
        "",
        " class=a",
        ' CLASS = " a\tb "',
        " class",
        " class=a class='b'",
        ' id="t"',
    ]

    def generate_table(depth):
        def generate_cell():
            tag = rng.choice(["td", "td", "TD", "th"])
            nested_table = (
                generate_table(depth + 1) if depth < 2 and rng.random() < 0.1 else ""
            )
            text = "".join(rng.choices(fragments, k=2))
            return f"<{tag}{rng.choice(attributes)}>{text}{nested_table}{rng.choice(fragments)}</{tag} >\n"

        rows = (
            "".join(generate_cell() for _ in range(rng.randrange(4)))
            for _ in range(rng.randrange(5))
        )
        return f"<table id={rng.choice('ttu')}>{''.join(f'<tr>{r}</tr>' for r in rows)}</table>"

    html_docs = [
        (generate_table(0) + generate_table(0)).replace(" >", rng.choice([" >", ">"]))
        for _ in range(400)
    ]
    assert extract_table_rows(spark, html_docs) == [
        brute_force.parse_table_rows(html, "t") for html in html_docs
    ]


def test_parses_long_pages_fully_and_pathological_pages_in_linear_time(spark):
    long_page = TABLE_START_HTML + "<tr><td>a</td></tr>" * 50_000
    pathological_pages = [
        TABLE_START_HTML + fragment * 200_000
        for fragment in ("<a b='", "<!--", "<script ", "< ", "<!")
    ]
    assert [
        len(rows)
        for rows in extract_table_rows(spark, [long_page, *pathological_pages])
    ] == [50_000, *[0] * 5]


def test_recovery_matches_columns_by_header(spark):
    cells = make_fund_cells()
    menu_table = "<table><tr><td>Papel</td><td>Listas</td></tr><tr><td>a</td><td>b</td></tr></table>"
    without_end_tags = re.sub(
        "</t[dr]>", "", make_html_table([cells], table_id="grade")
    )
    address_row = make_html_row(cells).replace(
        "<td>", '<td class="endereco">Rua Inventada</td><td>', 1
    )
    shifted_cells = [*cells[:3], "0,00", *cells[3:]]
    irregular_rows = [address_row, make_html_row(FUNDS.headers, "th"), ["Nota"]]
    pages = [
        page(1, menu_table + without_end_tags),
        page(
            2,
            make_html_table(
                [["novo", *cells[::-1]]], headers=["Novo", *FUNDS.headers[::-1]]
            ),
        ),
        page(
            3,
            make_html_table(
                [["X11", "9,0", "0,9"]], headers=["PAPEL", "Preço m²", "P/VP"]
            ),
        ),
        page(4, make_html_table([[*cells, "unnamed"]])),
        page(
            5,
            make_html_table(
                irregular_rows, table_id="grade", headers=["Endereço", *FUNDS.headers]
            ),
        ),
        page(
            6,
            f"<table><tr><td>{make_html_table([cells], table_id='x')}</td></tr>{make_html_row('ab')}",
        ),
        make_fund_page(7, ["FINE11"]),
        page(8, without_end_tags, status=500),
        page(9, menu_table),
        page(10, None),
        page(11, make_html_table([shifted_cells])),
    ]
    partial_record = dict.fromkeys(FUNDS.columns) | {
        "papel": "X11",
        "preco_m2": "9,0",
        "pvp": "0,9",
    }
    assert_same_rows(
        recover_rows(make_dataframe(spark, "fund_pages", pages), FUNDS),
        [
            (1, 1, "no_table", *cells, 0, True),
            (2, 1, "bad_width", *cells, 0, True),
            (3, 1, "bad_width", *partial_record.values(), 0, True),
            (4, 1, "bad_width", *cells, 1, True),
            (11, 1, "bad_width", *shifted_cells[:13], 1, False),
            (5, 1, "no_table", *cells, 0, True),
            (6, 1, "no_table", *cells, 0, True),
        ],
    )
    unrecoverable_df = find_unrecoverable_pages(
        make_dataframe(spark, "fund_pages", pages), FUNDS
    )
    assert_same_rows(unrecoverable_df, [(9, "no_table"), (10, "no_table")])


def test_recovers_stock_pages(spark):
    pages_df = make_dataframe(
        spark, "stock_pages", [page(1, make_html_table([STOCK_CELLS], STOCKS, "grade"))]
    )
    assert_same_rows(
        recover_rows(pages_df, STOCKS), [(1, 1, "no_table", *STOCK_CELLS, 0, True)]
    )


def test_recovers_only_pages_with_layout_errors(spark, larger_dir):
    audits = (
        audit_listing_pages(spark, larger_dir).toPandas().set_index(["kind", "page_id"])
    )
    rows = (
        recover_changed_pages(spark, larger_dir)
        .toPandas()
        .join(audits, ["kind", "page_id"])
    )
    assert set(rows.rejected_as) == {"no_table", "bad_width"}
    assert (rows.rejected_as == rows.status).all()
    assert rows.cotacao.map(brute_force.number).notna().mean() > 0.9

"""Column names and explicit schemas for the listings, raw history and streaming inputs.

Names are in Portuguese to match the source site: *papel* is the ticker, *segmento* the sector,
*cotacao* the price and *dt* the snapshot date.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Listing:
    """The HTML and CSV layout of a listing type.

    Attributes:
        kind: ``fund`` or ``stock``.
        table_id: The ``id`` of the HTML table that contains the listing.
        headers: CSV column names, mapped to cells by position.
        labels: String columns. All other columns are measures.
        percents: Measures formatted as percentages.
        grouped_percents: Whether percentages use a dot as the thousands separator.
        counts: Measures that must be integers.
        hidden_class: CSS class of the cells to exclude from the listing.
    """

    kind: str
    table_id: str
    headers: tuple[str, ...]
    labels: tuple[str, ...]
    percents: tuple[str, ...]
    grouped_percents: bool
    counts: tuple[str, ...] = ()
    hidden_class: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """The DataFrame column names (lowercased headers)."""
        return tuple(header.lower() for header in self.headers)

    @property
    def measures(self) -> tuple[str, ...]:
        """The numeric columns."""
        return tuple(name for name in self.columns if name not in self.labels)

    @property
    def amounts(self) -> tuple[str, ...]:
        """The measures that are neither percentages nor counts."""
        return tuple(
            name for name in self.measures if name not in self.percents + self.counts
        )


# HTML table IDs and column names (in page order) for the source site's two listings.
FUNDS = Listing(
    kind="fund",
    table_id="tabelaResultado",
    headers=(
        "Papel",
        "Segmento",
        "Cotacao",
        "FFO_Yield",
        "Dividend_Yield",
        "PVP",
        "Valor_de_Mercado",
        "Liquidez",
        "Qtd_de_Imoveis",
        "Preco_m2",
        "Aluguel_m2",
        "Cap_Rate",
        "Vacancia_Media",
    ),
    labels=("papel", "segmento"),
    percents=("ffo_yield", "dividend_yield", "cap_rate", "vacancia_media"),
    grouped_percents=False,
    counts=("qtd_de_imoveis",),
    hidden_class="endereco",
)
STOCKS = Listing(
    kind="stock",
    table_id="resultado",
    headers=(
        "Papel",
        "Cotacao",
        "PL",
        "PVP",
        "PSR",
        "DY",
        "PAtivo",
        "PCapGiro",
        "PEBIT",
        "PAtivCircLiq",
        "EVEBIT",
        "EVEBITDA",
        "MargEBIT",
        "MargLiq",
        "LiqCorr",
        "ROIC",
        "ROE",
        "Liq2meses",
        "PatrimLiquido",
        "DivBrutaPatrim",
        "CrescRec5a",
    ),
    labels=("papel",),
    percents=("dy", "margebit", "margliq", "roic", "roe", "crescrec5a"),
    grouped_percents=True,
)
LISTINGS = {listing.kind: listing for listing in (FUNDS, STOCKS)}

SNAPSHOT_KEY = ("dt", "papel", "segmento")

# ``dt`` comes from the partition path and may be invalid, so read it as a string and parse later.
RAW_SCHEMA = build_schema(
    papel=STRING,
    segmento=STRING,
    **dict.fromkeys(FUNDS.measures, DOUBLE),
    data_ingestao=STRING,
    timestamp_ingestao=STRING,
    fonte=STRING,
    dt=STRING,
)
PAGE_SCHEMA = build_schema(
    page_id=LONG, url=STRING, fetched_at=TIMESTAMP, http_status=INT, html=STRING
)
NOTIFICATION_SCHEMA = build_schema(
    notification_id=LONG, received_at=TIMESTAMP, payload=STRING
)

# Optional lineage columns at the start of a CSV record that identify its source page or file.
PAGE_LINEAGE_SCHEMA = build_schema(page_id=LONG, row_no=INT)
FILE_LINEAGE_SCHEMA = build_schema(file_id=LONG, line_no=INT, listed_on=DATE)

"""Tests for chain resolution and connected components at arbitrary depth."""

import pandas as pd
import pytest

from cotalake.analytics.lifecycle import build_ticker_lineage
from cotalake.operators.graphs import resolve_chains, label_components
from cotalake.operators.snapshots import filter_valid_snapshots
from tests.builders import make_dataframe, make_snapshot
from tests.comparing import assert_same_rows


def test_resolves_long_chains_to_terminal_nodes(spark):
    lengths = {"a": 1, "b": 4, "c": 1000}
    edges = [
        (f"{name}{n}", f"{name}{n + 1}")
        for name in lengths
        for n in range(lengths[name])
    ]
    terminals = [
        (f"{name}{length}", length - n)
        for name, length in lengths.items()
        for n in range(length)
    ]
    chains_df = resolve_chains(
        spark.createDataFrame(pd.DataFrame(edges, columns=["node", "next"]))
    )
    assert_same_rows(
        chains_df, [edge + terminal for edge, terminal in zip(edges, terminals)]
    )


@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_labels_components_of_path_star_and_isolated_node(spark, settings, batch_size):
    path, star = ([f"{shape}{n:04}" for n in range(3000)] for shape in ("path", "star"))
    edges = [
        *zip(path, path[1:]),
        *((star[-1], leaf) for leaf in star[:-1]),
        (path[1], path[0]),
    ]
    shuffled_edges = pd.DataFrame(edges, columns=["a", "b"]).sample(
        frac=1, random_state=0
    )
    nodes_df = spark.createDataFrame(pd.DataFrame({"node": [*path, *star, "lone"]}))
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        components_df = label_components(
            nodes_df, spark.createDataFrame(shuffled_edges)
        )
    expected = [
        (node, component[0], len(component))
        for component in (path, star, ["lone"])
        for node in component
    ]
    assert_same_rows(components_df, expected)


def test_lineage_links_only_unambiguous_ticker_changes(spark):
    def make_row(ticker, day_offset, rent):
        return make_snapshot(
            day_offset, ticker, aluguel_m2=rent, qtd_de_imoveis=2.0, vacancia_media=0.0
        )

    rows = [
        *(
            make_row("A", 0, 9.0),
            make_row("A", 1, 1.0),
            make_row("A", 1, 1.0),
            make_row("A", 1, None),
        ),
        *(make_row("B", 8, 1.0), make_row("B", 9, 2.0), make_row("C", 10, 2.0)),
        *(make_row("EARLY_FINGERPRINT", 2, 9.0), make_row("TOO_LATE", 18, 2.0)),
        *(
            make_row("TWO_HEIRS", 0, 3.0),
            make_row("HEIR1", 1, 3.0),
            make_row("HEIR2", 1, 3.0),
        ),
        *(
            make_row("PARENT1", 0, 4.0),
            make_row("PARENT2", 0, 4.0),
            make_row("TWO_PARENTS", 1, 4.0),
        ),
        *(make_row("NO_RENT", 0, 0.0), make_row("NO_RENT_EITHER", 1, 0.0)),
    ]
    terminal_tickers = {row["papel"] for row in rows} - {"A", "B"}
    assert_same_rows(
        build_ticker_lineage(
            filter_valid_snapshots(make_dataframe(spark, "fund_snapshots", rows))
        ),
        [
            ("A", "B", "C", 2),
            ("B", "C", "C", 1),
            *((name, None, name, 0) for name in terminal_tickers),
        ],
    )

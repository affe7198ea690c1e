"""The parser materializes only a few pages as Python objects at a time. All pages are synthetic."""

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest

from cotalake.functions import html_tables
from tests.builders import make_fund_cells, make_html_row

READERS = {
    "data_rows": lambda pages: html_tables.data_rows(pages, "t"),
    "all_tables": html_tables.all_tables,
}


@pytest.mark.parametrize("name", READERS)
def test_peak_python_memory_does_not_scale_with_batch_size(monkeypatch, name):
    def fake_arrow_udf(_):
        return lambda func: SimpleNamespace(asNondeterministic=lambda: func)

    monkeypatch.setattr(html_tables.F, "arrow_udf", fake_arrow_udf)
    bodies = [
        '<table id="t">' + make_html_row(make_fund_cells()) * 20,
        None,
        "<p>",
        '<table id="t">',
    ]
    expected = [
        READERS[name](pa.array([body], pa.string()))[0].as_py() for body in bodies
    ]

    def measure_peak_memory(repeats: int) -> int:
        pages = pa.array(bodies * repeats)
        tracemalloc.start()
        try:
            parsed = READERS[name](pages)
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert parsed.to_pylist() == expected * repeats
        return peak_bytes

    assert measure_peak_memory(400) < 2 * measure_peak_memory(40)

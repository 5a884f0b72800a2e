"""Lookup files read from semicolon text match the lookup built from the same rows."""

from __future__ import annotations

from tickframe.operators.benchmarks import benchmark_lookup
from tickframe.sources.lookup_files import read_lookup_files


def test_semicolon_files_with_padding_repeats_and_blanks(spark, tmp_path):
    # Made-up lookup files: CRLF line ends, padded symbols, a repeated label and a blank symbol.
    sector = tmp_path / "sector_dim.csv"
    sector.write_bytes(b"sector;etf\r\nHeavy Industry; SXA\r\nRetail Trade; SXB \r\nRetail Trade;SXZ\r\nShell;\r\nretail trade;SXQ")
    market = tmp_path / "market_dim.csv"
    market.write_bytes(b"market;ticker\r\nNorland;^MNORL\r\nEstavia ;^ESTX\r\n")
    dim = read_lookup_files(spark, {"sector": str(sector), "market": str(market)})
    rows = sorted((r.kind, r.line_no, r.label, r.symbol) for r in dim.collect())
    assert rows == [
        ("market", 1, "Norland", "^MNORL"),
        ("market", 2, "Estavia ", "^ESTX"),
        ("sector", 1, "Heavy Industry", " SXA"),
        ("sector", 2, "Retail Trade", " SXB "),
        ("sector", 3, "Retail Trade", "SXZ"),
        ("sector", 4, "Shell", None),
        ("sector", 5, "retail trade", "SXQ"),
    ]
    lookup = {(r.kind, r.label): r.symbol for r in benchmark_lookup(dim).collect()}
    assert lookup == {
        ("market", "Norland"): "^MNORL",
        ("market", "Estavia"): "^ESTX",
        ("sector", "Heavy Industry"): "SXA",
        ("sector", "Retail Trade"): "SXB",
        ("sector", "Shell"): None,
        ("sector", "retail trade"): "SXQ",
    }

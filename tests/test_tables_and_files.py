"""Catalog tables, keyed lookups and plain-text metric files, on small made-up rows."""

from __future__ import annotations

from signalyard.operators.carbon import parse_lines
from signalyard.operators.tables import lookup
from signalyard.sinks.tables import drop_table, ensure_table, preview
from signalyard.sources.logs import read_path_metrics


def test_catalog_table_is_created_once_and_dropped(spark, tmp_path):
    for _ in range(2):
        ensure_table(spark, "positions_made_up", "id string, day date", str(tmp_path / "t"), ["day"])
        spark.sql("INSERT INTO positions_made_up VALUES ('a', DATE '2026-04-06')")
    assert lookup(spark.table("positions_made_up"), "id", "a").count() == 2
    drop_table(spark, "positions_made_up")
    assert not spark.catalog.tableExists("positions_made_up")


def test_preview_prints_the_first_rows(spark, capfd):
    preview(spark.createDataFrame([(1,), (2,)], "n int"), 1)
    assert "only showing top 1 row" in capfd.readouterr().out


def test_metric_lines_are_read_from_files(spark, tmp_path):
    (tmp_path / "m.txt").write_text("a.b 1.5 1775466000\njunk\n")
    rows = parse_lines(read_path_metrics(spark, str(tmp_path / "m.txt"))).collect()
    assert sorted((r.valid, r.line) for r in rows) == [(False, "junk"), (True, "a.b 1.5 1775466000")]

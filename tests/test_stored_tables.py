"""Schema checks of stored tables and the reject log, on files made up for the tests."""

import datetime

import pages
import pytest
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.operators import catalog_rows as CR
from vitrine.operators import products as PR
from vitrine.operators.staged import parse_staged
from vitrine.plans import history
from vitrine.sources import tables
from vitrine.sources.sinks import read_rejects

PAGES = "page_id long, url string, html string, fetched_at timestamp_ntz, content_type string"


def page_file(spark, folder, name, drop=(), **changed):
    row = spark.createDataFrame([(1, "https://x.example/", "<p>", None, "text/html")], PAGES)
    for column, kind in changed.items():
        row = row.withColumn(column, F.col(column).cast(kind))
    row.drop(*drop).coalesce(1).write.parquet(f"{folder}/{name}")
    return next((folder / name).glob("part-*"))


def test_each_file_is_checked_by_itself(spark, tmp_path):
    table = tmp_path / "shop_pages.parquet"
    table.mkdir()
    page_file(spark, tmp_path, "whole").rename(table / "a.parquet")
    assert tables.scan_pages(spark, str(table)).count() == 1
    page_file(spark, tmp_path, "lacking", drop=["fetched_at", "content_type"]).rename(table / "b.parquet")
    with pytest.raises(tables.SchemaMismatch, match="b.parquet"):
        tables.scan_pages(spark, str(table))


def test_checked_files_are_not_opened_again(spark, tmp_path, monkeypatch):
    table = tmp_path / "shop_pages.parquet"
    table.mkdir()
    for name in "ab":
        page_file(spark, tmp_path, name).rename(table / f"{name}.parquet")
    tables.read_table(spark, str(tmp_path), "shop_pages")
    opened = []
    shape = tables._shape
    monkeypatch.setattr(tables, "_shape", lambda schema: opened.append(1) or shape(schema))
    monkeypatch.setattr(tables, "_checked", {})  # as in a new session
    page_file(spark, tmp_path, "c").rename(table / "c.parquet")
    assert tables.read_table(spark, str(tmp_path), "shop_pages").count() == 3
    assert len(opened) == 3  # the declared schema, and once each to compare the new file


def test_json_pages_of_another_type_fail(spark, tmp_path):
    (tmp_path / "good.json").write_text('{"page_id": 1, "url": "https://x.example/", "html": "<p>"}\n')
    (tmp_path / "bad.json").write_text('{"page_id": "one", "url": "https://x.example/", "html": "<p>"}\n')
    assert tables.scan_pages(spark, str(tmp_path / "good.json"), "json").first().host == "x.example"
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        tables.scan_pages(spark, str(tmp_path / "bad.json"), "json").collect()


def test_reject_log_appends_day_by_day(spark, tmp_path):
    day = datetime.date(2026, 9, 1)
    rows = [("p", "u1", "product", "no_sku", day), ("p", "u1", "product", "no_sku", day), ("p", "u2", "listing", "no_facets", None),
            ("p", "u1", "product", "bad_spec", day + datetime.timedelta(1))]
    history.append_runs(spark.createDataFrame(rows, schemas.REJECT_HISTORY), str(tmp_path / "log"))
    got = read_rejects(spark, str(tmp_path / "log"), schemas.REJECT_HISTORY).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, rows))


def test_an_empty_reject_log_has_no_rows(spark, tmp_path):
    history.append_runs(spark.createDataFrame([], schemas.REJECT_HISTORY), str(tmp_path / "log"))
    assert read_rejects(spark, str(tmp_path / "log"), schemas.REJECT_HISTORY).count() == 0


def test_warning_is_the_whole_first_item(spark):
    html = "<div id='content_description'><h5>Warning</h5><ul><li><b>Hot</b> steam </li><li>second</li></ul></div>"
    rows = pages.staged(spark, [{"url": "https://b.example/1.html", "html": html, "profile": "sitemap_store", "stage": "product"}])
    assert parse_staged(rows, "product").select(PR.warning()).first()[0] == "Hot steam"


def test_price_inputs_without_a_value_give_a_row(spark):
    html = pages.TABLE_LISTING.replace('<label>Min Value</label><input value="1"/>', "<label>Min Value</label><input/>")
    rows = pages.staged(spark, [{"url": "https://c.example/1", "html": html, "profile": "table_store", "stage": "listing"}])
    got = parse_staged(rows, "listing").select(F.inline(CR.price_bound_rows())).collect()
    assert [tuple(r) for r in got] == [("Price", ""), ("Price", "9")]

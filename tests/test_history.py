"""Cleaned history, stock run-out, late rows and dumps."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.operators import history
from parcelflow.plans import jobs, reports, runs
from parcelflow.plans.tables import Tables
from parcelflow.sources import landed
from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck

DAY = dt.date(2026, 3, 5)
SPACE = "\t\n\x0b\x0c\r \x85\xa0       　"


def cleaned(row: tuple) -> tuple:
    row = [v.strip(SPACE) or None if isinstance(v, str) else v for v in row]
    row[3] = row[3] and "".join(c.upper() if c.isascii() else c for c in row[3])
    row[8] = next((s for s in schemas.ORDER_STATUSES if row[8] and row[8].isascii() and row[8].lower() == s.lower()), row[8])
    return tuple(row)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_history(spark, request, which):
    folder = request.getfixturevalue(which)
    want: dict = {}
    raw = duck(folder).execute("SELECT * FROM order_log").fetchall()
    for row in raw:
        if row[0] is not None and row[1] is not None:
            want[cleaned(row)] = want.get(cleaned(row), 0) + 1
    got = runs.clean_order_history(spark, folder)
    assert_same_rows(rows_of(got), [(*row, n) for row, n in want.items()])
    again = history.clean_orders(got.drop("copies"))
    assert_same_rows(rows_of(again.drop("copies")), list(want))


def test_clean_text_with_all_white_space(spark):
    texts = [SPACE + "wh1é ß" + SPACE, SPACE, "", None, "​x", " complete　", "ſhipped", "SHIPPED", "a\nb\n"]
    assert all(unicodedata.category(c) in ("Zs", "Zl", "Zp", "Cc") for c in SPACE)
    rows = spark.createDataFrame([(DAY, i, t, t, 1, 1, t, None, t) for i, t in enumerate(texts)], schemas.ORDERS)
    got = {r.order_id: tuple(r)[:9] for r in history.clean_orders(rows).collect()}
    assert got == {i: cleaned((DAY, i, t, t, 1, 1, t, None, t)) for i, t in enumerate(texts)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_rows_give_the_same_facts_as_a_full_build(spark, request, which):
    folder = request.getfixturevalue(which)
    orders, delivery = landed.order_log(spark, folder), landed.delivery_log(spark, folder)
    late = F.coalesce((F.col("order_id") % 3 == 0) & F.col("sysrundate").isin(DAY, dt.date(2026, 3, 7)), F.lit(False))
    tables = Tables.create(spark)
    tables.append(orders.where(~late), "orders")
    tables.append(delivery.where(~late), "delivery")
    jobs.build_all_facts(tables, tables.table("orders"), tables.table("delivery"))
    untouched = tables.table("masterdata").where("sysrundate = '2026-03-06'").inputFiles()
    dates = {r.sysrundate for r in jobs.add_late_rows(tables, orders.where(late), delivery.limit(0)).collect()}
    assert dates <= {DAY, dt.date(2026, 3, 7)}
    jobs.add_late_rows(tables, orders.limit(0), delivery.where(late))
    full = reports.landed_facts(spark, folder)
    assert_same_rows(rows_of(tables.table("masterdata").select(*full.columns)), rows_of(full))
    assert tables.table("masterdata").where("sysrundate = '2026-03-06'").inputFiles() == untouched
    assert jobs.add_late_rows(tables, orders.limit(0), delivery.limit(0)).count() == 0


def test_documents_of_varying_shape(spark, tmp_path):
    # Made-up documents, some deliberately broken.
    lines = ['{"product_id":"P1","stock_level":4.5,"tags":["a"],"x":{"y":1}}', '{"stock_level":"7","warehouse_id":"WH1"}', '{"stock_level":"NaN"}',
             '{}', '{"stock_level":"many"}', "[1]", '{"a":1} x', '{"stock_level":null}', '{"stock_level":"1e3","product_id":5}', '{"stock_level":"99999999999"}']
    (tmp_path / "documents.json").write_text("\n".join(lines))
    tables = Tables.create(spark)
    jobs.seed_inventory_from_dump(tables, str(tmp_path))
    got = sorted(((r.product_id, r.warehouse_id, r.stock_level) for r in tables.table("inventory").collect()), key=str)
    assert got == sorted([("P1", None, 5), (None, "WH1", 7), (None, None, None), (None, None, None), (None, None, None), ("5", None, 1000)], key=str)
    assert {r.value: r.problem for r in tables.table("document_rejects").collect()} == {
        lines[4]: "stock_level is not a number", lines[5]: "not a JSON object", lines[6]: "not a JSON object"}
    assert [r.reject_reason for r in tables.table("inventory_rejects").collect()] == ["stock_level out of range"]


def test_restore_loads_whole_files_only(spark, tmp_path):
    (tmp_path / "good.json").write_text('[{"sysrundate": "2026-03-05", "order_id": 1, "customer_id": "%s", "product_id": ""}]' % ("}" * 70))
    (tmp_path / "bad.json").write_text('[{"order_id": 2}, {"order_id": "x"}]')
    (tmp_path / "cut.json").write_text('[{"order_id": 3}, {"order')
    tables = Tables.create(spark)
    assert jobs.restore_orders(tables, str(tmp_path)) == 1
    row = tables.table("orders").first()
    assert (row.sysrundate, row.order_id, row.customer_id, row.product_id) == (DAY, 1, "}" * 70, None)
    assert sorted(r.file_name.split("/")[-1] for r in tables.table("file_rejects").collect()) == ["bad.json", "cut.json"]

"""Landed-file readers: vendor CSV bars and JSON news pages in symbol folders."""

from __future__ import annotations

import json
import os

from sentibar.operators.bars import clean_bars
from sentibar.operators.news import flatten_news_pages
from sentibar.sources import landed


def test_vendor_csv_bars_land_as_clean_bars(spark, scratch):
    folder = os.path.join(scratch, "bars", "symbol=QRTZ")
    os.makedirs(folder)
    # Made-up prices for the test, with a missing close and a bad date.
    with open(os.path.join(folder, "history.csv"), "w") as f:
        f.write("Date,Adj Close,Close,High,Low,Open,Volume\n")
        f.write("2024-01-02,47.1,48.0,48.5,47.2,47.5,1000\n")
        f.write("2024-01-03,46.9,,48.0,46.0,47.9,900\n")
        f.write("not-a-date,1,1,1,1,1,1\n")
    bars = landed.read_vendor_bars_csv(spark, os.path.join(scratch, "bars"))
    rows = clean_bars(bars.where("date is not null")).orderBy("date").collect()
    assert [r.symbol for r in rows] == ["QRTZ", "QRTZ"]
    assert rows[0].close == 48.0 and rows[1].close is None and rows[1].volume == 900


def test_json_pages_flatten_with_symbol_from_folder(spark, scratch):
    folder = os.path.join(scratch, "pages", "symbol=qrtz")
    os.makedirs(folder)
    # Made-up articles for the test; the second repeats the first.
    article = {"id": "1", "type": "news",
               "attributes": {"publishOn": "2024-01-05T21:30:00-05:00",
                              "title": "Chips, \"quoted\"", "commentCount": 3,
                              "isLockedPro": False},
               "relationships": {"author": {"data": {"id": "9", "type": "author"}}}}
    with open(os.path.join(folder, "page-1.json"), "w") as f:
        f.write(json.dumps({"page_id": 7, "page_number": 1, "data": [article, article]}) + "\n")
        f.write(json.dumps({"page_id": 8, "page_number": 2, "data": []}) + "\n")
    pages = landed.read_news_pages_json(spark, os.path.join(scratch, "pages"))
    flat = flatten_news_pages(pages).orderBy("page_id", "position").collect()
    assert [(r.page_id, r.position, r.symbol, r.title) for r in flat] == [
        (7, 1, "QRTZ", 'Chips, "quoted"'), (7, 2, "QRTZ", 'Chips, "quoted"')]


def test_scope_filter_keeps_symbols_and_inclusive_window(spark):
    import datetime as dt

    from sentibar.operators.news import news_in_scope

    # Made-up article times for the test, on and around the window edges.
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [("QRTZ", "1", t0), ("QRTZ", "2", t0 + dt.timedelta(seconds=60)),
            ("QRTZ", "3", t0 + dt.timedelta(seconds=61)), ("ZYX", "4", t0),
            ("QRTZ", "5", t0 - dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, "symbol string, article_id string, published_at timestamp")
    since = int((t0 - dt.datetime(1970, 1, 1)).total_seconds())
    kept = news_in_scope(df, [" qrtz "], since, since + 60).collect()
    assert sorted(r.article_id for r in kept) == ["1", "2"]
    assert len(news_in_scope(df, None, since, since + 60).collect()) == 3

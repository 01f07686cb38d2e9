"""News counts from the first market close after it appeared."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from sentibar.functions.dates import iso_instant
from sentibar.operators import closes, signals

NEW_YORK = ZoneInfo("America/New_York")


def trading_days(spark, bars, texts):
    """Trading day of each text for symbol A, None where it counts nowhere."""
    clean = spark.createDataFrame([("A", day) for day in bars] + [("B", min(bars))], "symbol string, date date")
    articles = spark.createDataFrame([("A", i, text, min(bars)) for i, text in enumerate(texts)],
                                     "symbol string, id int, publish_text string, date date")
    dated = closes.on_trading_days(articles, clean, iso_instant("publish_text"))
    found = {r.id: r.date for r in dated.collect()}
    return [found.get(i) for i in range(len(texts))]


def test_worked_examples(spark):
    thursday, friday, monday = (dt.date(2024, 3, d) for d in (7, 8, 11))
    texts = {
        "2024-03-08T16:00:00-05:00": friday,
        "2024-03-08T16:00:01-05:00": monday,
        "2024-03-08T16:00:00.5-05:00": monday,
        "2024-03-10T12:00:00-04:00": monday,   # daylight saving began that Sunday
        "2024-03-11T20:00:00Z": monday,        # 16:00 in summer time
        "2024-03-11T20:00:01Z": None,          # after the last close
        "2024-03-07T21:00:00Z": None,          # at the first close, 16:00 in winter time
        "2024-03-07T21:00:01Z": friday,
        "2024-03-01T09:00:00-05:00": None,
        "03/08/2024 10:00": None,
        None: None,
    }
    assert trading_days(spark, [thursday, friday, monday], list(texts)) == list(texts.values())


def test_equals_a_search_for_the_next_close(spark):
    random.seed(6)
    days = sorted({dt.date(2023, 1, 2) + dt.timedelta(random.randrange(700)) for _ in range(150)})
    shut = [dt.datetime.combine(day, dt.time(16), NEW_YORK).timestamp() for day in days]
    times = [dt.datetime.fromtimestamp(random.randint(int(shut[0]) - 10**6, int(shut[-1]) + 10**6), dt.UTC)
             for _ in range(800)]
    times += [dt.datetime.fromtimestamp(s + d, dt.UTC) for s in shut for d in (0, 1)]
    wanted = []
    for time in times:
        later = [i for i, s in enumerate(shut) if s >= time.timestamp()]
        wanted.append(days[later[0]] if later and later[0] else None)
    assert trading_days(spark, days, [t.strftime("%Y-%m-%dT%H:%M:%SZ") for t in times]) == wanted
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert trading_days(spark, days, [t.strftime("%Y-%m-%dT%H:%M:%SZ") for t in times]) == wanted
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_late_news_earns_nothing_when_aligned(spark):
    """Good news appears each evening before a rise that was over by the next close."""
    days = [dt.date(2024, 1, d) for d in (2, 3, 4, 5)]
    prices = [100.0, 110.0, 110.0, 110.0]
    series = spark.createDataFrame([("A", "m", d, p, 0) for d, p in zip(days, prices)],
                                   "symbol string, model string, date date, close double, predicted_signal int")
    daily = spark.createDataFrame([("A", days[0], 50.0)], "symbol string, date date, sentiment_score double")
    aligned = daily.withColumn("date", F.lit(days[1]))
    grid = spark.createDataFrame([("base", None, None), ("up", None, 10.0)],
                                 "strategy string, lower double, upper double")
    got = {r.strategy: r for r in signals.compare_timing(series, daily, aligned, grid).collect()}
    assert got["base"].changed == 0
    assert got["base"].tradable_return_tc == got["base"].publish_day_return_tc
    assert got["up"].changed == 1
    assert got["up"].publish_day_return_tc > 0.09 > 0 > got["up"].tradable_return_tc

"""sentibar: Spark-native price, news-sentiment and strategy analytics.

The library turns landed daily price bars, news articles, headline-scorer
output and model signals into labelled price features, daily sentiment, a
price/sentiment panel, model predictions and strategy backtests.  Every
operator is a ``DataFrame -> DataFrame`` function keyed by ``symbol`` (and
``model`` / ``strategy`` where relevant), so one job covers every stock and
every strategy at once.

Subpackages:

* ``sources``   - declared-schema readers for landed tables and CSV exchange.
* ``functions`` - column expressions (rounding, dates, sentiment scale, ...).
* ``operators`` - table operators (series windows, labels, rollups, joins,
  backtests, model steps, quality checks).
* ``plans``     - named jobs that read landed tables and compose operators,
  including jobs that write intermediate tables.
* ``streaming`` - Structured Streaming jobs that keep current tables up to
  date from live deliveries.
"""

__version__ = "0.1.0"

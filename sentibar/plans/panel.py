"""Jobs that align price features with daily sentiment into the panel, check
it, and exchange it (and the current news table) as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentibar.operators import align
from sentibar.operators.features import BARS_EACH
from sentibar.operators.quality import panel_quality_report as quality_op
from sentibar.operators.series import slices
from sentibar.plans import inputs
from sentibar.plans.news import maintain_current_news
from sentibar.plans.storage import write_table
from sentibar.session import run_folder
from sentibar.sources import csv_exchange, landed


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return align.date_bounds(inputs.features(spark, root), inputs.daily_sentiment(spark, root))


def clip_to_overlap(spark: SparkSession, root: str) -> DataFrame:
    return align.clip_to_overlap(inputs.features(spark, root),
                                 inputs.daily_sentiment(spark, root))


def panel(spark: SparkSession, root: str) -> DataFrame:
    return align.sentiment_panel(inputs.features(spark, root),
                                 inputs.daily_sentiment(spark, root),
                                 slices(landed.read_bars(spark, root), BARS_EACH))


def build_panel(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the panel keyed by (symbol, date) below ``out_dir`` and return it."""
    return write_table(panel(spark, root), f"{out_dir}/panel", keys=("symbol", "date"))


def sentiment_panel(spark: SparkSession, root: str) -> DataFrame:
    """Clipped features with the day's sentiment, news flag and day type."""
    return build_panel(spark, root, run_folder(spark, "sentiment_panel", root))


def panel_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The nine panel checks; the report is written next to the panel."""
    out_dir = run_folder(spark, "panel_quality_report", root)
    built = build_panel(spark, root, out_dir)
    return write_table(quality_op(built), f"{out_dir}/panel_quality_report")


PANEL_EXCHANGE_COLUMNS = ["symbol", "date", "close", "label", "existing_news", "prob_positive",
                          "article_count", "label_distribution", "voted_label",
                          "sentiment_score", "sentiment_interpretation", "day_type"]


def panel_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export the panel as header CSV and read it back with its declared schema."""
    out_dir = run_folder(spark, "panel_csv_roundtrip", root)
    csv_exchange.write_panel_csv(panel(spark, root), f"{out_dir}/panel_csv")
    back = csv_exchange.read_panel_csv(spark, f"{out_dir}/panel_csv")
    return back.select(*PANEL_EXCHANGE_COLUMNS)


def news_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Exchange the current news table as CSV with a leading index column and
    read it back without losing or splitting any title."""
    out_dir = run_folder(spark, "news_csv_roundtrip", root)
    current = maintain_current_news(spark, root, f"{out_dir}/current_news")
    csv_exchange.write_news_csv(current, f"{out_dir}/news_csv")
    return csv_exchange.read_news_csv(spark, f"{out_dir}/news_csv")

"""Jobs over daily price bars: landing, checks, indicators, labels, features.

Every function takes the session and the folder holding the landed tables
and returns a DataFrame; jobs that land tables also take an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentibar.operators import bars as bar_ops
from sentibar.operators import gaps
from sentibar.operators import series as ser
from sentibar.operators.ewm import ema as ema_op
from sentibar.operators.ewm import ewm_volatility as ewm_vol_op
from sentibar.operators.features import label_balance as label_balance_op
from sentibar.operators.labels import fixed_barrier_labels as fixed_labels_op
from sentibar.plans import inputs
from sentibar.plans.storage import write_table
from sentibar.session import run_folder
from sentibar.sources import landed


def land_bars(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Land the vendor's bars: write the clean bars table and its quarantine
    side output below ``out_dir``; return the clean table as written."""
    clean = write_table(inputs.clean_bars(spark, root), f"{out_dir}/clean_bars",
                        keys=("symbol", "date"))
    write_table(bar_ops.bar_quarantine(clean), f"{out_dir}/bars_quarantine",
                keys=("symbol", "date"))
    return clean


def ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """One clean bar per (symbol, date): the latest delivery, NaN as NULL."""
    return land_bars(spark, root, run_folder(spark, "ingest_bars", root))


def bars_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars failing a price check, one row per failed check."""
    return bar_ops.bar_quarantine(
        inputs.clean_bars(spark, root, columns=("close", "high", "low", "volume")))


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.latest_bar(inputs.clean_bars(spark, root, columns=("close", "volume")))


def bar_direction(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.bar_direction(inputs.clean_bars(spark, root,
                                                   columns=("close", "open", "volume")))


def _clean_closes(spark: SparkSession, root: str) -> DataFrame:
    return inputs.clean_bars(spark, root, columns=("close",))


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    return ser.forward_fill(_clean_closes(spark, root)).select(
        "symbol", "date", "close", "close_filled")


def _returns(spark: SparkSession, root: str) -> DataFrame:
    return ser.pct_change(ser.forward_fill(_clean_closes(spark, root)))


def pct_change(spark: SparkSession, root: str) -> DataFrame:
    return _returns(spark, root).select("symbol", "date", "ret")


def ewm_volatility(spark: SparkSession, root: str) -> DataFrame:
    return ewm_vol_op(_returns(spark, root), "ret", span=20).select("symbol", "date", "vol")


def triple_barrier_labels(spark: SparkSession, root: str) -> DataFrame:
    return inputs.series(spark, root).select("symbol", "date", "label")


def fixed_barrier_labels(spark: SparkSession, root: str) -> DataFrame:
    return fixed_labels_op(_returns(spark, root), "ret", t=3, upper=0.15, lower=-0.05).select(
        "symbol", "date", "label")


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return ser.moving_averages(_clean_closes(spark, root)).select(
        "symbol", "date", "sma_20", "sma_50")


def ema(spark: SparkSession, root: str) -> DataFrame:
    filled = ser.forward_fill(_clean_closes(spark, root))
    return ema_op(filled, "close_filled", span=20).select("symbol", "date", "ema_20")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return ser.rolling_volatility(_clean_closes(spark, root)).select(
        "symbol", "date", "volatility_20")


def return_strength_index(spark: SparkSession, root: str) -> DataFrame:
    return ser.strength_index(_returns(spark, root)).select("symbol", "date", "rsi")


def momentum(spark: SparkSession, root: str) -> DataFrame:
    return ser.momentum(_clean_closes(spark, root)).select("symbol", "date", "momentum_10")


def build_features(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the labelled feature table keyed by (symbol, date) and return it."""
    return write_table(inputs.features(spark, root), f"{out_dir}/features",
                       keys=("symbol", "date"))


def price_features(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars plus barrier label and six indicators, complete rows only."""
    return build_features(spark, root, run_folder(spark, "price_features", root))


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    return label_balance_op(inputs.features(spark, root))



def missing_bars(spark: SparkSession, root: str) -> DataFrame:
    """Trading days that each symbol has no bar for, as date ranges to fetch again."""
    return gaps.missing_bars(landed.read_bars(spark, root).select("symbol", "date").distinct())

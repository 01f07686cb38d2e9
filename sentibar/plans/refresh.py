"""The daily refresh job and the incremental panel update.

``refresh_chain`` runs the whole chain from landed bars, news, scores and
signals to per-strategy metrics, writing every intermediate table into one
run folder.  Each stage is skipped when its table already committed, so a
run stopped at any point and started again with the same ``run_id``
finishes with the same tables and no duplicated rows.

``update_panel`` keeps the panel current without a full rebuild: only the
symbols whose inputs changed since the previous update are recomputed
(their whole history, since indicator warm-up, label look-ahead, the
exponential windows and the clip window all depend on it) and merged over
the previous panel generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentibar import schemas
from sentibar.operators import align, bars as bar_ops, news as news_ops
from sentibar.operators import sentiment as sent_ops
from sentibar.operators import signals as sig_ops
from sentibar.operators.backtest import LEDGER_COLUMNS
from sentibar.operators.features import BARS_EACH, price_features
from sentibar.operators.quality import panel_quality_report
from sentibar.operators.series import slices
from sentibar.plans import storage
from sentibar.plans.inputs import SCORER, scored_articles
from sentibar.plans.news_store import current_view, upsert_news
from sentibar.session import run_folder
from sentibar.streaming.changelog import ChangeLog
from sentibar.sources import landed


@dataclass
class Landed:
    """The landed input tables of one run."""

    bars: DataFrame
    news_pages: DataFrame
    news_feed: DataFrame
    article_scores: DataFrame
    model_signals: DataFrame
    override_grid: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Landed":
        return cls(*[landed.read_landed(spark, root, n) for n in
                     ("bars", "news_pages", "news_feed", "article_scores", "model_signals",
                      "override_grid")])


def _stage(spark: SparkSession, path: str, build, keys=()) -> DataFrame:
    """Return the committed table at ``path``, building and writing it first
    when it is missing or was left incomplete by a stop."""
    if storage.is_complete(spark, path):
        return storage.read_table(spark, path)
    return storage.write_table(build(), path, keys=keys)


def refresh_chain(spark: SparkSession, tables: Landed, out: str) -> DataFrame:
    """Run the chain into ``out`` (resuming finished stages) and return the
    per-(symbol, model, strategy) metrics."""
    clean = _stage(spark, f"{out}/clean_bars",
                   lambda: bar_ops.clean_bars(tables.bars), ("symbol", "date"))
    _stage(spark, f"{out}/bars_quarantine", lambda: bar_ops.bar_quarantine(clean),
           ("symbol", "date"))

    news_store = f"{out}/current_news"
    if not storage.is_complete(spark, f"{out}/current_news_done"):
        upsert_news(spark, news_store, news_ops.page_deliveries(tables.news_pages), 1)
        upsert_news(spark, news_store, news_ops.feed_deliveries(tables.news_feed), 2)
        storage.write_table(spark.createDataFrame([(2,)], "last_batch int"),
                            f"{out}/current_news_done")
    articles = current_view(spark, news_store, title=False)
    probs = _stage(spark, f"{out}/headline_probabilities",
                   # Dealt by article first: they are grouped and written by it.
                   lambda: sent_ops.headline_probabilities(
                       tables.article_scores.repartition("article_id")),
                   ("article_id",))

    daily = _stage(spark, f"{out}/daily_sentiment",
                   lambda: sent_ops.daily_sentiment(sent_ops.scored_news(articles, probs,
                                                                         SCORER)),
                   ("symbol", "date"))
    features = _stage(spark, f"{out}/features",
                      lambda: price_features(clean), ("symbol", "date"))
    panel = _stage(spark, f"{out}/panel", lambda: align.sentiment_panel(
        features, daily, slices(features, BARS_EACH)), ("symbol", "date"))
    _stage(spark, f"{out}/panel_quality_report", lambda: panel_quality_report(panel))

    series = _stage(spark, f"{out}/signal_series", lambda: sig_ops.signal_series(
        sig_ops.current_model_signals(tables.model_signals), clean), ("symbol", "model", "date"))
    ledger = _stage(spark, f"{out}/strategy_ledger", lambda: sig_ops.sweep_ledger(
        series, daily, tables.override_grid).select(
        *sig_ops.SWEEP_KEYS, "date", *LEDGER_COLUMNS, "changed"))  # series are together already
    return _stage(spark, f"{out}/strategy_metrics", lambda: sig_ops.sweep_metrics(ledger),
                  sig_ops.SWEEP_KEYS)


REFRESH_COLUMNS = ["symbol", "model", "strategy", "final_return", "final_return_tc",
                   "sharpe_ratio", "max_drawdown", "total_trades"]


def daily_refresh(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Whole-chain refresh over the landed tables in ``root``.

    A run is named by the version of the tables unless ``run_id`` names it: calling it
    again after a stop finishes that run, and new data starts another."""
    run_id = run_id or landed.version(spark, root, tuple(schemas.LANDED))
    out = run_folder(spark, "daily_refresh", root, run_id)
    return refresh_chain(spark, Landed.read(spark, root), out).select(*REFRESH_COLUMNS)


# ------------------------------------------------------------ panel updates

def build_panel(tables: Landed) -> DataFrame:
    """The panel from landed tables (a full rebuild)."""
    clean = bar_ops.clean_bars(tables.bars)
    deliveries = news_ops.news_deliveries(tables.news_pages, tables.news_feed)
    daily = sent_ops.daily_sentiment(scored_articles(deliveries, tables.article_scores))
    return align.sentiment_panel(price_features(clean), daily, slices(tables.bars, BARS_EACH))


def input_digests(tables: Landed) -> DataFrame:
    """``source, symbol, n, digest``: what each symbol's rows of each input hold,
    whatever their order and delivery times."""
    def digest(df: DataFrame, source: str, symbol) -> DataFrame:
        content = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
        return (df.select(symbol.alias("symbol"), content.alias("content"))
                .where("symbol is not null").groupBy("symbol")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("content").alias("digest"))
                .select(F.lit(source).alias("source"), "symbol", "n", "digest"))

    listed = (news_ops.news_deliveries(tables.news_pages, tables.news_feed)
              .select("symbol", "article_id").distinct())
    scores = tables.article_scores.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*tables.article_scores.columns).cast("decimal(38,0)")).alias("held"))
    normal = news_ops.normalize_symbol("symbol")
    return (digest(tables.bars, "bars", F.col("symbol"))
            .unionByName(digest(tables.news_feed, "feed", normal))
            .unionByName(digest(tables.news_pages, "pages", normal))
            .unionByName(digest(scores.join(listed, "article_id"), "scores",
                                F.col("symbol"))))


def changed_symbols(digests: DataFrame, seen: DataFrame) -> DataFrame:
    """Symbols of which any input differs from what the last update has seen:
    new, late, restated or withdrawn rows, however old their delivery times."""
    return digests.exceptAll(seen).unionAll(seen.exceptAll(digests)).select("symbol").distinct()


def _only(tables: Landed, symbols: DataFrame) -> Landed:
    def keep(df: DataFrame, col: str = "symbol") -> DataFrame:
        norm = news_ops.normalize_symbol(col)
        return df.join(symbols.withColumnRenamed("symbol", "_s"), norm == F.col("_s"),
                       "left_semi")
    return Landed(keep(tables.bars), keep(tables.news_pages), keep(tables.news_feed),
                  tables.article_scores, keep(tables.model_signals), tables.override_grid)


def _panel_log(spark: SparkSession, store: str) -> ChangeLog:
    return ChangeLog(spark, f"{store}/rows", ["symbol", "date"], bucket_by="symbol")


def update_panel(spark: SparkSession, tables: Landed, store: str, generation: int) -> DataFrame:
    """Merge the panel for ``tables`` into the panel store as ``generation``.

    The first generation is a full build.  Later ones recompute only the
    changed symbols and record their new rows, plus deletions of their rows
    that are no longer valid; every other symbol's rows are left untouched
    and are not rewritten.  Rerunning a generation rebuilds it from the same
    predecessor, so it is idempotent.  Returns the panel after the update.
    """
    log = _panel_log(spark, store)
    done = [g for g in storage_generations(spark, f"{store}/seen") if g < generation]
    digests = storage.write_table(input_digests(tables), f"{store}/digests/gen={generation}")
    if not done:
        log.write(storage.write_table(build_panel(tables), f"{store}/fresh/gen={generation}"),
                  generation)
    else:
        seen = storage.read_table(spark, f"{store}/seen/gen={done[-1]}")
        symbols = storage.write_table(changed_symbols(digests, seen),
                                      f"{store}/changed/gen={generation}")
        # Written first, as it is read for the new rows and for those that are gone.
        fresh = storage.write_table(build_panel(_only(tables, symbols)),
                                    f"{store}/fresh/gen={generation}")
        buckets = log.buckets_of(symbols)
        old = log.current(upto=generation - 1, buckets=buckets)
        gone = None
        if old is not None:
            gone = (old.join(symbols, "symbol", "left_semi").select("symbol", "date")
                    .join(fresh.select("symbol", "date"), ["symbol", "date"], "left_anti"))
        log.write(fresh, generation, deleted=gone)
    storage.write_table(digests, f"{store}/seen/gen={generation}")
    return log.current().select(*align.PANEL_COLUMNS)


def storage_generations(spark: SparkSession, folder: str) -> list[int]:
    """Committed ``gen=<n>`` tables below ``folder``, in order."""
    return sorted(int(n.split("=")[1]) for n in storage.list_children(spark, folder)
                  if n.startswith("gen=") and storage.is_complete(spark, f"{folder}/{n}"))


UPSERT_COLUMNS = ["symbol", "date", "existing_news", "article_count", "sentiment_score",
                  "label", "close", "sma_50"]


def panel_daily_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Build the panel from the data landed up to 2024-06-28, then merge the
    rest in as an incremental update; equal to a full rebuild."""
    store = run_folder(spark, "panel_daily_upsert", root) + "/panel"
    full = Landed.read(spark, root)
    first = Landed(full.bars.where(F.col("date") <= F.lit("2024-06-28").cast("date")),
                   full.news_pages,
                   full.news_feed.where(F.col("received_at")
                                        < F.lit("2024-06-29 00:00:00").cast("timestamp")),
                   full.article_scores, full.model_signals, full.override_grid)
    update_panel(spark, first, store, 1)
    return update_panel(spark, full, store, 2).select(*UPSERT_COLUMNS)

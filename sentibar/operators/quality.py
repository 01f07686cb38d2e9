"""Panel data-quality checks, all counted in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentibar.schemas import LABEL_MAP

REQUIRED_COLUMNS = ["date", "existing_news", "prob_neutral", "prob_positive", "prob_negative",
                    "total_comments", "voted_label", "article_count", "label_distribution",
                    "majority_label", "sentiment_score", "day_type"]

CHECKS = ["columns_exist", "score_range", "existing_news_boolean", "day_type_values",
          "date_not_null", "article_count_non_negative", "probabilities_sum_to_one",
          "distribution_format", "no_news_score_zero"]


def _col_or_null(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None)


def panel_quality_report(panel: DataFrame) -> DataFrame:
    """One row per check: ``check_name``, ``violations``, ``passed``.

    A missing column counts under ``columns_exist`` and its own checks then
    see NULLs.  The label distribution passes when it is a label-to-count
    map, or text that parses as one.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in panel.columns]
    c = {n: _col_or_null(panel, n) for n in REQUIRED_COLUMNS}
    score, flag, kind = c["sentiment_score"], c["existing_news"], c["day_type"]
    probs = [c["prob_neutral"], c["prob_positive"], c["prob_negative"]]
    any_present = probs[0].isNotNull() | probs[1].isNotNull() | probs[2].isNotNull()
    total = sum((F.coalesce(p, F.lit(0.0)) for p in probs[1:]), F.coalesce(probs[0], F.lit(0.0)))

    dist = c["label_distribution"]
    dist_type = (panel.schema["label_distribution"].dataType
                 if "label_distribution" in panel.columns else None)
    if isinstance(dist_type, T.StringType):
        unreadable = dist.isNotNull() & F.from_json(dist, LABEL_MAP).isNull()
    elif isinstance(dist_type, T.MapType) or dist_type is None:
        unreadable = F.lit(False)
    else:
        unreadable = dist.isNotNull()

    if "existing_news" in panel.columns and not isinstance(
            panel.schema["existing_news"].dataType, T.BooleanType):
        bad_flag = F.lit(True)
    else:
        bad_flag = flag.isNull()

    counts = panel.agg(
        F.count_if(score.isNull() | ~score.between(-100, 100)).alias("score_range"),
        F.count_if(bad_flag).alias("existing_news_boolean"),
        F.count_if(kind.isNull() | ~kind.isin("News Day", "No News Day")).alias("day_type_values"),
        F.count_if(c["date"].isNull()).alias("date_not_null"),
        F.count_if(F.coalesce(c["article_count"] < 0, F.lit(False)))
        .alias("article_count_non_negative"),
        F.count_if(any_present & (F.abs(total - F.lit(1.0)) >= 0.01))
        .alias("probabilities_sum_to_one"),
        F.count_if(F.coalesce(unreadable, F.lit(False))).alias("distribution_format"),
        F.count_if(F.coalesce(~flag.cast("boolean"), F.lit(False))
                   & ~F.coalesce(score == 0, F.lit(False))).alias("no_news_score_zero"),
    ).withColumn("columns_exist", F.lit(len(missing)).cast("bigint"))
    pairs = ", ".join(f"'{name}', cast(`{name}` as bigint)" for name in CHECKS)
    return (counts.selectExpr(f"stack({len(CHECKS)}, {pairs}) as (check_name, violations)")
            .withColumn("passed", F.col("violations") == 0))

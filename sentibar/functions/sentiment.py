"""Sentiment column expressions: probabilities, labels, score and wording."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentibar.functions.numeric import is_finite, round_half_even

# Class names as the headline scorer reports them, in its label order
# (an exact probability tie goes to the earlier one).
SCORER_LABELS = ("positive", "negative", "neutral")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def softmax3(pos: Column | str, neg: Column | str, neu: Column | str) -> Column:
    """Struct(positive, negative, neutral) of softmax probabilities of three
    logits taken as doubles; all NULL when any logit is NULL, NaN or infinite.

    The largest logit is subtracted first so large logits cannot overflow.
    """
    lp, ln, lu = (_c(x).cast("double") for x in (pos, neg, neu))
    ok = is_finite(lp) & is_finite(ln) & is_finite(lu)
    top = F.greatest(lp, ln, lu)
    ep, en, eu = F.exp(lp - top), F.exp(ln - top), F.exp(lu - top)
    total = ep + en + eu
    return F.struct(
        F.when(ok, ep / total).alias("positive"),
        F.when(ok, en / total).alias("negative"),
        F.when(ok, eu / total).alias("neutral"),
    )


def article_label(pos: Column | str, neg: Column | str, neu: Column | str) -> Column:
    """Class with the highest probability; an exact tie goes to the first of
    positive, negative, neutral.  NULL when any probability is NULL."""
    p, n, u = _c(pos), _c(neg), _c(neu)
    return (F.when(p.isNull() | n.isNull() | u.isNull(), F.lit(None))
            .when((p >= n) & (p >= u), F.lit("positive"))
            .when(n >= u, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def majority_label(prob_positive: Column | str, prob_negative: Column | str,
                   prob_neutral: Column | str) -> Column:
    """Label of the largest daily (rounded) probability; ties prefer neutral,
    then positive, then negative.  NULL when the probabilities are NULL."""
    p, n, u = _c(prob_positive), _c(prob_negative), _c(prob_neutral)
    return (F.when(p.isNull() | n.isNull() | u.isNull(), F.lit(None))
            .when((u >= p) & (u >= n), F.lit("neutral"))
            .when(p >= n, F.lit("positive"))
            .otherwise(F.lit("negative")))


def sentiment_score(prob_positive: Column | str, prob_negative: Column | str,
                    prob_neutral: Column | str) -> Column:
    """(positive - negative) * (1 - neutral) * 100, rounded half to even to
    one decimal; in [-100, 100].  The operation order is kept exactly."""
    p, n, u = _c(prob_positive), _c(prob_negative), _c(prob_neutral)
    raw = (p - n) * (F.lit(1.0) - u) * F.lit(100.0)
    return round_half_even(raw, 1)


def sentiment_interpretation(score: Column | str) -> Column:
    """Readable description of a score: ``100% Neutral`` at 0, ``100% Positive``
    / ``100% Negative`` at +-100, else e.g. ``8.0% Positive, 92.0% Neutral``."""
    s = _c(score)
    side = F.when(s > 0, F.lit("Positive")).otherwise(F.lit("Negative"))
    magnitude = F.abs(s)
    return (F.when(s.isNull(), F.lit(None))
            .when(s == 0, F.lit("100% Neutral"))
            .when(magnitude == 100, F.concat(F.lit("100% "), side))
            .otherwise(F.format_string("%.1f%% %s, %.1f%% Neutral",
                                       magnitude, side, F.lit(100.0) - magnitude)))


def day_type(existing_news: Column | str) -> Column:
    """``News Day`` when the trading day has daily sentiment, else ``No News Day``."""
    return F.when(_c(existing_news), F.lit("News Day")).otherwise(F.lit("No News Day"))

"""Scores for headlines without one: which articles they cover, and that no title is
scored twice.  The models here are made up for the tests."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest
from compare import duckdb_result

from sentibar.plans import new_scores, news_sql

# Articles whose latest title isn't blank and that lack headline-v1 probabilities.
UNSCORED_ARTICLES_SQL = f"""
WITH latest AS (
  SELECT article_id, title FROM ({news_sql.DELIVERIES_SQL}) WHERE article_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY article_id
    ORDER BY delivered_at DESC, (source = 'feed') DESC, record_id DESC, position) = 1)
SELECT article_id, title FROM latest
WHERE title IS NOT NULL AND article_id NOT IN (
  SELECT article_id FROM ({news_sql.HEADLINE_PROBABILITIES_SQL})
  WHERE model = 'headline-v1' AND positive IS NOT NULL)
"""


def wanted(folder):
    rows = duckdb_result(folder, UNSCORED_ARTICLES_SQL).itertuples(index=False)
    return {r.article_id: r.title for r in rows if r.title.strip()}


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_learnt_scores_cover_the_articles_without_one(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = new_scores.score_new_headlines(spark, root).collect()
    assert {r.article_id: r.title for r in rows} == wanted(root) and len(rows) == len(wanted(root))
    for r in rows:
        chances = {"positive": r.positive, "negative": r.negative, "neutral": r.neutral}
        assert min(chances.values()) >= 0 and abs(sum(chances.values()) - 1) < 1e-6
        assert r.label == max(chances, key=chances.get)
    assert sorted(new_scores.score_new_headlines(spark, root).collect()) == sorted(rows)


def test_a_model_never_gets_a_title_again(spark, small, scratch):
    def load():
        def predict(titles):
            with open(os.path.join(scratch, uuid.uuid4().hex), "w") as seen:
                seen.writelines(f"{title!r}\n" for title in titles)
            return np.array([[1.0, 0.0, 1.0 + len(title)] for title in titles])
        return predict

    def seen():
        return [line for name in os.listdir(scratch) for line in open(os.path.join(scratch, name))]

    name = f"test/{uuid.uuid4().hex}"
    first = new_scores.score_new_headlines(spark, small, load, name).collect()
    titles = seen()
    assert len(titles) == len(set(titles)) == len(set(wanted(small).values())) > 0
    assert sorted(new_scores.score_new_headlines(spark, small, load, name).collect()) == sorted(first)
    assert len(seen()) == len(titles)
    new_scores.score_new_headlines(spark, small, load, name + "b").collect()
    assert len(seen()) == 2 * len(titles)
    with pytest.raises(ValueError):
        new_scores.score_new_headlines(spark, small, load)

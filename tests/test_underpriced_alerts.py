"""Alerts are the same for any order and batching of arrivals, and after a stop."""

import datetime as dt

from lotwise.sources import SCORES_SCHEMA
from lotwise.streaming.underpriced_alerts import run_underpriced_alerts
from rows import posts_frame

DAY = dt.datetime(2021, 5, 1)


def score(post, lower, day=0, model="gbm_v3"):
    return post, model, "test", 9.0, lower, 10.0, DAY + dt.timedelta(days=day)


# asking prices of 10,000 are 9.21 in log terms; post 5 breaks a row rule
POSTS = [[dict(id=1), dict(id=2)], [dict(id=1), dict(id=3), dict(id=5, odometer="0")], [dict(id=4)]]
SCORES = [[score(1, 9.5, day=3), score(4, 9.3)], [score(1, 9.4, day=1), score(1, 9.4, day=1), score(1, 9.1, day=0), score(2, 9.1), score(2, None)],
          [score(3, 9.9, model="linear_v1"), score(5, 9.9), score(99, 9.9)]]


def deliver(spark, table, rows, frame):
    frame(spark, rows).coalesce(1).write.mode("append").parquet(table)


def scores_frame(spark, rows):
    return spark.createDataFrame(rows, SCORES_SCHEMA)


def test_alerts_do_not_depend_on_arrival(spark, tmp_path):
    results = []
    for name, post_order, score_order, stops in (("a", (0, 1, 2), (0, 1, 2), False), ("b", (2, 1, 0), (1, 2, 0), False), ("c", (2, 0, 1), (2, 1, 0), True)):
        posts, scores, out = (str(tmp_path / f"{name}-{x}") for x in ("posts", "scores", "out"))
        for step, (p, s) in enumerate(zip(post_order, score_order)):
            deliver(spark, posts, POSTS[p], posts_frame)
            deliver(spark, scores, SCORES[s], scores_frame)
            if stops or step == 2:
                got = run_underpriced_alerts(spark, posts, scores, out, files_per_batch=1)
        results.append(sorted((r.id, r.price, round(r.lower_price), r.scored_at) for r in got.collect()))
    assert results[0] == [(1, 10000.0, 12087, DAY + dt.timedelta(days=1)), (4, 10000.0, 10937, DAY)]
    assert results[1] == results[0] and results[2] == results[0]


def test_nothing_underpriced(spark, tmp_path):
    posts, scores = str(tmp_path / "posts"), str(tmp_path / "scores")
    deliver(spark, posts, POSTS[0], posts_frame)
    deliver(spark, scores, [score(1, 1.0)], scores_frame)
    assert run_underpriced_alerts(spark, posts, scores, str(tmp_path / "out")).count() == 0

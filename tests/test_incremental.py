import datetime as dt

from pyspark.sql import functions as F

from lotwise.operators.clean import clean_listings
from lotwise.sources import read_posts, table_path
from lotwise.streaming.daily_counts import DAILY_POST_COUNTS_SQL, run_daily_post_counts
from lotwise.streaming.upsert import UPSERT_COLUMNS, run_upsert
from frames import duck, mismatches
from rows import posts_frame


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*UPSERT_COLUMNS).collect())


def test_upsert_equals_whole_table_for_any_batching(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    posts = read_posts(spark, table_path(data_dir, "vehicle_posts"))
    want = rows_of(clean_listings(posts))
    assert rows_of(run_upsert(spark, posts, str(tmp_path / "a"), batch_days=3.0)) == want
    # stop after two batches, then resume: nothing lost, nothing repeated
    out = str(tmp_path / "b")
    run_upsert(spark, posts, out, batch_days=2.0, max_batches=2)
    assert rows_of(run_upsert(spark, posts, out, batch_days=2.0)) == want


def test_upsert_keeps_posts_that_arrive_in_the_last_interval_after_a_stop(spark, data_root, tmp_path):
    posts = read_posts(spark, table_path(f"{data_root}/sf0.001", "vehicle_posts"))
    low = posts.agg({"scraped_at": "min"}).first()[0]
    out = str(tmp_path / "grown")
    run_upsert(spark, posts.where(posts["scraped_at"] < low + dt.timedelta(days=10)), out, batch_days=6.0)
    assert rows_of(run_upsert(spark, posts, out, batch_days=25.0)) == rows_of(clean_listings(posts))


def test_upsert_writes_each_post_once(spark, data_root, tmp_path):
    posts = read_posts(spark, table_path(f"{data_root}/sf0.001", "vehicle_posts"))
    out = tmp_path / "once"
    table = run_upsert(spark, posts, str(out), batch_days=5.0)
    stored = [spark.read.parquet(str(p)).select("id") for p in out.glob("*/*=*")]
    ids = [r.id for part in stored for r in part.collect()]
    assert len(stored) > 3 and len(ids) == len(set(ids)) >= table.count()


def test_upsert_stopped_twice_repeats_no_post(spark, data_root, tmp_path):
    posts = read_posts(spark, table_path(f"{data_root}/sf0.001", "vehicle_posts"))
    out = str(tmp_path / "twice")
    for days, most in ((4.0, 2), (3.0, 2), (5.0, 1)):
        run_upsert(spark, posts, out, batch_days=days, max_batches=most)
    assert rows_of(run_upsert(spark, posts, out, batch_days=9.0)) == rows_of(clean_listings(posts))


def test_stream_resumes_on_a_grown_table_without_counting_twice(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    posts = read_posts(spark, table_path(data_dir, "vehicle_posts"))
    table, out = str(tmp_path / "posts.parquet"), str(tmp_path / "out")
    early = F.col("id") % 2 == 0
    posts.where(early).repartition(2).write.parquet(table)
    run_daily_post_counts(spark, table, out)
    posts.where(~early).write.mode("append").parquet(table)
    got = run_daily_post_counts(spark, table, out)
    want = duck(data_dir).execute(DAILY_POST_COUNTS_SQL).df()
    assert mismatches(got.toPandas(), want) == []


def test_late_posts_count_in_their_day_however_files_are_batched(spark, tmp_path):
    table = str(tmp_path / "late.parquet")
    days = ["2021-05-01T00:00:00+0000", "2021-05-02T00:00:00+0000", "2021-02-01T00:00:00+0000"]  # the last is 90 days late
    for i, day in enumerate(days):
        posts_frame(spark, [dict(id=i, posting_date=day, price="4000")]).coalesce(1).write.mode("append").parquet(table)
    one = run_daily_post_counts(spark, table, str(tmp_path / "one"))
    each = run_daily_post_counts(spark, table, str(tmp_path / "each"), files_per_batch=1)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, each.collect()))
    assert each.count() == 3

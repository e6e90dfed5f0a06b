from pyspark.sql import functions as F

from lotwise.operators.clean import clean_listings, cleaning_funnel, parse_posts
from lotwise.operators.ingest import split_quarantine
from lotwise.plans.cleaning import clean_listings_job
from lotwise.plans.profiling import depreciation_curve
from rows import at, posts_frame


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_range_bounds_are_inclusive(spark):
    rows = [dict(id=1, price="500"), dict(id=2, price="150000", odometer="1"), dict(id=3, price="499.99", VIN="A"),
            dict(id=4, price="150001", VIN="B"), dict(id=5, year="1970", odometer="500000", VIN="C"),
            dict(id=6, year="2023", VIN="D"), dict(id=7, odometer="0", VIN="E"), dict(id=8, odometer=None, VIN="F")]
    assert ids(clean_listings(posts_frame(spark, rows))) == [1, 2, 5]


def test_junk_numbers_and_titles(spark):
    rows = [dict(id=1, price="$4500", VIN="A"), dict(id=2, price="1,500", VIN="B"), dict(id=3, year="20l5", VIN="C"),
            dict(id=4, price=" 12000.0\t", VIN="D"), dict(id=5, title_status=None, VIN="E"),
            dict(id=6, title_status="Salvage", VIN="F"), dict(id=7, title_status=" Rebuilt", VIN="G")]
    assert ids(clean_listings(posts_frame(spark, rows))) == [4, 5, 7]


def test_vin_dedup_keeps_first_in_scrape_order(spark):
    rows = [dict(id=9, VIN="X1", scraped_at=at(0)), dict(id=3, VIN="X1", scraped_at=at(5)),
            dict(id=4, VIN="x1", scraped_at=at(6)), dict(id=5, VIN=" X1", scraped_at=at(7))]
    # VIN is compared raw: case and padding make different vehicles
    assert ids(clean_listings(posts_frame(spark, rows))) == [4, 5, 9]


def test_equal_scrape_time_orders_by_id(spark):
    rows = [dict(id=8, VIN="X1", scraped_at=at(0)), dict(id=2, VIN="X1", scraped_at=at(0))]
    assert ids(clean_listings(posts_frame(spark, rows))) == [2]


def test_fingerprint_dedup_only_for_rows_without_vin(spark):
    rows = [dict(id=1, VIN=None), dict(id=2, VIN="  "), dict(id=3, VIN=""), dict(id=4, manufacturer="FORD"),
            dict(id=5, VIN="A"), dict(id=6, VIN="B"), dict(id=7, model=None), dict(id=8, model=None)]
    # 1-4 share a normalised fingerprint, 7-8 share one with a null model; VIN rows 5 and 6 stay
    assert ids(clean_listings(posts_frame(spark, rows))) == [1, 5, 6, 7]


def test_core_check_runs_after_dedup(spark):
    rows = [dict(id=1, VIN="Z", manufacturer=None, scraped_at=at(0)), dict(id=2, VIN="Z", scraped_at=at(1)),
            dict(id=3, VIN="Y", manufacturer="  ")]
    # the first post of Z has no make: it is dropped, yet still hides the later copy
    assert ids(clean_listings(posts_frame(spark, rows))) == [3]


def test_exact_repeats_collapse(spark):
    rows = [dict(id=1, VIN="A"), dict(id=1, VIN="A"), dict(id=2), dict(id=2)]
    assert ids(clean_listings(posts_frame(spark, rows))) == [1, 2]


def test_parsing_and_normalisation(spark):
    rows = [dict(id=1, posting_date="2021-04-17T23:30:00-05:00", manufacturer="\tToyota \n", state="CA"),
            dict(id=2, posting_date="yesterday", year="2015.0"), dict(id=3, posting_date="2021-04-17 23:30:00-0500")]
    parsed = parse_posts(posts_frame(spark, rows)).withColumn(
        "posted", F.date_format("posting_date", "yyyy-MM-dd HH:mm:ss"))
    got = {r["id"]: r for r in parsed.collect()}
    assert got[1]["posted"] == "2021-04-18 04:30:00"
    assert got[1]["manufacturer"] == "toyota" and got[1]["state"] == "ca"
    assert got[2]["posting_date"] is None and got[2]["year"] == 2015
    assert got[3]["posting_date"] is None


def test_funnel_laws(spark):
    rows = [dict(id=1, VIN="A"), dict(id=2, VIN="A", scraped_at=at(3)), dict(id=3), dict(id=4, price="10"),
            dict(id=5, manufacturer=None, model="other"), dict(id=5, manufacturer=None, model="other")]
    f = cleaning_funnel(posts_frame(spark, rows)).orderBy("stage_no").collect()
    after = [r["rows_after"] for r in f]
    assert after == [6, 5, 5, 5, 5, 4, 3, 2]
    assert sum(r["rows_removed"] for r in f) == after[0] - after[-1]
    assert f[-1]["retention_pct"] == 100.0 * 2 / 6


def test_funnel_of_empty_input(spark):
    f = cleaning_funnel(posts_frame(spark, [dict(id=1)]).filter(F.lit(False))).collect()
    assert all(r["rows_after"] == 0 and r["retention_pct"] == 0.0 for r in f)


def test_scan_reads_only_the_columns_that_a_report_uses(spark, data_root):
    plan = depreciation_curve(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans
    for column in ("description", "lat", "long", "region"):
        assert not any(f"{column}:" in line or f"{column}#" in line for line in scans)


def test_impossible_date_goes_to_quarantine(spark):
    rows = [dict(id=1), dict(id=2, posting_date="2021-02-30T10:00:00-0500"), dict(id=3, price="ask")]
    bad, good = split_quarantine(posts_frame(spark, rows))
    assert {(r["id"], r["failed_fields"]) for r in bad.collect()} == {(2, "posting_date"), (3, "price")}
    assert [r["id"] for r in good.collect()] == [1]


def test_cleaning_job_writes_table_and_funnel(spark, data_root, tmp_path):
    clean_listings_job(spark, f"{data_root}/sf0.001", str(tmp_path))
    stored = clean_listings_job(spark, f"{data_root}/sf0.001", str(tmp_path))  # replaces, doesn't add
    assert spark.read.parquet(f"{tmp_path}/cleaned_listings").count() == stored.count() > 0
    funnel = {r["stage"]: r["rows_after"] for r in spark.read.parquet(f"{tmp_path}/cleaning_funnel").collect()}
    assert funnel["core_not_null"] == stored.count()

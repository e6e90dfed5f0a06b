"""Days on market, mix-adjusted prices, clipped histograms and CSV input on rows made up for the tests."""

import datetime as dt
from lotwise.operators.closings import days_on_market
from lotwise.operators.state_prices import mix_adjusted_state_prices
from lotwise.plans.cleaning import import_posts_csv
from lotwise.sources.tables import CLOSINGS_SCHEMA

POSTED = dt.datetime(2021, 4, 1, 12)


def after(days):
    return POSTED + dt.timedelta(days=days)


def test_unsold_listings_count_until_they_leave(spark):
    listings = spark.createDataFrame([(i, "ford", POSTED) for i in range(1, 6)] + [(6, "kia", after(50)), (7, "kia", None)],
                                     "id long, manufacturer string, posting_date timestamp")
    closings = spark.createDataFrame(
        [(1, after(2), " Sold"), (1, after(2), " Sold"), (2, after(3), "withdrawn"), (3, after(1), "expired"), (3, after(5.9), "SOLD"),
         (4, after(40), "sold"), (6, after(49), "sold")], CLOSINGS_SCHEMA)
    got = [r.asDict() for r in days_on_market(listings, closings).collect()]
    # day 2: 4 of 5 stay; day 5: 2 of 3; day 40: 1 of 1 and the open listing, which ends at the latest closing, day 49
    assert len(got) == 1 and got[0]["manufacturer"] == "ford"
    assert (got[0]["listings"], got[0]["sold"], got[0]["median_days"]) == (5, 3, 40)
    assert abs(got[0]["sold_30d_pct"] - 100 * (1 - 4 / 5 * 2 / 3)) < 1e-9


def test_state_premium_compares_equal_cars(spark):
    rows = [("tx", "ford", "f150", 2, 200.0), ("tx", "ford", "f150", 2, 220.0), ("ca", "ford", "f150", 3, 100.0),
            ("ca", "ford", "f150", 1, 120.0), ("ca", "ford", "rare", 1, 900.0), ("ny", "ford", "f150", 4, 50.0), (" ", "ford", "f150", 2, 1.0)]
    got = {r["state"]: r for r in mix_adjusted_state_prices(
        spark.createDataFrame(rows, "state string, manufacturer string, model string, age int, price double")).collect()}
    assert set(got) == {"tx", "ca"}
    assert got["tx"]["listings"] == 2 and got["tx"]["median_elsewhere"] == 110
    assert abs(got["tx"]["premium_pct"] - 100 * (210 / 110 - 1)) < 1e-9


def test_csv_text_keeps_breaks_quotes_and_white_space(spark, tmp_path):
    header = ("id,url,region,region_url,price,year,manufacturer,model,condition,cylinders,fuel,odometer,title_status,transmission,VIN,"
              "drive,size,type,paint_color,image_url,description,county,state,lat,long,posting_date,scraped_at\n")
    text = ' a ""b"", \\\r\nc\t'
    (tmp_path / "posts.csv").write_bytes((header + "7" + "," * 20 + f'"{text}"' + "," * 5 + ",2021-04-17T18:00:00.123456Z\n").encode())
    row = import_posts_csv(spark, str(tmp_path / "posts.csv"), str(tmp_path / "out")).collect()[0]
    assert row["description"] == text.replace('""', '"') and row["url"] is None
    assert row["scraped_at"].microsecond == 123456

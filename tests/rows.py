"""Small hand-built raw posts for operator tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from lotwise.sources import POSTS_SCHEMA

BASE = dict(
    id=1, url="u", region="Alpha ", region_url="r", price="10000", year="2015", manufacturer=" Ford",
    model="F-150 XLT", condition="good", cylinders="6 cylinders", fuel="gas", odometer="50000",
    title_status="clean", transmission="automatic", VIN=None, drive="4wd", size=None, type="pickup",
    paint_color="red", image_url=None, description="Nice truck", county=None, state="TX", lat=30.0,
    long=-97.0, posting_date="2021-04-17T12:31:05-0500", scraped_at=dt.datetime(2021, 4, 17, 18, 0, 0),
)


def post(**overrides) -> tuple:
    row = dict(BASE, **overrides)
    return tuple(row[f] for f in POSTS_SCHEMA.fieldNames())


def posts_frame(spark, rows):
    return spark.createDataFrame([post(**r) for r in rows], POSTS_SCHEMA)


def at(minutes: int) -> dt.datetime:
    return dt.datetime(2021, 4, 17, 18, 0, 0) + dt.timedelta(minutes=minutes)

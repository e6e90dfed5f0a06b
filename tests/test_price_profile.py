"""The rolling price profile against plain quantiles, in one step and day by day."""

import datetime as dt
from collections import defaultdict

from lotwise.streaming.price_profile import add_days, price_profile
from rows import posts_frame

DAY = dt.datetime(2021, 4, 1, 12)


def posts():
    rows = [dict(id=i, manufacturer=" Ford" if i % 3 else "dodge", price=str(500 + 37 * (i * i % 991)), scraped_at=DAY + dt.timedelta(days=i % 9 + (6 if i % 9 > 6 else 0)))
            for i in range(600)]
    odd = [dict(rows[5]), dict(id=901, price="call"), dict(id=902, price="100"), dict(id=903, manufacturer=" "), dict(id=904, manufacturer=None),
           dict(id=905, manufacturer="saab", price="700", scraped_at=DAY), dict(id=906, price="1", scraped_at=DAY + dt.timedelta(days=20))]
    return [*rows, *odd]


def test_profile_for_any_steps(spark, tmp_path):
    df = posts_frame(spark, posts())
    prices = defaultdict(list)
    for r in {p["id"]: p for p in posts()}.values():
        make, price = (r.get("manufacturer", "Ford") or "").strip().lower(), r["price"] if "price" in r else "10000"
        if make and price.isdigit() and 500 <= int(price) <= 150000:
            scraped = r.get("scraped_at", dt.datetime(2021, 4, 17)).date()
            for later in range(7):
                if (day := scraped + dt.timedelta(days=later)) <= dt.date(2021, 4, 21):
                    prices[day, make].append(float(price))
    results = []
    for name, stops in (("one", [None]), ("days", [dt.date(2021, 4, d) for d in (1, 2, 5, 9)] + [None, None])):
        for until in stops:
            add_days(df, str(tmp_path / name), until)
        results.append({(r.day, r.manufacturer): r for r in price_profile(spark, str(tmp_path / name)).collect()})
    for got in results:
        assert {k: r.posts for k, r in got.items()} == {k: len(v) for k, v in prices.items()}
        for key, r in got.items():
            for level, value in zip((0.05, 0.25, 0.5, 0.75, 0.95), r[3:]):
                all_prices = prices[key]
                assert value in all_prices
                assert sum(p < value for p in all_prices) <= (level + 0.01) * len(all_prices)
                assert sum(p <= value for p in all_prices) >= (level - 0.01) * len(all_prices)


def test_no_posts(spark, tmp_path):
    add_days(posts_frame(spark, [dict()]).limit(0), str(tmp_path / "none"))
    assert price_profile(spark, str(tmp_path / "none")).count() == 0

import math

from lotwise.functions.text import distinct_mentions, lowered_text, mentions_any
from lotwise.operators.clean import parse_posts
from lotwise.operators.features import add_description_features, add_listing_features
from rows import posts_frame


def features(spark, rows):
    df = add_description_features(add_listing_features(parse_posts(posts_frame(spark, rows))))
    return {r["id"]: r for r in df.collect()}


def test_age_uses_posting_year_or_reference_year(spark):
    got = features(spark, [dict(id=1, year="2015"), dict(id=2, year="2015", posting_date=None),
                           dict(id=3, year="2025"), dict(id=4, posting_date="2021-12-31T23:00:00-05:00", year="2021")])
    assert got[1]["age"] == 6 and got[2]["age"] == 6
    assert got[3]["age"] == 1
    # 23:00 at -05:00 is already 2022 in UTC
    assert got[4]["age"] == 1
    assert got[1]["mileage_per_year"] == 50000 / 6
    assert math.isclose(got[1]["log_price"], math.log1p(10000))


def test_cylinders_number(spark):
    got = features(spark, [dict(id=1, cylinders="8 Cylinders"), dict(id=2, cylinders="other"),
                           dict(id=3, cylinders=None), dict(id=4, cylinders="v10 12")])
    assert got[1]["cylinders_num"] == 8.0 and got[2]["cylinders_num"] is None
    assert got[3]["cylinders_num"] is None and got[4]["cylinders_num"] == 10.0


def test_description_word_bounds_and_counts(spark):
    texts = {
        1: "DENALI package",
        2: "denalisystem installed",
        3: "leather, Leather seats, sunroof and heated  seats",
        4: None,
        5: "king ranch with tow package; premium sound_system",
        6: "é-limited edition",
        7: "xlimited",
    }
    got = features(spark, [dict(id=k, description=v) for k, v in texts.items()])
    assert [got[k]["desc_trim_luxury"] for k in sorted(texts)] == [1, 0, 0, 0, 1, 1, 0]
    # repeats count once; a double space breaks a phrase; underscore is a word character
    assert [got[k]["desc_equip_count"] for k in sorted(texts)] == [0, 0, 2, 0, 1, 0, 0]
    assert got[4]["desc_len_log"] == 0.0
    assert math.isclose(got[6]["desc_len_log"], math.log1p(len("é-limited edition")))


def test_word_bounds_are_only_checked_where_a_phrase_occurs(spark):
    """Word bounds cost far more than a substring search, which rules out most texts."""
    low = lowered_text("text")
    df = spark.createDataFrame([("Leather seats",), ("leathers",), (None,)], "text string")
    got = df.select(mentions_any(low, ["leather", "roof"]).alias("any"), distinct_mentions(low, ["leather", "seats"]).alias("n"))
    assert [tuple(r) for r in got.collect()] == [(True, 2), (False, 0), (False, 0)]
    for column in (mentions_any(low, ["leather", "roof"]), distinct_mentions(low, ["leather"])):
        assert str(column).lower().index("contains") < str(column).lower().index("rlike")

"""Column functions on hand-made odd values: score texts, times, tags and titles."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reelscope.functions.scores import epoch_month, epoch_year, is_valid_time, score_number, valid_score
from reelscope.functions.tags import split_tags
from reelscope.plans.catalogue import title_year_parse


def test_score_texts(spark):
    texts = ["4.0", "4", " 4.5 ", "4.50", "4,5", "five", "", None, "NaN", "6.0", "-1", "0", "n/a", "bad"]
    df = spark.createDataFrame([(t,) for t in texts], "rating string")
    rows = df.select("rating", score_number("rating").alias("n"), valid_score("rating").alias("v")).collect()
    got = {r["rating"]: (r["n"], r["v"]) for r in rows}
    assert got["4.0"] == (4.0, 4.0) and got["4"] == (4.0, 4.0) and got[" 4.5 "] == (4.5, 4.5)
    assert got["4.50"] == (4.5, 4.5)
    assert got["4,5"] == (None, None) and got["five"] == (None, None) and got[""] == (None, None)
    assert got[None] == (None, None) and got["n/a"] == (None, None)
    assert math.isnan(got["NaN"][0]) and got["NaN"][1] is None
    assert got["6.0"] == (6.0, None) and got["-1"] == (-1.0, None) and got["0"] == (0.0, None)


def test_times_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(788918399,), (788918400,), (1798761599,), (1798761600,), (0,), (1700000000000,)],
                               "ts long")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select("ts", is_valid_time("ts").alias("ok"), epoch_month("ts").alias("m"),
                         epoch_year("ts").alias("y")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    got = {r["ts"]: (r["ok"], r["m"], r["y"]) for r in rows}
    assert got[788918399] == (False, "1994-12", 1994)
    assert got[788918400] == (True, "1995-01", 1995)
    assert got[1798761599] == (True, "2026-12", 2026)
    assert got[1798761600][0] is False and got[0][0] is False and got[1700000000000][0] is False


def test_tags_are_taken_literally(spark):
    cases = ["Drama|Comedy", "", "Drama|", "A|A", " Drama|drama", "(no genres listed)", None, "a.b|c*d"]
    df = spark.createDataFrame([(c,) for c in cases], "genres string")
    got = [r[0] for r in df.select(split_tags("genres")).collect()]
    assert got == [["Drama", "Comedy"], [""], ["Drama", ""], ["A", "A"], [" Drama", "drama"],
                   ["(no genres listed)"], None, ["a.b", "c*d"]]


def test_title_years(spark):
    # Made-up titles covering the shapes of the catalogue.
    titles = [(1, "  Tide, The (1990) "), (2, "Orbit (a.k.a. Star) (2001)"), (3, "Series (1990-1994)"),
              (4, "No Year"), (5, None), (6, "Odd (19x5)"), (7, "Ωμέγα 🎬 (2003)"), (8, "Two (1999) (2000)")]
    df = spark.createDataFrame(titles, "movieId long, title string")
    got = {r["movieId"]: (r["name"], r["year"], r["year_end"]) for r in title_year_parse(df).collect()}
    assert got[1] == ("Tide, The", 1990, 1990)
    assert got[2] == ("Orbit (a.k.a. Star)", 2001, 2001)
    assert got[3] == ("Series", 1990, 1994)
    assert got[4] == ("No Year", None, None)
    assert got[5] == (None, None, None)
    assert got[6] == ("Odd (19x5)", None, None)
    assert got[7] == ("Ωμέγα 🎬", 2003, 2003)
    assert got[8] == ("Two (1999)", 2000, 2000)

"""Column functions on small rows built here, including the awkward cases."""

import pytest

from cadenza.functions import (
    euclidean_distance,
    genre_tokens,
    is_integer_text,
    join_set,
    parse_integer,
    release_month,
    split_set,
    trim_control,
)


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_integer_text_unsigned_and_signed(spark):
    texts = ["12", "007", "-3", None, "", "12.5", " 7", "12\n", "٣٤", "99999999999",
             "-", "--1", "1e3", "+5", "-0"]
    unsigned = _one(spark, is_integer_text("t"), [(t,) for t in texts], "t string")
    signed = _one(spark, is_integer_text("t", signed=True), [(t,) for t in texts], "t string")
    assert unsigned == [True, True, False, None, False, False, False, False, False, True,
                        False, False, False, False, False]
    assert signed == [True, True, True, None, False, False, False, False, False, True,
                      False, False, False, False, True]


def test_parse_integer_overflow_is_null(spark):
    rows = [("12",), ("007",), ("99999999999",), ("-2147483648",), ("2147483648",), ("-0",),
            ("99999999999999999999",)]
    as_int = _one(spark, parse_integer("t", "int"), rows, "t string")
    as_long = _one(spark, parse_integer("t", "bigint"), rows, "t string")
    assert as_int == [12, 7, None, -2147483648, None, 0, None]
    assert as_long == [12, 7, 99999999999, -2147483648, 2147483648, 0, None]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_release_month_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(0,), (-86400000,), (1577836799999,), (1577836800000,), (None,),
                (-631152000001,), (1987,)]
        got = _one(spark, release_month("ms"), rows, "ms bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [197001, 196912, 201912, 202001, None, 194912, 197001]


def test_sets_round_trip(spark):
    df = spark.createDataFrame([(["b", "a", "C"],), ([],)], "s array<string>")
    rows = df.select(join_set("s").alias("j")).select("j", split_set("j").alias("back")).collect()
    assert rows[0].j == "C|a|b" and rows[0].back == ["C", "a", "b"]
    assert rows[1].j == ""


def test_genre_tokens_like_java_split(spark):
    rows = [("hip hop|hip hop",), ("a  b",), ("a|b| ",), ("",), (" ",), ("|x",), ("solo",)]
    got = _one(spark, genre_tokens("g"), rows, "g string")
    assert got == [["hip", "hop", "hip", "hop"], ["a", "", "b"], ["a", "b"], [""], [],
                   ["", "x"], ["solo"]]


def test_trim_control_strips_all_low_code_points(spark):
    rows = [("\t x \r\n",), ("\x00\x1fy\x20",), ("  ",), ("a ",)]
    assert _one(spark, trim_control("s"), rows, "s string") == ["x", "y", "", "a "]


def test_euclidean_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 3.0, 4.0), (1.0, 1.0, 1.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(euclidean_distance(["a", "b"], ["c", "d"])).collect()]
    assert got == [5.0, 0.0]
    with pytest.raises(ValueError):
        euclidean_distance(["a"], ["b", "c"])


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("12", 0)], "t string, ms bigint")
    plan = df.select(is_integer_text("t"), parse_integer("t"), release_month("ms"),
                     genre_tokens("t"), trim_control("t"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan

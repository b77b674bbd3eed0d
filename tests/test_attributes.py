import datetime as dt

from pyspark.sql import functions as F

from geoslab.functions import attributes as A


def _eval(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_release_dates_accept_documented_forms(spark):
    got = _eval(spark, ["2004/05", " 2004/05/17 ", "5/17/2004", "2004-05-17 00:00:00", "2004", "2004-5-7",
                        "2004/05/17"], A.parse_release_date)
    assert got == [dt.date(2004, 5, 1), dt.date(2004, 5, 17), dt.date(2004, 5, 17), dt.date(2004, 5, 17),
                   dt.date(2004, 1, 1), dt.date(2004, 5, 7), dt.date(2004, 5, 17)]


def test_release_dates_reject_junk(spark):
    got = _eval(spark, ["2004/02/30", "2004/13/01", "0000/00/00", "-", "TIDAK ADA", "", None, "0999/01/01",
                        "5/17/2004 1:00:00 PM", "2004/05-17"], A.parse_release_date)
    assert got == [None] * 10


def test_trailing_no_break_space_is_trimmed(spark):
    assert _eval(spark, ["2004/05/17 "], A.parse_release_date) == [dt.date(2004, 5, 17)]


def test_commodity_classes(spark):
    values = ["SAWIT", "KARET", "Sawit", "NON SAWIT", "NON-SAWIT", None, "KELAPA SAWIT (NON PLASMA)",
              "KELAPA SAWIT"]
    palm = _eval(spark, values, A.is_palm)
    none_mention = _eval(spark, values, A.no_palm_mention)
    non = _eval(spark, values, A.non_palm)
    assert palm == [True, False, False, False, False, False, False, True]
    assert none_mention == [False, True, True, False, False, False, False, False]
    assert non == [False, False, False, True, False, False, False, False]
    assert _eval(spark, values, A.commodity_class) == [
        "palm", "no_palm_mention", "no_palm_mention", "non_palm", "none", "none", "none", "palm"]


def test_estate_flag_and_area_type_disagree_on_purpose(spark):
    codes = [1007, 5001, 5003, 1001, None]
    assert _eval(spark, codes, A.estate_flag, "int") == [0, 0, 0, 1, 1]
    assert _eval(spark, codes, A.area_type, "int") == ["APL", "KH", "KH", "KH", None]


def test_islands_and_remap(spark):
    assert _eval(spark, [14, 21, 33, 53, 61, 73, 81, 94, 41, 0], A.island_of, "int") == [
        "SUMATRA", "RIAU ARCHIPELAGO", "JAVA", "BALI ETC", "KALIMANTAN", "SULAWESI", "MALUKU", "PAPUA", None, None]
    assert _eval(spark, [92, 94, 11, None], A.remap_province, "int") == [94, 94, 11, None]

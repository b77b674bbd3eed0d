"""Attribute rules shared by every report: dates, commodity classes, land
function flags, province codes and islands.  All are built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Land-function codes that lie outside the estate in the backcast.
OUTSIDE_ESTATE_CODES = (1007, 5001, 5003)
# Land-function code reported as other land use ("APL") by the share report.
OTHER_USE_CODE = 1007
# Province code folded into another one by the reports.
PROVINCE_REMAP = {92: 94}
# Island by the first digit of the province code; other digits have none.
ISLANDS = {
    "1": "SUMATRA",
    "2": "RIAU ARCHIPELAGO",
    "3": "JAVA",
    "5": "BALI ETC",
    "6": "KALIMANTAN",
    "7": "SULAWESI",
    "8": "MALUKU",
    "9": "PAPUA",
}
PALM_TOKEN = "SAWIT"
NEGATION_TOKEN = "NON"
NON_PALM_TOKEN = "NON SAWIT"


def estate_flag(func_code: Column) -> Column:
    """1 inside the estate, 0 for the outside codes; a null code is inside."""
    return F.when(func_code.isin(*OUTSIDE_ESTATE_CODES), F.lit(0)).otherwise(F.lit(1))


def area_type(func_code: Column) -> Column:
    """'APL' for other land use, 'KH' for any other code, null stays null."""
    return (F.when(func_code == OTHER_USE_CODE, F.lit("APL"))
            .when(func_code.isNotNull(), F.lit("KH")))


def remap_province(code: Column) -> Column:
    out = code
    for src, dst in PROVINCE_REMAP.items():
        out = F.when(code == src, F.lit(dst)).otherwise(out)
    return out


def island_of(code: Column) -> Column:
    """Island from the first digit of a province code; null when none."""
    digit = F.substring(code.cast("string"), 1, 1)
    out = None
    for d, name in ISLANDS.items():
        out = F.when(digit == d, F.lit(name)) if out is None else out.when(digit == d, F.lit(name))
    return out


def is_palm(commodity: Column) -> Column:
    return F.coalesce(commodity.contains(PALM_TOKEN) & ~commodity.contains(NEGATION_TOKEN), F.lit(False))


def no_palm_mention(commodity: Column) -> Column:
    return F.coalesce(~commodity.contains(PALM_TOKEN), F.lit(False))


def non_palm(commodity: Column) -> Column:
    return F.coalesce(commodity.contains(NON_PALM_TOKEN), F.lit(False))


def commodity_class(commodity: Column) -> Column:
    return (F.when(is_palm(commodity), F.lit("palm"))
            .when(no_palm_mention(commodity), F.lit("no_palm_mention"))
            .when(non_palm(commodity), F.lit("non_palm"))
            .otherwise(F.lit("none")))


_WS = r"^[\s\u00A0\u2007\u202F\uFEFF]+|[\s\u00A0\u2007\u202F\uFEFF]+$"
_TIME = r"(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?"
_YMD_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})" + _TIME + "$"
_YMD_DASH = r"^(\d{4})-(\d{1,2})-(\d{1,2})" + _TIME + "$"
_YM = r"^(\d{4})([/-])(\d{1,2})$"
_Y = r"^(\d{4})$"
_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def _make(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(y.cast("int") >= 1000, F.try_to_date(text, "yyyy-MM-dd"))


def parse_release_date(text: Column) -> Column:
    """Release date text to a calendar date, or null.

    Accepted after trimming: Y/M/D and Y-M-D (optionally with a time of day,
    ignored), Y/M and Y-M, Y alone, and M/D/Y.  A missing month or day is 1.
    Impossible dates, years outside 1000..9999 and any other text give null.
    """
    s = F.regexp_replace(text, _WS, "")

    def g(pattern, i):
        return F.regexp_extract(s, pattern, i)

    return (F.when(s.rlike(_YMD_SLASH), _make(g(_YMD_SLASH, 1), g(_YMD_SLASH, 2), g(_YMD_SLASH, 3)))
            .when(s.rlike(_YMD_DASH), _make(g(_YMD_DASH, 1), g(_YMD_DASH, 2), g(_YMD_DASH, 3)))
            .when(s.rlike(_YM), _make(g(_YM, 1), g(_YM, 3), F.lit("1")))
            .when(s.rlike(_Y), _make(g(_Y, 1), F.lit("1"), F.lit("1")))
            .when(s.rlike(_MDY), _make(g(_MDY, 3), g(_MDY, 1), g(_MDY, 2))))


def stack_bounds(value: Column, partition: str, order_desc: str):
    """Lower and upper bound of each bar segment inside its stack."""
    from pyspark.sql import Window
    w = (Window.partitionBy(partition).orderBy(F.desc_nulls_first(order_desc))
         .rowsBetween(Window.unboundedPreceding, 0))
    y_max = F.sum(value).over(w)
    return y_max - value, y_max

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions import blank_to_null, parse_bool, parse_date, parse_decimal, parse_int


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integers(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    got = one_col(spark, [" 3 ", "2.0", "1e2", "1.5", "one", "3000000000", "-7", "+5", "12.00", "", None, "2147483647", "-2147483648", "3\n"], parse_int)
    assert got == [3, 2, None, None, None, None, -7, 5, 12, None, None, 2147483647, -2147483648, None]
    spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    got = one_col(spark, ["1.23455", " 7.5 ", "1e2", "NULL", "12,50", "123456789012345", "12345678901234.5", "-0.00005", "5"], parse_decimal)
    assert got == [Decimal("1.2346"), Decimal("7.5000"), None, None, None, None, Decimal("12345678901234.5000"), Decimal("-0.0001"), Decimal("5.0000")]
    spark.conf.set("spark.sql.ansi.enabled", "true")


def test_booleans(spark):
    got = one_col(spark, ["True", " t ", "YES", "1", "0", "no", "F", "2", "1.0", None, "maybe"], parse_bool)
    assert got == [True, True, True, True, False, False, False, None, None, None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dates(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    values = ["2021-01-04", " 2022-07-01 ", "2022-03", "2021-02-30", "06/01/2022", "2021-2-3", "2021-01-01 10:00:00",
              "2021-01-01\t", "２０２１-01-01", "unknown", "2021-13", "2021-01-01\n", None]
    got = one_col(spark, values, parse_date)
    assert got == [dt.date(2021, 1, 4), dt.date(2022, 7, 1), dt.date(2022, 3, 1)] + [None] * 10
    spark.conf.set("spark.sql.ansi.enabled", "true")


def test_blank_rule_keeps_other_text(spark):
    # A tab and a no-break space are not blank; trailing spaces are kept.
    got = one_col(spark, ["", "   ", "Socks ", "\t", " ", None], blank_to_null)
    assert got == [None, None, "Socks ", "\t", " ", None]


def test_all_null_input_stays_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    row = df.select(parse_int("s"), parse_decimal("s"), parse_bool("s"), parse_date("s"), F.lit(1)).first()
    assert list(row)[:4] == [None, None, None, None]

"""Column functions against plain-Python versions over generated text."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.dates import strict_yyyymmdd
from sluice.functions.numbers import count_or_zero, decimal_comma, signed_decimal
from sluice.functions.text import dash_part, has_year_month, last_first_name, word_count

ALPHABET = "0123456789.-+, eE/aN٣\t"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=9)), min_size=1, max_size=60)


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.x for r in df.orderBy("i").select(expr(F.col("v")).alias("x")).collect()]


def _count(v):
    if v is not None and re.fullmatch(r"[0-9]+(\.[0-9]*)?", v):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))
    return decimal.Decimal(0).quantize(decimal.Decimal("0.000001"))


def _signed(v):
    if v is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))
    return None


@settings(max_examples=15, deadline=None)
@given(texts)
def test_count_and_signed_parsing(spark, values):
    assert _run(spark, values, count_or_zero) == [_count(v) for v in values]
    assert _run(spark, values, signed_decimal) == [_signed(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789,.n/d", max_size=10)), min_size=1, max_size=40))
def test_decimal_comma(spark, values):
    def py(v):
        if v is None:
            return None
        t = v.replace(",", ".")
        m = re.fullmatch(r"([0-9]+\.?[0-9]*|\.[0-9]+)", t)
        return float(m.group(1)) if m else None
    got = _run(spark, values, decimal_comma)
    assert got == [py(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"[0-9]{8}", fullmatch=True), st.text("0123456789", max_size=9)),
                min_size=1, max_size=40))
def test_strict_dates(spark, values):
    def py(v):
        if v is None or not re.fullmatch(r"[0-9]{8}", v):
            return None
        try:
            return dt.date(int(v[:4]), int(v[4:6]), int(v[6:]))
        except ValueError:
            return None
    assert _run(spark, values, strict_yyyymmdd) == [py(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="AB -\t", max_size=8)), min_size=1, max_size=40))
def test_names_parts_and_words(spark, values):
    assert _run(spark, values, last_first_name) == [
        None if v is None else f"{v.rsplit(' ', 1)[-1]}, {v.split(' ', 1)[0]}" for v in values]
    assert _run(spark, values, lambda c: dash_part(c, 1)) == [
        None if v is None else (v.split("-")[1] if v.count("-") >= 1 else v) for v in values]
    assert _run(spark, values, has_year_month) == [v is not None and v.count("-") >= 2 for v in values]
    assert _run(spark, values, word_count) == [0 if v is None else len(v.split()) for v in values]

"""Column functions: number typing, literal salary parsing, search URLs, text normalization."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.functions import first_number, normalize_text, search_url, typed_number

TYPING_CASES = [
    ("100", 100),
    ("100.0", 100),
    (" 2024 ", 2024),
    ("2024.0", 2024),
    ("-3.9", -3),
    ("+7", 7),
    (".5", 0),
    ("5.", 5),
    ("\t42\n", 42),
    ("120k", None),
    ("85,000", None),
    ("95 000", None),
    ("n/a", None),
    ("hybrid", None),
    ("1e5", None),
    ("", None),
    ("   ", None),
    ("-", None),
    ("99999999999999999999", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", TYPING_CASES)
def test_typed_number_bigint(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(typed_number("v", T.LongType())).first()[0] == expected


def test_typed_number_int_overflow(spark):
    df = spark.createDataFrame([("2147483647",), ("2147483648",), ("-2147483648.9",)], "v string")
    got = [r[0] for r in df.select(typed_number("v", T.IntegerType())).collect()]
    assert got == [2147483647, None, -2147483648]


# Salary texts as shown on listing cards, and the literal first number the scraper took.
SALARY_CASES = [
    ("50.000 € - 70.000 €", 50000),
    ("€65,000", 65000),
    ("$80K - $120K (est.)", 80),
    ("$45.50 per hour", 4550),
    ("55.000 € – 70.000 €", 5500070000),
    ("85000.0", 850000),
    ("-1", 1),
    ("  46 000 € / Jahr ", 46000),
    ("Bis zu 85.500 €", 85500),
    ("0", 0),
    ("negotiable", None),
    ("", None),
    ("-", None),
    ("٥٠٬٠٠٠ €", None),
    ("99999999999999999999 €", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", SALARY_CASES)
def test_first_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(first_number("v")).first()[0] == expected


def test_search_url_uses_code_points_and_keeps_text(spark):
    df = spark.createDataFrame([("Data Scientist",), (" Data Engineer ",), ("データサイエンティスト",)], "k string")
    got = [r[0] for r in df.select(search_url(F.col("k"))).collect()]
    assert got == [
        "https://jobs.example.com/Job/Data Scientist-jobs-SRCH_KO0,14.htm",
        "https://jobs.example.com/Job/ Data Engineer -jobs-SRCH_KO0,15.htm",
        "https://jobs.example.com/Job/データサイエンティスト-jobs-SRCH_KO0,11.htm",
    ]


def test_search_url_custom_template(spark):
    df = spark.createDataFrame([("ML",)], "k string")
    assert df.select(search_url(F.col("k"), "q={kw}&n={n}&again={kw}")).first()[0] == "q=ML&n=2&again=ML"


def test_normalize_text(spark):
    rows = [("Data  Engineer",), (" data engineer\t",), ("ＤＡＴＡ　Engineer",), ("Straße",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(normalize_text("t")).collect()]
    assert got == ["data engineer", "data engineer", "data engineer", "strasse", None]


_ALPHABET = "0123456789-.,  €$Kk\t٥٠x+e"


def _py_first_number(text):
    if text is None:
        return None
    runs = re.findall(r"[0-9]+", re.sub(r"[^0-9\-]", "", text))
    if not runs or int(runs[0]) > 2**63 - 1:
        return None
    return int(runs[0])


def _py_typed(text, bits=64):
    if text is None or not re.fullmatch(r"[ \t\n\x0b\f\r]*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)[ \t\n\x0b\f\r]*", text):
        return None
    value = int(Decimal(text.strip(" \t\n\x0b\f\r")))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet=_ALPHABET, max_size=24)), min_size=1, max_size=40))
def test_parsers_agree_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select("v", first_number("v").alias("n"), typed_number("v", T.LongType()).alias("b"),
                     typed_number("v", T.IntegerType()).alias("i")).collect()
    for r in rows:
        assert r.n == _py_first_number(r.v), r.v
        assert r.b == _py_typed(r.v), r.v
        assert r.i == _py_typed(r.v, 32), r.v

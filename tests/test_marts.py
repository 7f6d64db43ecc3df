"""The five marts: a hand-checked six-row case and agreement of eager and plain joins."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wagelake.operators import marts
from wagelake.operators.bronze import type_history
from wagelake.operators.dimensions import dim_employees, dim_jobs, fact_salaries
from wagelake.schema import RAW_TEXT_SCHEMA

# Six made-up raw lines: the fifth repeats the first, the sixth has the shape of a scraped row.
GOLDEN = [
    ("2022", "SE", "FT", "Scientist", "100", "USD", "100", "US", "100", "US", "L"),
    ("2022", "MI", "FT", "Scientist", "60", "USD", "60", "US", "0", "US", "M"),
    ("2023", "SE", "FT", "Scientist", "80", "EUR", "88", "DE", "0", "DE", "M"),
    ("2023", "EN", "PT", "Analyst", "4000", "INR", "50", "IN", "50", "IN", "S"),
    ("2022", "SE", "FT", "Scientist", "100", "USD", "100", "US", "100", "US", "L"),
    ("2025", None, None, "Scientist", "50", "EUR", None, None, None, "Berlin", None),
]


def _silver(spark, rows):
    typed = type_history(spark.createDataFrame(rows, RAW_TEXT_SCHEMA))
    return fact_salaries(typed), dim_jobs(typed), dim_employees(typed)


def _rounded(df):
    return [tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in df.collect()]


@pytest.mark.parametrize("eager", [True, False])
def test_golden_marts(spark, eager):
    salaries, jobs, employees = _silver(spark, GOLDEN)
    assert (employees.count(), jobs.count(), salaries.count()) == (5, 5, 6)
    out = marts.build_marts(salaries, jobs, employees, eager=eager)
    assert _rounded(out["avg_salary_by_job_title"]) == [("Analyst", 4000.0), ("Scientist", 78.0)]
    assert _rounded(out["salary_distribution_by_experience"]) == [
        ("EN", 4000.0, 1), ("MI", 86.67, 3), ("SE", 85.0, 4)]
    assert _rounded(out["salary_trends_over_years"]) == [(2022, 86.67, 3), (2023, 2040.0, 2), (2025, 50.0, 1)]
    assert _rounded(out["avg_salary_by_company_size"]) == [
        ("S", 4000.0, 1), ("L", 78.0, 5), ("M", 78.0, 10), (None, 78.0, 5)]
    assert _rounded(out["avg_salary_by_remote_ratio"]) == [
        (50, 4000.0, 1), (0, 78.0, 10), (100, 78.0, 5), (None, 78.0, 5)]


def test_all_null_salaries_give_null_mean(spark):
    rows = [("2022", "SE", "FT", "A", None, "USD", None, "US", "0", "US", "M"),
            ("2022", "SE", "FT", "A", "n/a", "USD", None, "US", "50", "US", "M")]
    salaries, jobs, employees = _silver(spark, rows)
    out = marts.build_marts(salaries, jobs, employees)
    assert out["avg_salary_by_company_size"].collect() == [("M", None, 0)]
    assert out["avg_salary_by_job_title"].collect() == [("A", None)]


_values = st.sampled_from(["A", "B", "C", None])
_row = st.tuples(
    st.sampled_from(["2021", "2022", None]), _values, _values, st.sampled_from(["T1", "T2", "T3", None]),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=10**6).map(str)),
    st.just("USD"), st.just("1"), st.sampled_from(["US", "DE", "NA", None]),
    st.sampled_from(["0", "50", "100.0", None]), _values, _values,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_row, min_size=0, max_size=25))
def test_eager_equals_plain_join(spark, rows):
    salaries, jobs, employees = _silver(spark, rows)
    eager = marts.build_marts(salaries, jobs, employees, eager=True)
    plain = marts.build_marts(salaries, jobs, employees, eager=False)
    for name in eager:
        a = sorted(_rounded(eager[name]), key=repr)
        b = sorted(_rounded(plain[name]), key=repr)
        assert a == b, name


def test_marts_from_rollup_equal_marts_from_rows(spark):
    from tests.conftest import data_root
    from wagelake.plans import inputs

    typed = inputs.typed_history(spark, str(data_root() / "odd"))
    salaries, jobs, employees = fact_salaries(typed), dim_jobs(typed), dim_employees(typed)
    from_rows = marts.build_marts(salaries, jobs, employees)
    from_rollup = marts.build_marts(marts.salary_rollup(salaries), jobs, employees)
    for name in from_rows:
        assert _rounded(from_rows[name]) == _rounded(from_rollup[name]), name

"""Profiles from one table of counts against the jobs that compute each profile by itself."""

import pytest

from attrition.operators.table_profile import TableProfile
from attrition.plans import customer
from tests.compare import rows_of
from tests.conftest import data_root

PAIRS = {
    "missing": customer.missing_profile,
    "blanks": customer.blank_strings,
    "describe": customer.numeric_describe,
    "skewness": customer.skewness_profile,
    "histogram": customer.numeric_histogram,
    "boxplot": customer.boxplot_by_label,
    "categories": customer.categorical_summary,
    "category_by_label": customer.category_by_label,
    "class_balance": customer.class_balance,
    "summary": customer.dataset_summary,
}


@pytest.fixture(scope="module")
def profile(spark, odd_rows):
    return TableProfile(customer.snapshot(spark, odd_rows))


@pytest.fixture(scope="module")
def odd_rows():
    return f"{data_root()}/odd"


@pytest.mark.parametrize("name", PAIRS)
def test_profile_equals_its_own_job(spark, odd_rows, profile, name):
    got = getattr(profile, name)()
    expected = PAIRS[name](spark, odd_rows).select(*got.columns)
    assert rows_of(map(tuple, got.collect())) == rows_of(map(tuple, expected.collect()))


def test_report_carries_the_profiles(spark, odd_rows):
    report = {(r.section, r.column_name, r.metric): r for r in customer.eda_profile_report(spark, odd_rows).collect()}
    describe = {r.column_name: r for r in customer.numeric_describe(spark, odd_rows).collect()}
    assert all(report["describe", c, "q50"].value == r.q50 for c, r in describe.items())
    pair = customer.correlation_matrix(spark, odd_rows).first()
    assert report["correlation", f"{pair.col_a}:{pair.col_b}", "corr"].value == pytest.approx(pair.corr)
    assert report["checklist", "encoding:customerID", "finding"].text.endswith("drop")


def test_an_empty_table_has_a_profile(spark, odd_rows):
    empty = TableProfile(customer.snapshot(spark, odd_rows).limit(0))
    assert empty.summary().first()["n_rows"] == 0
    assert {r["null_count"] for r in empty.missing().collect()} == {0} and empty.histogram().count() == 0

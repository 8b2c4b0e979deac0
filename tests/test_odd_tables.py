"""Every job with reference SQL agrees with it on the small tables with nulls and repeats."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql
from tests.test_market_oracle import CASES as MARKET_CASES
from tests.test_route_search_oracle import CASES as ROUTE_CASES

ALL_CASES = {**ROUTE_CASES, **MARKET_CASES}


@pytest.fixture(scope="module")
def odd() -> str:
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.mark.parametrize("name", sorted(ALL_CASES))
def test_odd_tables_match_reference_sql(spark, odd, name):
    job, statement = ALL_CASES[name]
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_sql(odd, statement))

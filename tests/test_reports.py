"""Jobs that take a schema or a map of aggregates, on small rows made up for the tests."""

from __future__ import annotations

import pytest

from tidemark.plans import products


def test_category_report_refuses_unknown_columns_and_functions(spark, sf001):
    for summary in ({"Colour": "count"}, {"Color": "first"}):
        with pytest.raises(ValueError):
            products.category_report(spark, sf001, summary=summary)

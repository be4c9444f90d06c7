"""Every query that has reference SQL matches it on the sf0.01 and odd tables."""

import os

import pytest

from infra_analytics.plans import reports
from infra_analytics.plans.oracles import ORACLE_SQL
from tests.compare import diff

NAMES = sorted(n for n in ORACLE_SQL if hasattr(reports, n))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, name, dataset):
    tables = os.path.join(data_root, dataset)
    report = diff(getattr(reports, name)(spark, tables), tables, ORACLE_SQL[name])
    assert report == "", f"{name} on {dataset}: {report}"

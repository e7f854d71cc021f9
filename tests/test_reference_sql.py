"""Every job that has reference SQL returns exactly the SQL's rows.

Runs on sf0.01 and on the odd tables (nulls, repeated rows, repeated keys).
"""

import os

import pytest

from stokehold.plans import collections, collections_sql, troubleshooting, troubleshooting_sql
from tests.oracle import assert_same

CASES = ([(troubleshooting, name, sql) for name, sql in troubleshooting_sql.ORACLES.items()]
         + [(collections, name, sql) for name, sql in collections_sql.ORACLES.items()])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, dataset, module, name, sql):
    folder = os.path.join(data_root, dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"{dataset} is not under TEST_DATA_DIR")
    assert_same(getattr(module, name)(spark, folder), folder, sql)

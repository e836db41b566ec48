"""Every query that has a DuckDB statement of its result, against that statement."""

from __future__ import annotations

import pytest

from runway.queries import connections, flights, history, network, quality, trends, warehouse
from tests.oracle import assert_same, duck

PAIRS = [(module, name.removesuffix("_SQL").lower()) for module in (connections, flights, history, network, quality, trends, warehouse)
         for name in sorted(vars(module))
         if name.endswith("_SQL") and getattr(vars(module).get(name.removesuffix("_SQL").lower()), "__module__", "")
         == module.__name__]


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize("module, name", PAIRS, ids=[name for _, name in PAIRS])
def test_matches_sql(spark, mid_dir, con, module, name):
    assert_same(getattr(module, name)(spark, mid_dir), con, getattr(module, name.upper() + "_SQL"))

"""Each query with reference SQL returns the rows that SQL states, on the smallest
tables and on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from candlewick.plans import history, loads, prices, reference_sql, sessions, vendor
from candlewick.streaming import jobs as streams
from helpers import as_multiset, duckdb_over

MODULES = [prices, history, loads, vendor, sessions, streams]


def query_function(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


NAMES = [n for n in reference_sql.available() if query_function(n) is not None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}" if folder != "odd" else f"{data_root}/odd"
    got = query_function(name)(spark, tables_dir)
    columns = got.columns
    relation = duckdb_over(tables_dir).sql(reference_sql.text(name))
    index = {c: i for i, c in enumerate(relation.columns)}
    expected = [{c: row[index[c]] for c in columns} for row in relation.fetchall()]
    assert as_multiset(got.collect(), columns) == as_multiset(expected, columns)

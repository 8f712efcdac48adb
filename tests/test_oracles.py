"""Every query with a SQL statement of its answer is compared with DuckDB
running that SQL over the same Parquet tables, on the regular tables and on
the small copy with nulls, repeated rows and repeated keys."""

import importlib
import os

import pytest

from tests.sql_compare import compare

MODULES = [
    "tripforge.plans.green_profile",
    "tripforge.plans.green_repairs",
    "tripforge.plans.warehouse_questions",
    "tripforge.plans.dashboard",
    "tripforge.plans.yellow_questions",
    "tripforge.plans.yellow_job",
    "tripforge.plans.green_job",
    "tripforge.plans.csv_exchange",
    "tripforge.plans.all_trips",
    "tripforge.plans.yellow_revenue",
    "tripforge.plans.green_audit",
    "tripforge.plans.month_answers",
    "tripforge.streaming.yellow_stream",
]


def _cases():
    out = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if not attr.endswith("_SQL"):
                continue
            fn = getattr(module, attr[: -len("_SQL")].lower(), None)
            if callable(fn):
                out.append(pytest.param(fn, getattr(module, attr), id=f"{name.rsplit('.', 1)[1]}.{fn.__name__}"))
    return out


CASES = _cases()


def test_cases_found():
    assert len(CASES) >= 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES)
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    compare(query(spark, data_dir), sql, data_dir)

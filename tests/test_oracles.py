"""Every query with equivalent SQL (a ``<NAME>_SQL`` constant beside ``<name>``) must match DuckDB."""

import importlib
import pkgutil

import pytest

import kiln.plans
from tests.oracle import assert_same


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(kiln.plans.__path__):
        m = importlib.import_module(f"kiln.plans.{mod.name}")
        for attr in dir(m):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(m, attr[:-4].lower(), None)
                if callable(fn):
                    out.append((f"{mod.name}.{fn.__name__}", fn, getattr(m, attr)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_equivalent_sql(spark, small, name, fn, sql):
    assert_same(fn(spark, small), small, sql)

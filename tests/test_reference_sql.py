"""Every query with reference SQL equals it (DuckDB over the same parquet tables)."""

import importlib
import os

import pytest

import oracle

MODULES = ["tiers", "cascade", "rules", "explore", "holdout", "features", "proximity", "variants", "ingest",
           "season", "destination_map", "sessions"]


def cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tiercast.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append((m, name))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", cases())
def test_matches_reference_sql(spark, data_root, folder, module, name):
    mod = importlib.import_module(f"tiercast.plans.{module}")
    data_dir = os.path.join(data_root, folder)
    df = getattr(mod, name)(spark, data_dir)
    assert oracle.compare(df, getattr(mod, name.upper() + "_SQL"), data_dir) is None

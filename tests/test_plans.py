"""Physical plans: pruning and pushdown reach the scan, no Python runs per row."""

import contextlib
import datetime as dt
import io
import os

import pytest
from barlake.operators.latest import latest_bar_per_symbol
from barlake.operators.summary import symbol_summary
from barlake.schemas import SILVER
from barlake.sources.tables import read_table
from tests.conftest import data_root


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


def test_summary_reads_only_needed_columns(spark, tables):
    plan = _plan(symbol_summary(read_table(spark, tables, "silver_ticks")))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "open" not in schema and "event_timestamp" not in schema


@pytest.mark.parametrize(
    "build",
    [
        lambda s, t: latest_bar_per_symbol(read_table(s, t, "bar_history")),
    ],
)
def test_no_python_in_the_plan(spark, tables, build):
    plan = _plan(build(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan

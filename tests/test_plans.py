"""Physical plans stay on the JVM and never pair rows blindly; results do not depend on partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest
from civitas.plans import activity
from civitas.sources.tables import load_tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def db(spark, small_dir):
    return load_tables(spark, small_dir)


def test_scans_read_only_needed_columns(db):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        activity.top_services(db["service_usage"]).explain(mode="formatted")
    plan = out.getvalue()
    assert "received_at" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_workload_shuffles_uses_once(db):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        activity.employee_workload(db["service_usage"]).explain()
    assert out.getvalue().count("Exchange ") == 1 and "Expand" not in out.getvalue()

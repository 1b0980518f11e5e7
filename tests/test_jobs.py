"""End-to-end job tests: compare with reference SQL on edge-case data, and run on empty input."""

import importlib
import inspect
import pkgutil

import pytest

from rehearsal import plans
from tests.support import assert_matches_sql


def _discover_jobs():
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)} - {
        "defaults"
    }
    modules = {
        name: importlib.import_module(f"{plans.__name__}.{name}")
        for name in sorted(module_names)
    }
    for module_name, module in modules.items():
        for name, job in inspect.getmembers(module, inspect.isfunction):
            is_local_and_public = (
                job.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_and_public and "data_dir" in inspect.signature(job).parameters:
                yield name, job, getattr(
                    modules.get(f"{module_name}_sql"), name.upper(), None
                )


JOBS = list(_discover_jobs())


@pytest.mark.parametrize(
    ("job", "sql"), [pytest.param(job, sql, id=name) for name, job, sql in JOBS if sql]
)
def test_job_matches_reference_sql(spark, awkward_dir, job, sql):
    assert assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql) > 0


@pytest.mark.parametrize("job", [pytest.param(job, id=name) for name, job, _ in JOBS])
def test_job_returns_empty_result_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

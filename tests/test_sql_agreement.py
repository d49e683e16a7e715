"""Every job whose result SQL can state returns exactly the rows that DuckDB finds."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from ordermill import snapshot
from ordermill.cli import find_jobs
from tests.support import to_multiset, physical_plan, run_sql

# The session and the source folder of each scenario.
SCENARIOS = {
    "sample": ("spark", "small_source"),
    "odd": ("cluster", "odd_source"),
    "empty": ("spark", "empty_source"),
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


JOBS = {name: job for name, job in find_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def outcomes(request):
    """Runs the selected jobs several at a time, since small tables leave most cores idle."""

    def run(job, session, source):
        result = getattr(snapshot, job.__name__, job)(session, source)
        return dict(result.dtypes), physical_plan(result), to_multiset(result)

    selected = [
        (item.callspec.params["name"], item.callspec.params["scenario"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, case): pool.submit(
            run, JOBS[name], *map(request.getfixturevalue, SCENARIOS[case])
        )
        for name, case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("scenario", SCENARIOS)
@pytest.mark.parametrize("name", JOBS)
def test_job_agrees_with_its_sql(request, outcomes, name, scenario):
    columns, plan, rows = outcomes[name, scenario].result()
    source = request.getfixturevalue(SCENARIOS[scenario][1])
    expected_columns, expected_rows = run_sql(source, get_reference_sql(JOBS[name]))

    assert list(columns) == expected_columns
    assert not {"void", "float"} & set(columns.values())
    assert (
        columns == outcomes.get((name, "sample"), outcomes[name, scenario]).result()[0]
    )
    assert rows == to_multiset(expected_rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if scenario == "odd":
        assert rows, "the odd tables should give every job something to return"


def test_only_estimates_and_models_have_no_sql():
    # These two take a migrated database, and are compared through the jobs that migrate first.
    compared = {*JOBS, "define_report_views", "validate_database"}
    modules = {
        job.__module__ for name, job in find_jobs().items() if name not in compared
    }
    assert all(
        ".models." in module or module.endswith(".estimates") for module in modules
    )

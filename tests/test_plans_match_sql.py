"""Check each analysis that has reference SQL against it, on tables with edge-case rows added."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_same_rows, rows_of, run_sql

MODULES = (
    "ingestion terms term_jobs features moderation sentiment stores streams".split()
)


def iter_analyses_with_sql():
    for module_name in MODULES:
        plans = import_module(f"starsift.plans.{module_name}")
        statements = vars(import_module(f"starsift.plans.{module_name}_sql"))
        for name, analysis in vars(plans).items():
            if getattr(
                analysis, "__module__", None
            ) == plans.__name__ and not name.startswith("_"):
                if name.upper() in statements:
                    yield pytest.param(analysis, statements[name.upper()], id=name)


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Run the selected analyses concurrently, since each one leaves most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            analysis: pool.submit(lambda fn: fn(spark, awkward_dir).toArrow(), analysis)
            for analysis in (item.callspec.params["analysis"] for item in selected)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("analysis, sql", list(iter_analyses_with_sql()))
def test_analysis_matches_reference_sql(results, awkward_dir, analysis, sql):
    expected = run_sql(sql, awkward_dir)
    actual = results[analysis].result()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(rows_of(actual), rows_of(expected))

"""Test that each named query with a SQL equivalent returns the same columns and rows as the SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tickmart.plans import catalog

QUERIES = catalog.discover_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Run the selected comparisons concurrently, since each is mostly idle on small tables."""

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), catalog.get_query_sql(name), odd_dir
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if catalog.has_sql(name)])
def test_query_matches_its_sql(comparisons, name):
    comparisons[name].result()


def test_every_query_has_docstring_and_readme_entry():
    readme = Path(catalog.__file__).with_name("README.md").read_text(encoding="utf-8")
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []

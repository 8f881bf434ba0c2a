from collections.abc import Callable, Iterable, Mapping

import pytest

from recordmill.sources.deliveries import RawTable
from recordmill.sources.raw_tables import LANDED_FILES
from tests.support import add_rows, make_landed_rows, to_sorted_tuples


@pytest.fixture
def given(tmp_path) -> Callable[[RawTable, Iterable[Mapping]], str]:
    return lambda table, rows: add_rows(tmp_path, table, rows)


@pytest.fixture
def given_files(given) -> Callable[[Mapping[str, str]], str]:
    return lambda contents_by_path: given(
        LANDED_FILES, make_landed_rows(contents_by_path)
    )


@pytest.fixture
def result(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Run a job on the test input and return its rows as sorted tuples, optionally selecting space-separated `columns`."""
    return lambda job, columns="", **options: to_sorted_tuples(
        job(spark, str(tmp_path), **options), *columns.split()
    )

"""Run slow parametrized test cases concurrently, since small Spark jobs mostly wait for the scheduler."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

THREADS = 5


@contextmanager
def cases_in_background(
    request: pytest.FixtureRequest, test_name: str, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Submit ``check`` to a thread pool for each selected test case; yield a function that waits for a given case."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == test_name
    ]
    pool = ThreadPoolExecutor(THREADS)
    futures: dict[frozenset, Future] = {
        frozenset(case.items()): pool.submit(check, **case) for case in cases
    }
    try:
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)

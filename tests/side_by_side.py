"""Pytest plugin that runs a module's tests marked ``side_by_side`` concurrently.

Spark jobs on small tables leave most cores idle, so this greatly reduces the suite's runtime.
Marked tests may use parametrization, ``tmp_path`` and module- or session-scoped fixtures.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest

_FUTURE_STASH_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="module", autouse=True)
def run_marked_tests(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
):
    def resolve_argument(test: pytest.Function, name: str):
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        return (
            tmp_path_factory.mktemp("t")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    with ThreadPoolExecutor(6) as pool:
        for test in request.session.items:
            if test.module is request.module and test.get_closest_marker(
                "side_by_side"
            ):
                param_names = inspect.signature(test.function).parameters
                # A fixture that skips here will skip again during the test's normal setup.
                with suppress(pytest.skip.Exception):
                    arguments = [resolve_argument(test, name) for name in param_names]
                    test.stash[_FUTURE_STASH_KEY] = pool.submit(
                        test.function, *arguments
                    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the stored outcome of a test that has already run instead of rerunning it."""
    if _FUTURE_STASH_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_STASH_KEY].result()
    return True

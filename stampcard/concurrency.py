"""Submit independent Spark jobs concurrently so that small jobs do not leave cores idle."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8


class StepsFailedError(RuntimeError):
    """Raised when any step fails. ``errors`` and ``results`` hold the outcomes by step name."""

    def __init__(
        self, errors: Mapping[str, BaseException], results: Mapping[str, object]
    ):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)
        self.results = dict(results)


@contextmanager
def started(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> Iterator[list[Future[Result]]]:
    """Submit all steps to a thread pool and yield their futures. Wait for completion on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        yield [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run all steps to completion and return results by name, or raise ``StepsFailedError``."""
    with started(spark, steps.values()) as futures:
        completed = dict(zip(steps, futures, strict=True))
    errors = {
        name: future.exception()
        for name, future in completed.items()
        if future.exception()
    }
    results = {
        name: future.result()
        for name, future in completed.items()
        if name not in errors
    }
    if errors:
        raise StepsFailedError(errors, results) from next(iter(errors.values()))
    return results

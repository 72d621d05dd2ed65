"""Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""

import operator
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8

_concurrent_steps: ContextVar[int] = ContextVar("steps_at_once", default=1)


def get_concurrent_steps() -> int:
    """Return how many steps may be running concurrently on the driver, including the caller."""
    return _concurrent_steps.get()


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them.
    If a call fails, its exception is raised after all other calls have finished.
    """
    items, context = list(items), copy_context()
    context.run(
        _concurrent_steps.set, get_concurrent_steps() * min(len(items), MAX_THREADS)
    )
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(
                context.copy().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently, with the semantics of ``map_concurrently``."""
    return map_concurrently(spark, operator.call, funcs)

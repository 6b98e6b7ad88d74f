"""Run independent Spark jobs concurrently, so small jobs use capacity left idle by large ones."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``job`` concurrently for each name and return the results by name.

    Waits for all jobs before raising the first failure, so no write is still in flight when the
    caller retries.
    """
    names = list(names)
    if len(names) < 2:
        return {name: job(name) for name in names}
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}

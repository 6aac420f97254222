"""Helpers for running independent Spark jobs concurrently and retrying failed steps."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    task: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> dict[Item, Result]:
    """Run ``task`` on every item concurrently, so that small tables don't leave the cluster idle.

    Waits for all tasks to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(task), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed step, and the delay between attempts."""

    times: int = 1
    delay_seconds: float = 300

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        for _ in range(self.times):
            try:
                return step()
            except Exception:
                log.warning(
                    "%s failed; trying again in %s s",
                    name,
                    self.delay_seconds,
                    exc_info=True,
                )
                time.sleep(self.delay_seconds)
        return step()


NO_RETRY = RetryPolicy(times=0)

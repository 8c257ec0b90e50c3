"""Submitting independent Spark jobs at the same time from one session.

Building the six dimensions, or writing the tables of one stage, are separate
Spark jobs that do not depend on each other. Started one after another, each
job's last tasks leave most executors idle; started together from a few
driver threads, Spark's scheduler interleaves their tasks. The first failure
is raised after the started jobs finish, so a stage still stops before the
next one begins.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Independent jobs submitted together; the cluster's scheduler does the rest.
DEFAULT_JOBS = 8


def run_together(tasks: dict[str, Callable[[], T]], max_jobs: int = DEFAULT_JOBS) -> dict[str, T]:
    """Run every callable of ``tasks`` (each submitting Spark jobs); results by the same keys."""
    if max_jobs <= 1 or len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        errors = [f.exception() for f in futures.values()]
    first = next((e for e in errors if e is not None), None)
    if first is not None:
        raise first
    return {name: f.result() for name, f in futures.items()}

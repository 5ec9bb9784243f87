"""Run independent Spark jobs of one application at the same time.

Writes to different targets share no data, so they can be submitted from
separate driver threads; the scheduler interleaves their tasks and the
cluster stays busy while one job waits on a small stage.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

DEFAULT_PARALLEL_JOBS = 4


def run_all(steps: list[Callable[[], object]], parallel_jobs: int | None = None) -> list[object]:
    """Run each step (a function submitting Spark jobs) and return their results in order.

    The first failure is re-raised after all steps have finished, so a
    failed run never leaves other writes half-submitted.
    """
    parallel_jobs = parallel_jobs or DEFAULT_PARALLEL_JOBS
    if len(steps) <= 1 or parallel_jobs <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(parallel_jobs, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]

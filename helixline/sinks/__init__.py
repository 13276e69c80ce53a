"""Writers: versioned upserts, partition overwrites, sorted bulk loads and text exports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


def write_concurrently(*writes) -> None:
    """Run independent writes (callables) as concurrent Spark jobs from driver threads.

    Each write is its own job; submitting them together lets them share the executors
    instead of queueing. The first failure is raised once all writes have ended.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = [pool.submit(write) for write in writes]
    for future in futures:
        future.result()

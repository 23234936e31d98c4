"""Lease-based lock that prevents concurrent refreshes."""

import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from policyloom.errors import ConcurrentWriteError
from policyloom.sources.files import FileStore


@contextmanager
def writer_lock(spark: SparkSession, folder: str, lease: timedelta) -> Iterator[None]:
    """Acquire a lock in `folder`, or raise `ConcurrentWriteError` if another run holds one.

    The lock is a marker with its expiry time in its name, so a killed application blocks other runs
    for at most `lease`. It only avoids duplicate model calls; table writes are safe without it.
    """
    store = FileStore(spark, folder)
    with store.temporary_marker(
        folder, f"lock-until-{int(time.time() + lease.total_seconds())}"
    ) as own_marker:
        for name in store.names(folder):
            lock_match = re.match(r"lock-until-(\d+)", name)
            if lock_match and name != own_marker and int(lock_match[1]) > time.time():
                raise ConcurrentWriteError(
                    f"Another run holds the lock {folder}/{name}"
                )
        yield

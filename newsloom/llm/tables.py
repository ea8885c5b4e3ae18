"""Intermediate tables and size-checked broadcasts of the document jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.session import run_dir

#: Largest number of narrow rows (a few numbers each) sent to every executor.
BROADCAST_ROWS = 500_000


_watchers: list[list[str]] = []


@contextmanager
def tables_made() -> Iterator[list[str]]:
    """Collects the folders that :func:`stored` makes meanwhile."""
    made: list[str] = []
    _watchers.append(made)
    try:
        yield made
    finally:
        _watchers.pop()


def remove_tables(spark: SparkSession, made: list[str]) -> None:
    """Remove work tables collected by :func:`tables_made`, once nothing reads them any more."""
    for folder in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    made.clear()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the cluster's shared work folder and read it back.

    What follows starts from files that every executor sees, so a lost
    executor costs only the tasks that it ran.
    """
    path = run_dir(frame.sparkSession, name)
    for made in _watchers:
        made.append(path)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``frame`` with a broadcast hint if it has at most ``rows`` rows, else for a shuffle."""
    return F.broadcast(frame) if frame.count() <= rows else frame.hint("merge")

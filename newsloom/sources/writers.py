"""Writers: table snapshots, run-partitioned exports and message sinks.

Connectors are Spark data sources chosen by ``fmt`` and ``options``: Parquet
or JSON folders, ``kafka`` for the outgoing topic, or any document-store
connector on the classpath. Writes go through Spark's commit protocol, so a
failed task or a lost executor never leaves a half-written table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str | None, fmt: str = "parquet", mode: str = "overwrite",
                options: dict | None = None, partition_by: list[str] | None = None) -> None:
    """Write a whole table; with ``mode='overwrite'`` earlier contents are replaced."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is None:
        writer.save()
    else:
        writer.save(path)


def write_run_partition(df: DataFrame, path: str, run_col: str = "run",
                        fmt: str = "parquet", options: dict | None = None) -> None:
    """Write ``df`` into ``path`` partitioned by ``run_col``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite)."""
    opts = {"partitionOverwriteMode": "dynamic", **(options or {})}
    write_table(df, path, fmt, "overwrite", opts, [run_col])


def publish_messages(messages: DataFrame, run: int, fmt: str = "json", path: str | None = None,
                     options: dict | None = None) -> None:
    """Send the ``(key, value)`` messages of one run to a topic or a folder.

    With ``fmt='kafka'`` pass ``{"kafka.bootstrap.servers": ..., "topic": ...}``
    and no path; delivery is at least once, keyed by anchor id. In a folder
    each run has a partition of its own, so a repeated run sends nothing twice.
    """
    sent = messages.select("key", "value")
    if fmt == "kafka":
        sent.write.format(fmt).options(**(options or {})).save()
    else:
        write_run_partition(sent.withColumn("run", F.lit(run)), path, fmt=fmt, options=options)

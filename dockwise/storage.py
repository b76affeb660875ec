"""Where jobs put the tables and progress files they write.

Jobs that materialise data (ingest, deduplication, streams, iterative graph
algorithms) write under the folder named by ``spark.checkpoint.dir``, which
on a cluster is shared storage every executor can reach.  When the setting
is absent and Spark runs in local mode (tests, notebooks), a private folder
is created once per session and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Folders that write_table made inside the innermost keep_last_table.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "reachable from every executor"
        )
    local = tempfile.mkdtemp(prefix="dockwise-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint ``df`` to the checkpoint folder (reliable storage) and return the re-read frame.

    Used where a result feeds several later steps or an iteration: the
    lineage is cut, so a lost executor recomputes from the checkpoint rather
    than from the start, and the data is computed once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df, name: str, folders_by: Sequence[str] = ()):
    """Write ``df`` as Parquet under the checkpoint folder and return the table read back.

    For results that several later steps read: columnar, compressed, and with
    known sizes for the optimizer.  Rows that differ in ``folders_by`` lie in
    folders of their own, so steps that want some of them read no others.  The
    files stay until the checkpoint folder is cleared, or until
    :func:`keep_last_table` removes them.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    if (made := _made.get()) is not None:
        made.append(path)
    (df.write.partitionBy(*folders_by) if folders_by else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def keep_last_table(spark: SparkSession) -> Iterator[None]:
    """Of the tables that :func:`write_table` writes inside, only the last stays; if the work fails, none does.

    For jobs in steps, where the last table is the whole result and nothing
    reads the others afterwards.  Can be nested: what an inner step keeps is
    one of the outer one's tables.  Only folders made inside are removed.
    """
    outer, made, kept = _made.get(), [], 0
    token = _made.set(made)
    try:
        yield
        kept = 1
    finally:
        _made.reset(token)
        if outer is not None:
            outer.extend(made[len(made) - kept:])
        for folder in made[:len(made) - kept]:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

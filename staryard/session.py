"""Session helpers: a tuned local session and the shared scratch folder.

Jobs that store tables between steps (facts, raw tables, CSV snapshots) need a folder
that every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; this module reads it from the session and never falls back to
a machine-local temporary folder.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and partition counts
# at run time, and its skew handling splits the partitions of hot keys (a hub airport,
# a corporate account) in the fact-to-dimension joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Tasks that sort or compare whole rows, for each task that reads them: in memory a row takes
# many times its size in a column file.
TASKS_PER_READ = 8

# A task that reads a large table may read millions of rows, so their number counts as well.
ROWS_PER_TASK = 100_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "staryard",
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or get) a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the session has none configured.
    ``driver_memory`` matters in local mode, where the driver JVM runs every task; it only
    takes effect when this call starts the JVM.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints, from the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and required:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return root


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/staryard-{label}-{uuid.uuid4().hex[:12]}"


def tasks_for(source: DataFrame) -> int:
    """How many tasks to deal the rows of a stored table over, so that a task's share stays small as it grows."""
    return max(int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_READ * source.rdd.getNumPartitions(),
               source.count() // ROWS_PER_TASK)


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_freeing, _freeing_lock = [], threading.Lock()


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query run within as soon as it ends.

    Spark otherwise keeps them until the driver happens to collect garbage, so those of all
    steps of a job pile up. The session's own setting is back once no thread is within.
    """
    with _freeing_lock:
        _freeing.append(_freeing[0] if _freeing else spark.conf.get(_FREE_SHUFFLES, "false"))
        spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _freeing_lock:
            before = _freeing.pop()
            if not _freeing:
                spark.conf.set(_FREE_SHUFFLES, before)


def run_concurrently(tasks: Mapping[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run independent Spark jobs from several driver threads and wait for all of them.

    Small tables then share the cluster instead of running one after another. The first
    failure is raised once every task has finished, so a step fails as a whole.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        results, errors = {}, []
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as err:
                errors.append((name, err))
    if errors:
        name, err = errors[0]
        raise RuntimeError(f"{len(errors)} task(s) failed; first: {name}: {err}") from err
    return results

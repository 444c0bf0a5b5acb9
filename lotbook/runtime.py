"""Spark runtime utilities: session configuration, checkpointing and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from lotbook.sources.files import resolve_hadoop_path

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_GROUP_ROWS = "spark.lotbook.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.lotbook.maxBroadcastBytes"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Tables have only one or two directories per month, too few to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # One posting run compiles a few hundred classes, exceeding the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of previous config values, one for each active ``releasing_shuffles`` context.
_settings_to_restore: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()

# Checkpoint directories created by ``stage`` in the innermost ``temporary_stages`` context, if any.
_staged_folders: ContextVar[list[str] | None] = ContextVar(
    "staged_folders", default=None
)


def session_builder(app_name: str = "lotbook") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which do not affect results."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task may process; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "4000000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for dimension tables, in bytes of serialized JSON."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(256 << 20)))


def _shared_staging_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotbook-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_shared_staging_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up a query's shuffle files as soon as it ends rather than at garbage collection.

    Safe to use from concurrent threads; the last to exit restores the session's original setting.
    """
    with _settings_lock:
        _settings_to_restore.setdefault(spark, []).append(
            spark.conf.get(_RELEASE_SHUFFLES)
        )
        spark.conf.set(_RELEASE_SHUFFLES, True)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_RELEASE_SHUFFLES, _settings_to_restore[spark].pop())
            if not _settings_to_restore[spark]:
                del _settings_to_restore[spark]


def stage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_shared_staging_folder(df.sparkSession))
    with releasing_shuffles(df.sparkSession):
        # A DataFrame captures the shuffle cleanup setting at creation, so create a new one here.
        staged = df.select("*").checkpoint()
    if (tracked_dirs := _staged_folders.get()) is not None:
        tracked_dirs.append(staged._jdf.logicalPlan().rdd().getCheckpointFile().get())
    return staged


@contextmanager
def _track_stages(folders: list[str] | None) -> Iterator[None]:
    token = _staged_folders.set(folders)
    try:
        yield
    finally:
        _staged_folders.reset(token)


@contextmanager
def temporary_stages(
    spark: SparkSession, *kept_after: type[Exception]
) -> Iterator[None]:
    """Delete the checkpoints staged in this block on exit; nothing used later may depend on them.

    Cleanup is skipped for the exceptions in ``kept_after``, which carry rows for callers to inspect.
    """
    checkpoint_dirs: list[str] = []
    try:
        with _track_stages(checkpoint_dirs):
            yield
    except kept_after:
        checkpoint_dirs.clear()
        raise
    finally:
        for checkpoint_dir in checkpoint_dirs:
            fs, path = resolve_hadoop_path(spark, checkpoint_dir)
            fs.delete(path, True)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``compute``, then delete its intermediate checkpoints."""
    outer_dirs = _staged_folders.get()
    with temporary_stages(spark):
        df = compute()
        with _track_stages(outer_dirs):
            return stage(df)


def persistent_stages() -> AbstractContextManager[None]:
    """Exclude this block's checkpoints from cleanup by an enclosing ``temporary_stages``."""
    return _track_stages(None)


def stage_with_metric(df: DataFrame, metric_expr: str) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and evaluate the SQL aggregate ``metric_expr`` in the same pass."""
    observation = Observation()
    staged = stage(df.observe(observation, expr(f"{metric_expr} AS measure")))
    return staged, observation.get["measure"] or 0


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], T], max_workers: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently (all at once by default), keeping result order."""
    with ThreadPoolExecutor(max_workers=max_workers or len(actions) or 1) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


class once(Generic[T]):
    """Like ``functools.cached_property``, but locked so concurrent threads compute it only once."""

    def __init__(self, compute: Callable[[Any], T]):
        self._compute = compute
        self.__doc__ = compute.__doc__

    def __get__(self, instance: Any, owner: type | None = None) -> T:
        if instance is None:
            return self
        name, cache = self._compute.__qualname__, vars(instance)
        with cache.setdefault(f"{name}.lock", threading.Lock()):
            if name not in cache:
                cache[name] = self._compute(instance)
        return cache[name]

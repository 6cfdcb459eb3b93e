"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripforge.sources.storage import own_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_settings_lock = threading.Lock()
_setting_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the Spark context.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripforge-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates lineage in a way that survives executor loss and gives downstream query plans
    accurate size statistics.
    """
    return _write_and_read_back(rows, new_work_path(rows.sparkSession, purpose))


class ScratchTables:
    """Intermediate tables of a multi-step job; see ``scratch_tables``.

    A step's shuffle files are not needed once its table is written, so Spark is configured to
    delete them immediately. The job then needs disk space only for its largest shuffle, rather
    than for all shuffles combined.
    """

    def __init__(self, scratch_dir: str, purpose: str):
        self._folder = scratch_dir
        self._purpose = purpose

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` until the job ends. ``options`` are passed to the Parquet writer."""
        with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            return _write_and_read_back(
                rows, f"{self._folder}/{uuid.uuid4().hex}", **options
            )

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for use after the job has ended."""
        with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            return materialize(rows, self._purpose)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[ScratchTables]:
    """Yield ``ScratchTables`` backed by a new directory that is deleted on exit."""
    with own_folder(
        spark, get_checkpoint_dir(spark), f"{purpose}-steps"
    ) as scratch_dir:
        yield ScratchTables(scratch_dir, purpose)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting, restoring it when the last context that overrides it exits."""
    with _settings_lock:
        ref_count, original = _setting_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name),
        )
        _setting_overrides[spark, name] = ref_count + 1, original
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, original = _setting_overrides.pop((spark, name))
            if ref_count > 1:
                _setting_overrides[spark, name] = ref_count - 1, original
            else:
                spark.conf.set(name, original)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""The few file-system calls the jobs need, on any storage that Spark can reach."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def exists(spark: SparkSession, location: str) -> bool:
    """Whether there is a file or folder at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """The sorted names of the files and folders that match a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(path) or ()
    )


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """The size of a file, or of everything in a folder."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def move_files(
    spark: SparkSession, names: Sequence[str], source: str, target: str
) -> None:
    """Move the named files from the folder ``source`` to the folder ``target``, overwriting none."""
    file_system, folder = _resolve(spark, target)
    if names:
        file_system.mkdirs(folder)
    for name in names:
        old, new = (
            _resolve(spark, f"{parent}/{name}")[1] for parent in (source, target)
        )
        if file_system.exists(new) or not file_system.rename(old, new):
            raise OSError(f"Could not move {name} from {source} to {target}.")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path that all executors can reach and that lasts as long as the application.

    It lies under ``spark.checkpoint.dir``. Only a session on a single machine may leave that
    unset, and then gets a temporary folder.
    """
    folder = _scratch_scope.get() or _create_application_folder(
        spark.sparkContext, _get_shared_folder(spark)
    )
    return f"{folder}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch tables made in this block when it ends, so that a stream leaves none behind."""
    folder = new_scratch_path(spark, "scope")
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    outer = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(outer)
        file_system.delete(path, True)


def materialize(
    frame: DataFrame, label: str = "step", split_by: str | None = None
) -> DataFrame:
    """Compute ``frame`` once, into a Parquet table in the shared folder, and read it from there.

    The result survives the loss of executors, has no lineage, and has a size that Spark knows
    when it plans joins. A filter on the column ``split_by`` then reads only its own files.
    """
    return _write_and_reload(
        frame, new_scratch_path(frame.sparkSession, label), split_by
    )


@contextmanager
def materialized_briefly(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """As ``materialize``, but this table alone is removed when the block ends."""
    location = new_scratch_path(frame.sparkSession, label)
    file_system, path = _resolve(frame.sparkSession, location)
    try:
        yield _write_and_reload(frame, location)
    finally:
        file_system.delete(path, True)


def materialize_with_metrics(frame: DataFrame, label: str, *aggregates: str) -> tuple:
    """As ``materialize``, followed by the values of ``aggregates``, taken while it is written."""
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS metric_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    stored = materialize(frame.observe(observation, *metrics), label)
    return stored, *(
        observation.get[f"metric_{index}"] for index in range(len(metrics))
    )


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function whose first argument is a DataFrame leave nothing on disk but its stored result.

    The shuffle files of each of its jobs go when that job ends, and its scratch tables when it returns.
    """

    @wraps(step)
    def run(frame: DataFrame, *arguments, **options) -> DataFrame:
        spark = frame.sparkSession
        path = new_scratch_path(spark, step.__name__.strip("_"))
        with scratch_scope(spark), short_lived_shuffles(spark):
            return _write_and_reload(step(frame, *arguments, **options), path)

    return run


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop the shuffle files of each job in this block at once, not at some garbage collection."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if before != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, before)


def _write_and_reload(
    frame: DataFrame, path: str, split_by: str | None = None
) -> DataFrame:
    frame.write.parquet(path, partitionBy=split_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    shared = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not shared:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        shared = f"file://{tempfile.gettempdir()}"
    return shared


@cache
def _create_application_folder(context, shared: str) -> str:
    """Make this application's own folder, which alone is removed when it ends."""
    folder = f"{shared.rstrip('/')}/carsift-{uuid4().hex}"
    file_system, path = _resolve(context, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _resolve(spark, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

"""Spark runtime utilities: shared scratch space, checkpointing and bounded collects."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then uses a folder in its warehouse.
    Either way it is the same in every call and every run, so tables in it can be found again.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/crashlens"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_scratch_folder(
    spark: SparkSession, name: str, same_for: str | None = None
) -> str:
    """Return a scratch path in the shared folder for a job with no output folder.

    The path is unique per call, unless ``same_for`` is given as a key for a deterministic suffix.
    """
    suffix = (
        uuid.uuid4() if same_for is None else uuid.uuid5(uuid.NAMESPACE_URL, same_for)
    )
    return f"{get_shared_folder(spark)}/{name}-{suffix.hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising ``ValueError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return collected


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def compute_num_tasks(
    spark: SparkSession, total_work: int, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count rounded up to a multiple of the core count, or fewer for small inputs."""
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(total_work / max_per_task / num_cores)
    return max(min(num_waves * num_cores, math.ceil(total_work / min_per_task)), 1)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Iterative training leaves executors idle between iterations; concurrent jobs use that capacity.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

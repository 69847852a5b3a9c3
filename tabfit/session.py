"""Helpers for Spark session configuration, shared cluster storage and concurrent actions."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 12

# These settings affect performance only, not results.
PERFORMANCE_SETTINGS = {
    # Whole-stage codegen fuses the encoding of dozens of columns into one Java method. The JIT compiles long
    # methods slowly and skips those above 8000 bytes; past this limit, Spark generates several short ones instead.
    "spark.sql.codegen.hugeMethodLimit": "4500",
    # Categorical columns compress so well that 1 MB of Parquet holds enough rows for one task.
    "spark.sql.files.openCostInBytes": "1m",
}

# Minimum settings for any session: split only the methods that are too large to be JIT-compiled.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Message ids may be retained indefinitely, so streaming state must be able to outgrow the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    **PERFORMANCE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Jobs repeat the same few queries; caching their generated classes avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` overrides or adds to them."""
    builder = SparkSession.builder.appName("tabfit").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the `settings` that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Call `apply_defaults` on entry and unset the applied settings on exit."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the method size limit, if it matches `CODEGEN_SETTINGS`, to avoid slow JIT compilation."""
    overridden_keys = [
        key
        for key, limit in CODEGEN_SETTINGS.items()
        if spark.conf.get(key, None) == limit
    ]
    for key in overridden_keys:
        spark.conf.set(key, PERFORMANCE_SETTINGS[key])
    try:
        yield
    finally:
        for key in overridden_keys:
            spark.conf.set(key, CODEGEN_SETTINGS[key])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session in a single JVM may leave it unset; it then gets a folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tabfit-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder so that its rows survive executor loss unchanged."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

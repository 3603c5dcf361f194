"""Helpers for fault injection and temporary Spark config overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from starmart.storage import files


class InjectedFailure(Exception):
    """Simulated failure that aborts a job mid-run."""


def stop(*args, **kwargs):
    raise InjectedFailure("made-up failure")


# Maps each commit path that should fail to whether its marker is written before the failure.
_planned_failures: dict[str, bool] = {}
_planned_failures_lock = Lock()
_original_write_json = files.write_json


def _write_or_fail(spark: SparkSession, path: str, value: object) -> None:
    marker_flags = [
        write_marker
        for commit_path, write_marker in _planned_failures.copy().items()
        if commit_path in path
    ]
    if all(marker_flags):
        _original_write_json(spark, path, value)
    if marker_flags:
        stop()


@contextmanager
def stopping_at_commit(table: str, number: int, marker_written: bool) -> Iterator[None]:
    """Inject a failure at the given commit and assert that the job raises it.

    The failure occurs after the rows are written, either before or after the commit marker.
    Safe to use concurrently from other threads for different tables.
    """
    commit_path = f"/{table}/_commits/{number:010d}"
    with _planned_failures_lock:
        _planned_failures[commit_path] = marker_written
        files.write_json = _write_or_fail
    try:
        with pytest.raises(
            (InjectedFailure, StreamingQueryException), match="made-up failure"
        ):
            yield
    finally:
        with _planned_failures_lock:
            del _planned_failures[commit_path]
            files.write_json = (
                _write_or_fail if _planned_failures else _original_write_json
            )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each part file under a directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}

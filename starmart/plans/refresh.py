"""The dimension job, the fact job, and the refresh that runs them in sequence.

Each table's commit marker records the id of the run that wrote it. Rerunning with the same id
skips completed tables and writes the rest; a new id overwrites them all.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from starmart.operators.concurrency import run_concurrently
from starmart.operators.mapping import Schema, create_small_df
from starmart.plans import dimensions, star_tables
from starmart.plans.facts import player_stats_table
from starmart.sources.inputs import RawInputs, get_scope
from starmart.storage.warehouse import IncompleteTableError, CommitMarker, Warehouse

log = logging.getLogger(__name__)

TABLE_CHECKS: Schema = {
    "table_name": "string",
    "row_count": "bigint",
    "column_count": "int",
    "passed": "boolean",
}


class MissingInputError(RuntimeError):
    """Raised before any job starts when a required input is missing."""

    def __init__(self, paths: list[str]) -> None:
        super().__init__(f"missing inputs: {', '.join(paths)}")
        self.paths = paths


class JobFailedError(RuntimeError):
    """Raised when a refresh job fails. ``job`` names it and ``__cause__`` holds the error."""

    def __init__(self, job: str) -> None:
        super().__init__(f"the {job} job failed")
        self.job = job


def new_run_id() -> str:
    """Generate a unique run id."""
    return uuid.uuid4().hex


def _write_once(
    warehouse: Warehouse, table: str, build_df: Callable[[], DataFrame], run_id: str
) -> CommitMarker:
    marker = warehouse.stamp(table)
    if marker is None or marker.run_id != run_id:
        marker = warehouse.write(table, build_df(), run_id)
    log.info("%s holds %d rows", table, marker.row_count)
    return marker


def get_dimension_builders(
    inputs: RawInputs, season: str
) -> dict[str, Callable[[], DataFrame]]:
    """Map each of the five dimension table names to a function that builds its DataFrame."""
    scope = inputs.scope
    venues = dimensions.venue_entries(inputs.stadiums, inputs.matches, scope)
    return {
        "venues": lambda: venues.select(*scope, *star_tables.VENUES),
        "points_table": lambda: dimensions.points_table(inputs.points, season, scope),
        "matches": lambda: dimensions.build_match_table(
            inputs.matches, inputs.points, venues, season, scope
        ),
        "deliveries": lambda: dimensions.build_delivery_table(
            inputs.deliveries,
            dimensions.build_match_key_lookup(
                inputs.matches, inputs.points, season, scope
            ),
            scope,
        ),
        "players": lambda: dimensions.player_table(inputs.deliveries, scope),
    }


def run_dimension_job(
    inputs: RawInputs, warehouse: Warehouse, season: str, run_id: str
) -> None:
    """Write the five dimension tables and record their sizes and checks in ``table_checks``.

    A table passes if it has at least one column. A failed check is recorded but does not stop
    the job.
    """
    builders = get_dimension_builders(inputs, season)

    def write_and_check(table: str) -> dict:
        marker = _write_once(warehouse, table, builders[table], run_id)
        return {
            "table_name": table,
            "row_count": marker.row_count,
            "column_count": marker.column_count,
            "passed": marker.column_count > 0,
        }

    checks = run_concurrently(
        warehouse.spark, *[partial(write_and_check, name) for name in builders]
    )
    warehouse.write(
        "table_checks", create_small_df(warehouse.spark, checks, TABLE_CHECKS), run_id
    )


def run_fact_job(source: Warehouse, target: Warehouse) -> None:
    """Overwrite ``player_stats`` in ``target`` using the deliveries and players in ``source``.

    Both tables must be complete and from the same run, or player ids could map to the wrong names.
    If they contain multiple uploads, facts are computed separately for each upload.
    """
    run_id = source.written_by("deliveries")
    if run_id is None or run_id != source.written_by("players"):
        raise IncompleteTableError(
            f"{source.path} lacks deliveries and players of one whole run"
        )
    deliveries = source.read("deliveries")
    fact_df = player_stats_table(
        deliveries, source.read("players"), get_scope(deliveries)
    )
    marker = target.write("player_stats", fact_df, run_id)
    log.info("player_stats holds %d rows", marker.row_count)


@contextmanager
def named_job(name: str) -> Iterator[None]:
    """Log the job's start and wrap any exception in a ``JobFailedError`` that names the job."""
    log.info("starting the %s job", name)
    try:
        yield
    except Exception as error:
        raise JobFailedError(name) from error


def refresh_star(
    read_inputs: Callable[[], RawInputs], warehouse: Warehouse, season: str, run_id: str
) -> None:
    """Run the dimension job on the result of ``read_inputs`` and, if it succeeds, the fact job."""
    with named_job("dimension"):
        run_dimension_job(read_inputs(), warehouse, season, run_id)
    if warehouse.written_by("player_stats") != run_id:
        with named_job("fact"):
            run_fact_job(warehouse, warehouse)

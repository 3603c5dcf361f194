"""Helpers for building and writing small raw tables. All data is synthetic."""

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.schemas import RAW_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime(2022, 11, 5, 12)


def make_ball(delivery_id: int, **overrides) -> dict:
    """Build a `raw_deliveries` row, defaulting to a dot ball in match 1."""
    return {
        "delivery_id": delivery_id,
        "match_id": 1,
        "season": "2022/23",
        "start_date": "2022-11-05",
        "venue": "Mill Oval",
        "innings": 1,
        "ball": 0.1,
        "batting_team": "Otters",
        "bowling_team": "Herons",
        "striker": "Ash",
        "non_striker": "Birch",
        "bowler": "Cedar",
        "runs_off_bat": 0,
        "extras": 0,
        "wicket_type": "",
        "player_dismissed": "",
        "received_at": NOON,
    } | overrides


def make_match_line(line_no: int, **overrides) -> dict:
    """Build a `raw_matches` row, defaulting to an Otters win with `line_no` as the match number."""
    return {
        "line_no": line_no,
        "season": "2022/23",
        "team1": "Otters",
        "team2": "Herons",
        "match_date": "05/11/22",
        "match_number": line_no,
        "venue": "Mill Oval",
        "city": "Millford",
        "winner": "Otters",
        "match_type": "Group",
        "received_at": NOON,
    } | overrides


def make_upload_file(
    file_id: int, file_path: str, file_text: str = "", upload_id: int = 1
) -> dict:
    """Build an `upload_files` row for a file in the landing zone."""
    return {
        "file_id": file_id,
        "upload_id": upload_id,
        "file_path": file_path,
        "arrived_at": NOON,
        "file_text": file_text,
    }


def add_file(data_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Append rows to a raw table in `data_dir` as a new Parquet part file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in RAW_TABLES[table].items()}
    )
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part_number}.parquet"
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all raw tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table in RAW_TABLES:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)

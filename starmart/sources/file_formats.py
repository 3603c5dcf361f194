"""Layouts and parsers for the four source files of a tournament."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    forall,
    from_json,
    get,
    lit,
    md5,
    posexplode,
    regexp_replace,
    when,
)

from starmart.functions.parsing import csv_fields, parse_as
from starmart.operators.mapping import Schema


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file's path within an upload, its schema, and any column-to-header overrides."""

    name: str
    path: str
    schema: Schema
    spelled: Mapping[str, str] = field(default_factory=dict)

    @property
    def headers(self) -> list[str]:
        """The expected lowercase header of each column."""
        return [self.spelled.get(column, column) for column in self.schema]


# The three CSV files of a tournament, with the columns that are read from each.
DELIVERIES_CSV = CsvLayout(
    "deliveries",
    "raw/deliveries.csv",
    {
        "match_id": "bigint",
        "season": "string",
        "start_date": "date",
        "venue": "string",
        "innings": "int",
        "ball": "float",
        "batting_team": "string",
        "bowling_team": "string",
        "striker": "string",
        "non_striker": "string",
        "bowler": "string",
        "runs_off_bat": "int",
        "extras": "int",
        "wides": "double",
        "legbyes": "double",
        "byes": "double",
        "noballs": "double",
        "wicket_type": "string",
        "player_dismissed": "string",
    },
)

MATCHES_CSV = CsvLayout(
    "matches",
    "raw/matches.csv",
    {
        "season": "string",
        "team1": "string",
        "team2": "string",
        "date": "string",
        "match_number": "bigint",
        "venue": "string",
        "city": "string",
        "toss_winner": "string",
        "toss_decision": "string",
        "player_of_match": "string",
        "umpire1": "string",
        "umpire2": "string",
        "reserve_umpire": "string",
        "match_referee": "string",
        "winner": "string",
        "winner_wickets": "int",
        "match_type": "string",
        "winner_runs": "int",
    },
)

POINTS_CSV = CsvLayout(
    "points",
    "raw/points_table.csv",
    {
        "ranking": "int",
        "team": "string",
        "matches": "int",
        "won": "int",
        "lost": "int",
        "tie": "int",
        "no_results": "int",
        "points": "int",
        "net_run_rate": "float",
        "for": "string",
        "against": "string",
    },
    spelled={"no_results": "no results", "net_run_rate": "net run rate"},
)

CSV_LAYOUTS = (DELIVERIES_CSV, MATCHES_CSV, POINTS_CSV)
CSV_PATHS = tuple(layout.path for layout in CSV_LAYOUTS)
STADIUMS_PATH = "raw/stadiums.json"
STADIUM_ATTRIBUTES = ("venue", "city", "state", "country")
REQUIRED_PATHS = (*CSV_PATHS, STADIUMS_PATH)

# Capture the JSON text before the next unquoted number, and that number if it is a complete value.
_JSON_NUMBER_PREFIX = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
_JSON_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"


def with_header_names(files_df: DataFrame) -> DataFrame:
    """Replace ``first_line`` with lowercase header ``names``, or null if empty or malformed."""
    lowercased_df = files_df.withColumn(
        "first_line", expr("lower(nullif(first_line, ''))")
    )
    return lowercased_df.withColumn("names", csv_fields("first_line")).drop(
        "first_line"
    )


def header_shape(layout: CsvLayout) -> Column:
    """Build a struct of the header ``width`` and each column's index in ``names``, -1 if absent."""
    indexes = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in layout.headers
    )
    return expr(f"struct(array_size(names) AS width, array({indexes}) AS indexes)")


def is_record() -> Column:
    """Return a predicate on ``line_no`` and ``line`` that excludes the header and empty lines."""
    return expr("line_no > 1 AND line != ''")


def rejection(header_width: str) -> Column:
    """Validate ``fields`` against the header and return the rejection reason, or null if valid."""
    return expr(f"""CASE WHEN {header_width} IS NULL THEN 'broken_header'
                 WHEN fields IS NULL THEN 'broken_quotes'
                 WHEN size(fields) < {header_width} THEN 'too_few_fields'
                 WHEN size(fields) > {header_width} THEN 'too_many_fields' END""")


def parse_csv_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse rows of ``line_no``, ``line`` and a ``header_shape`` into the layout's typed columns.

    Rejected records are retained, with the reason in ``rejection``, the raw text in
    ``rejected_line``, and nulls in the layout's columns. Other input columns are passed through.
    """
    passthrough_cols = [
        name for name in lines_df.columns if name not in ("line", "header")
    ]
    fields_df = lines_df.filter(is_record()).withColumn("fields", csv_fields("line"))
    untyped_df = fields_df.withColumn(
        "rejection", rejection("header.width")
    ).selectExpr(
        *passthrough_cols,
        "rejection",
        "IF(rejection IS NULL, NULL, line) AS rejected_line",
        *[
            f"IF(rejection IS NULL, get(fields, header.indexes[{index}]), NULL) AS `{name}`"
            for index, name in enumerate(layout.schema)
        ],
    )
    return untyped_df.withColumns(
        {
            name: parse_as(name, dtype)
            for name, dtype in layout.schema.items()
            if dtype != "string"
        }
    )


def parse_stadium_lists(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``stadiums``, null unless the text is one JSON array of objects.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an outer array and followed by a sentinel holding its MD5 digest. The
    sentinel is the second element only if the file was exactly one value. Numbers are quoted
    first, because the parser would not preserve their original formatting.
    """
    digest = md5("file_text")
    text = regexp_replace("file_text", _JSON_NUMBER_PREFIX + _JSON_NUMBER, '$1"$2"')
    wrapped_json = concat(lit("["), text, lit(',[{"venue":"'), digest, lit('"}]]'))
    entry_ddl = ", ".join(f"{name}: string" for name in STADIUM_ATTRIBUTES)
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed_arrays = from_json(
        wrapped_json, f"array<array<struct<{entry_ddl}>>>", strict_options
    )
    parsed_df = files_df.withColumn("lists", parsed_arrays)
    stadiums = get("lists", 0)
    is_single_value = get(get("lists", 1), 0)["venue"] == digest
    is_valid = is_single_value & forall(stadiums, lambda stadium: stadium.isNotNull())
    return parsed_df.withColumn("stadiums", when(is_valid, stadiums)).drop(
        "file_text", "lists"
    )


def explode_stadium_entries(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``stadiums`` into one row per element, with its 1-based position as ``entry_no``."""
    entries_df = df.select(
        *passthrough_cols, posexplode("stadiums").alias("index", "stadium")
    )
    return entries_df.select(
        *passthrough_cols, (col("index") + 1).alias("entry_no"), "stadium.*"
    )

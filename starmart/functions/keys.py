"""String keys for the warehouse tables, and default values for unmatched lookups."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    regexp_extract_all,
    substring,
    upper,
    when,
)

from starmart.functions.text import as_column

# Defaults for values missing from the input.
DEFAULT_SEASON = "2023/24"
DEFAULT_STATE = "Unknown"
DEFAULT_COUNTRY = "India"
DEFAULT_RANKING = 0
UNKNOWN_VENUE_ID = "UNK01"
UNKNOWN_MATCH_PREFIX = "Unknown-"


def season_key(season: str, ranking: Column | str) -> Column:
    """Build a season key, e.g. ``S2023-4`` for 2023/24 and ranking 4; null for a null ranking."""
    return concat(lit(f"S{season[:4]}-"), as_column(ranking).cast("string"))


def match_season_key(season: str, ranking: Column | str) -> Column:
    """Build a match's season key from its first team's ranking, or the default if unranked."""
    return season_key(season, coalesce(ranking, lit(DEFAULT_RANKING)))


def match_key(season: str, ranking: Column | str, match_number: Column | str) -> Column:
    """Build a key like ``S2023-4-M17`` (first team ranked 4, match 17); null for a null number."""
    number = as_column(match_number).cast("string")
    return concat(match_season_key(season, ranking), lit("-M"), number)


def key_or_unknown(key: Column | str, match_number: Column | str) -> Column:
    """Return the match key, or a fallback like ``Unknown-17``; null if both inputs are null."""
    number = as_column(match_number).cast("string")
    return coalesce(key, concat(lit(UNKNOWN_MATCH_PREFIX), number))


def state_code(state: Column | str) -> Column:
    """Return a multi-word state's initials, otherwise its first two characters, in uppercase."""
    upper_state = upper(state)
    initials = array_join(regexp_extract_all(upper_state, lit(r"(?U)(\S)\S*")), "")
    return when(length(initials) >= 2, initials).otherwise(substring(upper_state, 1, 2))


def venue_key(state: Column | str, position: Column | str) -> Column:
    """Build a key like ``UD03`` (third venue with state code UD); numbers are never truncated."""
    return format_string("%s%02d", state_code(state), position)

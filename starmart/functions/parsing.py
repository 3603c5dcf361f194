"""Strict parsers for string columns. Values that do not match the format exactly become null.

Spark's built-in casts are more lenient (they trim, and accept ``1e3`` or ``2023-1-5``), which would
let data entry errors through as valid values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, split, when

_WHOLE_NUMBER = r"-?[0-9]+"
_DECIMAL_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SHORT_DATE = r"([0-9]{2})/([0-9]{2})/([0-9]{2})"

# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers prevent backtracking on long or malformed lines.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def matches_pattern(col_name: str, pattern: str) -> Column:
    """Check whether the entire value matches the pattern; a trailing newline is rejected."""
    return expr(rf"`{col_name}` RLIKE r'\A{pattern}\z'")


def _cast_if_matches(col_name: str, pattern: str, data_type: str) -> Column:
    return when(
        matches_pattern(col_name, pattern),
        expr(f"try_cast(`{col_name}` AS {data_type})"),
    )


def iso_date(col_name: str) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return _cast_if_matches(col_name, _ISO_DATE, "date")


def short_date(col_name: str) -> Column:
    """Parse a ``dd/MM/yy`` date in the years 2000 to 2099; null if invalid."""
    iso_string = regexp_replace(col_name, _SHORT_DATE, "20$3-$2-$1")
    return when(matches_pattern(col_name, _SHORT_DATE), iso_string.try_cast("date"))


def parse_as(col_name: str, data_type: str) -> Column:
    """Parse a column as the given date or numeric SQL type; null if malformed or out of range."""
    match data_type:
        case "date":
            return iso_date(col_name)
        case "int" | "bigint":
            return _cast_if_matches(col_name, _WHOLE_NUMBER, data_type)
        case "float" | "double":
            cast_sql = f"try_cast(`{col_name}` AS {data_type})"
            finite_value = expr(
                f"IF(abs({cast_sql}) < double('infinity'), {cast_sql}, NULL)"
            )
            return when(matches_pattern(col_name, _DECIMAL_NUMBER), finite_value)
    raise ValueError(f"cannot parse text as {data_type}")


def csv_fields(col_name: str) -> Column:
    """Split a CSV line into unquoted fields; null if its quoting is malformed."""
    raw_fields = f"regexp_extract_all(`{col_name}` || ',', r'({_CSV_FIELD}),')"
    unescaped = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquoted = (
        f"""transform({raw_fields}, field -> IF(field LIKE '"%', {unescaped}, field))"""
    )
    has_no_quote = expr(f"""`{col_name}` NOT LIKE '%"%'""")
    is_well_formed = matches_pattern(col_name, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")
    return when(has_no_quote, split(col_name, ",")).when(is_well_formed, expr(unquoted))

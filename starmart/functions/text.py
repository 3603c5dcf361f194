"""Helpers for cleaning and comparing manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    java_method,
    lit,
    lower,
    translate,
    trim,
    when,
)

NOT_AVAILABLE = "N/A"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_non_empty(*col_names: str) -> Column:
    """Check that none of the string columns is null or empty; the result is never null."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL AND {name} != ''" for name in col_names)
    )


def blank_to_na(col_name: str) -> Column:
    """Replace empty strings with ``N/A``; nulls and whitespace are left unchanged."""
    return expr(f"IF({col_name} = '', '{NOT_AVAILABLE}', {col_name})")


def lower_trim(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC, using the ICU library that Spark bundles for collations."""
    text = as_column(text)
    normalizer = lit("com.ibm.icu.text.Normalizer")
    return when(
        text.isNotNull(), java_method(normalizer, lit("compose"), text, lit(False))
    )


def normalize_name(name: Column | str) -> Column:
    """Normalize a name for matching: apply NFC, lowercase, and remove spaces and periods."""
    return translate(lower(normalize_nfc(name)), " .", "")

"""Label formatting and text normalization."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    lit,
    replace,
    translate,
    trim,
    when,
)


def quoted_col(column_name: str) -> Column:
    """Reference a column by its exact name, backtick-quoted so that it may contain dots."""
    return col("`" + column_name.replace("`", "``") + "`")


def decode_labels(code: Column, mapping: Mapping) -> Column:
    """Look up ``code`` in ``mapping``, returning null if it is missing."""
    return create_map(*(lit(part) for entry in mapping.items() for part in entry))[code]


def strip_subscript_tags(formula: Column) -> Column:
    """Remove subscript tags from a chemical formula. Truncated or upper-case tags are left visible for review."""
    return replace(replace(formula, lit("<sub>")), lit("</sub>"))


def format_with_detail(name: Column, detail: Column) -> Column:
    """Format as ``name (detail)``, returning null if either input is null."""
    return concat(name, lit(" ("), detail, lit(")"))


def normal_unit(unit: Column) -> Column:
    """Normalize a unit: trim, lowercase A-Z, map the micro sign and Greek mu to ``u`` and superscript 3 to ``3``."""
    special_chars = "\N{MICRO SIGN}\N{GREEK SMALL LETTER MU}\N{SUPERSCRIPT THREE}"
    return translate(
        trim(unit), special_chars + ascii_uppercase, "uu3" + ascii_lowercase
    )


def normalize_station_type(station_type: Column) -> Column:
    """Trim a station type and uppercase a-z, returning ``UNKNOWN`` if it is null or blank."""
    cleaned = translate(trim(station_type), ascii_lowercase, ascii_uppercase)
    return when(cleaned != "", cleaned).otherwise("UNKNOWN")

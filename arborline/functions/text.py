"""Text cleaning and strict parsing of numbers and dates. Malformed input yields null, never an error."""

from arborline.functions.sql import literal

# Every code point with Unicode's White_Space property; Spark's built-in trim removes plain spaces only.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# The inventory's timestamp format, e.g. 03/27/2018 02:05:00 PM.
EXPORT_TIMESTAMP_PATTERN = (
    r"^\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)


def strip_whitespace(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def collapse_whitespace(text: str) -> str:
    """Trim the text and replace each internal run of whitespace with a single space."""
    return rf"trim(regexp_replace({text}, r'\p{{IsWhite_Space}}+', ' '))"


def fold_case(text: str) -> str:
    """Trim and lower-case a name for case-insensitive comparison. Returns null if the result is empty."""
    return f"nullif(lower({strip_whitespace(text)}), '')"


def normalise_name(text: str) -> str:
    """Lower-case a name and collapse its whitespace for comparison. Returns null if the result is empty."""
    return f"nullif(lower({collapse_whitespace(text)}), '')"


def default_if_empty(text: str, default: str) -> str:
    """Replace null and '' with ``default``. A space or '0' is not considered empty."""
    return f"IF({text} <> '', {text}, {literal(default)})"


def title_case(text: str) -> str:
    """Capitalise the first letter of each run of letters and lower-case the rest: O'Neil, 26Th, Plane-Tree.

    ``initcap`` only treats spaces as word boundaries, which is enough for most names; the rest are tokenised first.
    """
    tokens = rf"regexp_extract_all({text}, r'\p{{L}}+|\P{{L}}+', 0)"
    capitalised = rf"array_join(transform({tokens}, run -> IF(run RLIKE r'^\p{{L}}', initcap(run), run)), '')"
    return f"IF({text} RLIKE '[^A-Za-z ]', {capitalised}, initcap({text}))"


def to_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse ASCII digits with an optional sign. Returns null if the value overflows ``sql_type``."""
    return f"try_cast(regexp_substr({text}, {literal(INTEGER_PATTERN)}) AS {sql_type})"


def is_number(text: str) -> str:
    return f"({text} RLIKE {literal(NUMBER_PATTERN)})"


def _finite_or_null(value: str) -> str:
    return f"get(array_remove(array_remove(array({value}), double('inf')), double('-inf')), 0)"


def to_number(text: str) -> str:
    """Parse a decimal number as a finite double. Unlike a cast, this rejects 'NaN', '1e999', '1d' and '0x1p3'."""
    return _finite_or_null(
        f"try_cast(regexp_substr({text}, {literal(NUMBER_PATTERN)}) AS double)"
    )


def cast_csv_cell(cell: str, sql_type: str) -> str:
    """Cast a CSV cell to ``sql_type``. Empty cells become null, strings are unchanged and numbers may be padded."""
    if sql_type == "string":
        return f"IF({cell} <> '', {cell}, NULL)"
    pattern = literal(NUMBER_PATTERN if sql_type == "double" else INTEGER_PATTERN)
    # Stripping whitespace costs far more than parsing the number, so only strip cells that fail the first match.
    stripped = f"regexp_substr({strip_whitespace(cell)}, {pattern})"
    value = f"try_cast(CASE WHEN {cell} RLIKE {pattern} THEN {cell} WHEN {cell} <> '' THEN {stripped} END AS {sql_type})"
    return _finite_or_null(value) if sql_type == "double" else value


def parse_export_date(text: str) -> str:
    """Parse the date from an inventory timestamp, or null if its date or time is invalid. Time-zone independent."""
    iso_date = f"concat(substr({text}, 7, 4), '-', substr({text}, 1, 2), '-', substr({text}, 4, 2))"
    return f"IF({text} RLIKE {literal(EXPORT_TIMESTAMP_PATTERN)}, try_cast({iso_date} AS date), NULL)"


def is_safe_path(path: str) -> str:
    """Check a relative path against directory traversal: no segment may be empty, '.' or '..'."""
    return f"(NOT arrays_overlap(split({path}, '/'), array('', '.', '..')))"

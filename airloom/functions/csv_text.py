"""Parse CSV records and fields from a string column.

Spark's CSV reader applies one header to a whole directory and cannot split files with multiline
fields, so such input is read as text and parsed here. All regex quantifiers are possessive,
which keeps matching linear and avoids stack overflows on long fields.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

from airloom.functions.numeric import ColumnOrName, as_column

# A quote opens a quoted field only at the start of the field.
_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_QUOTED_PATTERN}{_UNQUOTED_PATTERN}(?:,{_QUOTED_PATTERN}{_UNQUOTED_PATTERN})*+)(?:\r?\n|\z)"


def split_csv_records(content: ColumnOrName) -> Column:
    """Split file content into an array of records, dropping the BOM, line ends and empty lines."""
    text = regexp_replace(content, r"\A\ufeff", "")
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), "")


def ends_in_quotes(
    line: ColumnOrName, starts_in_quotes: bool, delimiter: str = ","
) -> Column:
    """Return whether a line ends inside a quoted field."""
    line = as_column(line)
    escaped_sep = _escape_delimiter(delimiter)
    text = concat(lit('"'), line) if starts_in_quotes else line
    has_open_quote = text.rlike(
        rf'\A(?:{_QUOTED_PATTERN}(?!")[^{escaped_sep}]*+{escaped_sep})*+{_QUOTED_PATTERN}"'
    )
    return when(line.contains('"'), has_open_quote).otherwise(starts_in_quotes)


def split_raw_fields(record: ColumnOrName, delimiter: str = ",") -> Column:
    """Split a record into an array of fields, preserving any quotes."""
    record = as_column(record)
    escaped_sep = _escape_delimiter(delimiter)
    field_pattern = lit(rf"{escaped_sep}({_QUOTED_PATTERN}[^{escaped_sep}]*+)")
    raw_fields = regexp_extract_all(concat(lit(delimiter), record), field_pattern, 1)
    return when(record.contains('"'), raw_fields).otherwise(split(record, escaped_sep))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a :func:`split_raw_fields` field."""
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_csv_fields(record: ColumnOrName, delimiter: str = ",") -> Column:
    """Parse a record into an array of fields, unquoted but otherwise unchanged."""
    record = as_column(record)
    unquoted = transform(split_raw_fields(record, delimiter), unquote)
    return when(record.contains('"'), unquoted).otherwise(
        split(record, _escape_delimiter(delimiter))
    )


def parse_header_names(record: ColumnOrName, delimiter: str = ",") -> Column:
    """Parse a header record into trimmed, lowercase column names."""
    return transform(
        parse_csv_fields(record, delimiter),
        lambda name: _lower(regexp_replace(name, r"(?U)\A\s+|\s+\z", "")),
    )


def _lower(text: Column) -> Column:
    """Lowercase with an ASCII fast path, as ``F.lower`` takes seconds to load Unicode tables."""
    ascii_lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return when(length(text) == octet_length(text), ascii_lowered).otherwise(
        lower(text)
    )


def _escape_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter.isalnum() or delimiter in '"\r\n':
        raise ValueError(f"{delimiter!r} cannot separate fields")
    return "\\" + delimiter

"""Split CSV text into raw records and fields.

Records end in LF or CRLF, and empty lines are skipped. A quote starts a quoted field only at the start of the field;
elsewhere it is a literal. Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"?+'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_LINE = r"(?:[^\r\n]++|\r(?!\n))++"


def records(text: Column, *, span_lines: bool = True) -> Column:
    """Split text into records without line endings. Quoted fields may be multiline only if `span_lines` is true."""
    return regexp_extract_all(text, lit(_RECORD if span_lines else _LINE), 0)


def first_record(text: Column) -> Column:
    """Return the first record, or '' if there is none."""
    return regexp_extract(text, _RECORD, 0)


def fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    matched = regexp_extract_all(
        concat(lit(","), record), lit(f",((?:{_QUOTED})?+[^,]*+)"), 1
    )
    return when(record.contains('"'), matched).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def names(header: Column) -> Column:
    """Parse a header record into unquoted column names."""
    return transform(fields(header), unquoted)

"""Split raw CSV text into records and fields.

Spark's CSV reader rewrites line endings inside quotes and does not report why a record is
malformed. Deliveries are audited per record and stored verbatim, so they are parsed with regexes
instead. Possessive quantifiers keep matching linear and avoid stack overflows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_UNQUOTED = r"(?:[^,\r\n]+|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_HEADER = r"\A[^\n]*+\n?+"
_RECORD = rf"(?:{_HEADER})?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_QUOTED_FIELD = rf'(?s)^"({_INSIDE_QUOTES})"?+(.*)'


def records(csv_text: Column) -> Column:
    """Split CSV into records, skipping the header and empty lines. Unclosed quotes run to EOF."""
    return F.array_remove(F.regexp_extract_all(csv_text, F.lit(_RECORD), 1), "")


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if the value is empty."""
    quoted_text = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    trailing_text = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), F.concat(quoted_text, trailing_text))
        .otherwise(field)
    )

"""Parse a column of CSV text into records and fields.

Spark's CSV reader uses one header for the whole scan and maps fields by position, but each result
file has its own header. These expressions read files with different schemas in a single pass.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# A quote only opens a quoted section at the start of a field; elsewhere it is a literal character.
_RECORD = rf'((?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT}"?+|"|\r(?!\n|\z))*+)\r?(?:\n|\z)'
_CELL = rf',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def csv_records(text: Column) -> Column:
    """Split CSV text into records, dropping LF or CRLF terminators. Line breaks inside quotes are preserved."""
    return F.regexp_extract_all(text, F.lit(_RECORD))


def first_csv_record(text: Column) -> Column:
    return F.regexp_extract(text, _RECORD, 1)


def csv_cells(record: Column, num_fields: Column | None = None) -> Column:
    """Split a record into unquoted, untrimmed fields. Fields after the first `num_fields` may be left unsplit."""
    plain_fields = F.split(record, ",", -1 if num_fields is None else num_fields + 1)
    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL)), _unquote
    )
    return F.when(record.contains('"'), parsed_fields).otherwise(plain_fields)


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"'),
        F.concat(unescaped, F.regexp_extract(cell, _QUOTED_CELL, 2)),
    ).otherwise(cell)

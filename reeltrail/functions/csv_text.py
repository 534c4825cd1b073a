"""Column expressions that split CSV text into records and cells.

Spark's CSV reader applies one schema to a whole directory. These expressions parse each file
separately, which is required to validate its header, count its cells or match columns by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType

# All quantifiers are possessive, so matching is linear and long cells cannot overflow the stack.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"

_INTEGER_PATTERN = r"^[+-]?+\d++\z"
_DECIMAL_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def header(content: Column) -> Column:
    """Return the cells of a file's first record, or null if the file has no records."""
    return cells(regexp_substr(content, lit(_RECORD_PATTERN)))


def records(content: Column) -> Column:
    """Return the raw text of each record after the header, skipping blank lines."""
    all_records = regexp_extract_all(content, lit(_RECORD_PATTERN), 0)
    # The byte count is an upper bound on the record count and avoids a second pass over the text.
    return F.slice(all_records, 2, octet_length(content))


def cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    raw_cells = regexp_extract_all(
        concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to a string or integer type, returning null if it is empty or invalid."""
    if data_type == StringType():
        return when(cell != "", cell)
    return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast(data_type))


def is_decimal(cell: Column) -> Column:
    return cell.rlike(_DECIMAL_PATTERN)


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, f"^{_QUOTED_PATTERN}", "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )

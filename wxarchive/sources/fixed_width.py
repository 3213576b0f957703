"""Fixed-width text records to typed tables.

Each record is one text line. A field is cut by 1-based character position, trimmed, and a blank
field becomes NULL; a line that ends early gives NULL for the fields it lacks. Numbers that do
not parse become NULL instead of failing the job. The whole layout is one projection, so the
parse runs in the scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxarchive.functions.columns import blank_to_null
from wxarchive.schemas import CODE_NAME_LAYOUT, INVENTORY_LAYOUT, STATION_LAYOUT


def field_expr(line_col: str, field):
    text = blank_to_null(F.substring(F.col(line_col), field.start, field.length))
    if isinstance(field.dtype, T.StringType):
        return text.alias(field.name)
    return text.try_cast(field.dtype).alias(field.name)


def parse_fixed_width(lines: DataFrame, layout, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Turn a one-column table of text lines into the typed fields of `layout`."""
    cols = [field_expr(line_col, f) for f in layout]
    if keep_line:
        cols = [F.col(line_col)] + cols
    return lines.select(*cols)


def parse_stations(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    return parse_fixed_width(lines, STATION_LAYOUT, keep_line=keep_line)


def parse_inventory(lines: DataFrame) -> DataFrame:
    return parse_fixed_width(lines, INVENTORY_LAYOUT)


def parse_countries(lines: DataFrame) -> DataFrame:
    return parse_fixed_width(lines, CODE_NAME_LAYOUT)


def parse_states(lines: DataFrame) -> DataFrame:
    return parse_fixed_width(lines, CODE_NAME_LAYOUT)

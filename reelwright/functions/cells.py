"""Accessors for cells: VARIANT values that hold a string, a list, a number or JSON null.

SQL null represents a missing key and is distinct from JSON null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, nvl, schema_of_variant, when


def cell_type(cell: Column) -> Column:
    """Classify a cell as ``string``, ``list``, ``null``, ``number`` or ``other``; return null if it is missing."""
    schema = schema_of_variant(cell)
    return (
        when(schema == "STRING", "string")
        .when(schema.startswith("ARRAY"), "list")
        .when(schema == "VOID", "null")
        .when(schema.rlike("^(BIGINT|DECIMAL|DOUBLE)"), "number")
        .when(cell.isNotNull(), "other")
    )


def cell_text(cell: Column) -> Column:
    """Cast a cell to string. Strings are unchanged, JSON null becomes null, and other values become compact JSON."""
    return cell.cast("string")


def cell_string(cell: Column) -> Column:
    """Return the value of a string cell, or null for any other type."""
    return when(schema_of_variant(cell) == "STRING", cell_text(cell))


def cell_items(cell: Column) -> Column:
    """Return the elements of a list cell, or null for any other type."""
    return cell.try_cast("array<string>")


def flatten_cell_text(cell: Column, separator: str = " ") -> Column:
    """Join a list cell into one string; convert any other cell with :func:`cell_text`."""
    return nvl(array_join(cell_items(cell), separator), cell_text(cell))


def prose(cell: Column) -> Column:
    """Return a cell's free text: a string, or a list joined with spaces. JSON numbers are not text and return null."""
    return nvl(array_join(cell_items(cell), " "), cell_string(cell))

"""Column expressions that turn raw CSV text into cells and typed values.

All of these are built-in Spark SQL expressions (regex, higher-order array
functions, try-casts), so they run inside whole-stage codegen with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV cell, matched left to right: a quoted cell (quotes doubled inside), a quoted
# cell left open at the end of a cut-off line, or a run of characters up to the next comma.
# Written as unrolled, possessive loops so that long quoted cells need no regex backtracking stack.
_CELL_PATTERN = r'(?<=^|,)(?:"[^"]*+(?:""[^"]*+)*+"|"[^"]*+(?:""[^"]*+)*+$|[^,]*+)'

# Accepted text of the typed casts.
_INT_PATTERN = r"^ *[+-]?[0-9]+ *$"
_DOUBLE_PATTERN = r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *$"
_DATE_FORMAT = "M/d/yyyy"


def strip_cr(line: Column) -> Column:
    """Drop the carriage return a CR LF file leaves at the end of each line."""
    return F.regexp_replace(line, r"\r$", "")


def split_cells(line: Column) -> Column:
    """Split one CSV line into its raw cells (array<string>), quotes removed.

    Commas inside double quotes do not split; a doubled quote inside quotes is
    one quote. An empty line is one empty cell. Lines without quotes, nearly all, need no pattern.
    """
    text = strip_cr(line)
    raw = F.regexp_extract_all(text, F.lit(_CELL_PATTERN), 0)
    unquoted = F.transform(
        raw,
        lambda c: F.when(
            c.startswith('"'),
            F.replace(F.regexp_replace(c, r'^"|"$', ""), F.lit('""'), F.lit('"')),
        ).otherwise(c),
    )
    return F.when(text.contains('"'), unquoted).otherwise(F.split(text, ",", -1))


def split_header(line: Column) -> Column:
    """Split a header line on commas; headers hold no quotes."""
    return F.split(strip_cr(line), ",", -1)


def unique_names(header: Column) -> Column:
    """Header names with a number added to repeated ones, the first that no other column has: `Notes`, `Notes#2`."""
    def add(names: Column, name: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(2), 2 * F.size(header) + 1), lambda k: F.concat(name, F.lit("#"), k))
        free = F.filter(numbered, lambda other: ~F.array_contains(names, other) & ~F.array_contains(header, other))
        return F.concat(names, F.array(F.when(F.array_contains(names, name), free[0]).otherwise(name)))

    return F.aggregate(header, F.array().cast("array<string>"), add)


def bind_cells(header: Column, cells: Column) -> Column:
    """Map each header name to its cell by position (map<string,string>).

    Extra cells are dropped; missing and empty cells become null. Repeated names are
    numbered, so every column keeps its cells.
    """
    names = F.when(F.size(F.array_distinct(header)) < F.size(header), unique_names(header)).otherwise(header)
    values = F.transform(header, lambda _h, i: F.nullif(F.try_element_at(cells, i + 1), F.lit("")))
    return F.map_from_arrays(names, values)


def parse_int(text: Column) -> Column:
    """Strict integer parse: optional sign and digits, surrounding spaces allowed; else null."""
    return _guarded_cast(text, _INT_PATTERN, "int")


def parse_double(text: Column) -> Column:
    """Decimal, exponent or NaN text as a double; anything else is null."""
    return _guarded_cast(text, _DOUBLE_PATTERN, "double")


def parse_date(text: Column) -> Column:
    """M/d/yyyy with a four-digit year and a real calendar day; else null."""
    four_digit_year = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(four_digit_year, F.try_to_date(text, _DATE_FORMAT))


def with_full_year(text: Column) -> Column:
    """M/d/yy text with the year written as 20yy, if that is a real calendar day; else null."""
    full = F.regexp_replace(text, r"^([0-9]{1,2}/[0-9]{1,2}/)([0-9]{2})$", "$120$2")
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$") & parse_date(full).isNotNull(), full)


def _guarded_cast(text: Column, pattern: str, type_name: str) -> Column:
    return F.when(text.rlike(pattern), F.trim(text).try_cast(type_name))


def typed_value(text: Column, type_name: str) -> Column:
    """Cast one raw cell to a silver type."""
    if type_name == "int":
        return parse_int(text)
    if type_name == "double":
        return parse_double(text)
    if type_name == "date":
        return parse_date(text)
    return text

"""Parsing raw manifest CSV text into typed passenger rows, on the JVM side.

Each row of the input is one physical line of a file: (file_name, line_no,
line, received_at). Line 1 of a file is its header. Records never span lines,
so a line is tokenised on its own with regular expressions:

* a field is a run of characters other than comma and quote, or a quoted
  segment in which a doubled quote stands for one quote;
* a line is well-formed when it is a comma-separated sequence of such fields
  (otherwise a quote is left open);
* a field wholly enclosed in quotes is unquoted; an unquoted empty field or
  ``NA`` is NULL; other text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwright.sources.tables import PASSENGER_FIELDS

_FIELD = r'(?:[^,"]++|"(?:[^"]|"")*+")*+'
#: A whole line (with a comma put in front) made of comma-led fields.
WELL_FORMED = rf'^(?:,{_FIELD})++$'
#: One comma-led field; group 1 is its text.
FIELD = rf',({_FIELD})'
QUOTED = r'^"((?:[^"]++|"")*+)"$'
INTEGER = r'^[+-]?[0-9]+$'
DECIMAL = r'^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$'
#: Texts that count as whole numbers and as numbers when a column's type is judged by its text.
WHOLE = r'^[+-]?[0-9]+\z'
NUMBER = r'^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z'

INTEGER_COLUMNS = ["PassengerId", "Survived", "Pclass", "SibSp", "Parch"]
DECIMAL_COLUMNS = ["Age", "Fare"]
COLUMNS = [f.name for f in PASSENGER_FIELDS]
TYPES = {f.name: f.dataType.simpleString() for f in PASSENGER_FIELDS}


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return; drop a leading byte-order mark from line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == F.lit(1), F.regexp_replace(no_cr, "^\\x{FEFF}", "")).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """Raw field texts of a well-formed line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1)


def field_value(raw: Column) -> Column:
    """Unquote a wholly quoted field; unquoted '' or NA become NULL."""
    unquoted = F.regexp_replace(F.regexp_extract(raw, QUOTED, 1), '""', '"')
    return (F.when(raw.rlike(QUOTED), unquoted)
            .when(raw.isNull() | (raw == F.lit("")) | (raw == F.lit("NA")), F.lit(None))
            .otherwise(raw))


def headers(lines: DataFrame) -> DataFrame:
    """(file_name, header): each file's column names from its first line."""
    h = lines.filter(F.col("line_no") == F.lit(1)).select(
        "file_name", clean_line(F.col("line"), F.col("line_no")).alias("__text"))
    return h.select("file_name", F.transform(split_fields(F.col("__text")), field_value).alias("header")) \
        .dropDuplicates(["file_name"])


def field_lists(lines_with_header: DataFrame) -> DataFrame:
    """(file_name, fields): the values of each data line that has as many fields as its header."""
    text = clean_line(F.col("line"), F.col("line_no"))
    df = lines_with_header.select("file_name", "header", text.alias("__text")).filter(
        (F.col("__text") != "") & F.concat(F.lit(","), F.col("__text")).rlike(WELL_FORMED))
    fields = F.transform(split_fields(F.col("__text")), field_value)
    return df.select("file_name", "header", fields.alias("fields")).filter("size(fields) = size(header)").select("file_name", "fields")


def parse_data_lines(lines_with_header: DataFrame) -> DataFrame:
    """Parse data lines that carry their file's ``header`` array.

    Returns every non-empty data line with the passenger columns typed, plus
    ``reason`` (NULL for a good line) naming the first problem found.
    """
    text = clean_line(F.col("line"), F.col("line_no"))
    df = lines_with_header.select("file_name", "line_no", "line", "received_at", "header",
                                  text.alias("__text")).filter(F.col("__text") != F.lit(""))
    df = df.withColumn("__ok", F.concat(F.lit(","), F.col("__text")).rlike(WELL_FORMED)) \
        .withColumn("__raw", F.when(F.col("__ok"), F.transform(split_fields(F.col("__text")), field_value)))
    values = {}
    for c in COLUMNS:
        pos = F.array_position(F.col("header"), F.lit(c))
        values[c] = F.when(pos > 0, F.try_element_at(F.col("__raw"), pos.cast("int")))
    df = df.select("file_name", "line_no", "line", "received_at", "header", "__ok", "__raw",
                   *[values[c].alias(f"__t_{c}") for c in COLUMNS])
    reason = F.when(F.col("header").isNull(), F.lit("no header line for this file"))
    reason = reason.when(~F.col("__ok"), F.lit("unclosed quote"))
    reason = reason.when(F.size("__raw") != F.size("header"), F.lit("field count differs from header"))
    for c in INTEGER_COLUMNS:
        t = F.col(f"__t_{c}")
        reason = reason.when(t.isNotNull() & ~t.rlike(INTEGER), F.lit(f"{c} is not an integer"))
        reason = reason.when(t.isNotNull() & t.try_cast(TYPES[c]).isNull(), F.lit(f"{c} is out of range"))
    for c in DECIMAL_COLUMNS:
        t = F.col(f"__t_{c}")
        reason = reason.when(t.isNotNull() & ~t.rlike(DECIMAL), F.lit(f"{c} is not a decimal number"))
    typed = [F.col(f"__t_{c}").try_cast(TYPES[c]).alias(c) if c in INTEGER_COLUMNS + DECIMAL_COLUMNS
             else F.col(f"__t_{c}").alias(c) for c in COLUMNS]
    return df.select("file_name", "line_no", "line", "received_at", *typed, reason.alias("reason"))

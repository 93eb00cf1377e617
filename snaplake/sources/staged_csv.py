"""Staged bulk CSV files held one physical line per row
(``file_name, line_no, line``).

Line 1 of each file is the header.  Fields follow RFC-4180 quoting and map by
position to the 15 bulk columns.  A line is malformed when it has other than 15
fields or a value that does not parse; a file with any malformed line is
rejected whole.  Parsing is per line with ``from_csv`` (JVM-side); rejecting
whole files is one partial aggregation per file plus an anti join that AQE may
turn into a broadcast when the rejected set is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.numbers import lenient_double, whole_long
from snaplake.schemas import BULK_SCHEMA

N_FIELDS = len(BULK_SCHEMA)
_TEXT_SCHEMA = ", ".join(f"`{c}` string" for c in BULK_SCHEMA.fieldNames())
_CSV_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# A quoted field (with doubled quotes inside); removed before counting commas.
# Possessive, so that long fields need no stack.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
# What removing closed fields leaves of a field whose quote never closes.
_OPEN_QUOTE = r'(?:^|,)"'
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# ISO-8601 date and time with an explicit offset (so the instant never depends
# on the session time zone).
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def without_quoted(line: Column) -> Column:
    """The line without its closed quoted fields."""
    return F.regexp_replace(line, _QUOTED_FIELD, "")


def field_count(line: Column) -> Column:
    """Number of RFC-4180 fields of one line."""
    return F.size(F.split(without_quoted(line), ",", -1))


def _typed(text: Column, data_type: str) -> Column:
    if data_type == "bigint":
        return whole_long(text)
    if data_type == "double":
        return lenient_double(text)
    if data_type == "timestamp":
        return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))
    if data_type == "date":
        return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
    return text


def parse_lines(lines: DataFrame) -> DataFrame:
    """Type every data line.  Output: ``file_name, line_no``, the 15 typed bulk
    columns, and ``malformed`` with ``problem`` (first failing check)."""
    data = lines.filter(F.col("line_no") != 1)
    parsed = data.select(
        "file_name", "line_no",
        field_count(F.col("line")).alias("n_fields"),
        without_quoted(F.col("line")).rlike(_OPEN_QUOTE).alias("open_quote"),
        F.from_csv(F.col("line"), _TEXT_SCHEMA, _CSV_OPTIONS).alias("f"),
    )
    typed, bad = [], []
    for field in BULK_SCHEMA.fields:
        raw = F.nullif(F.col("f").getField(field.name), F.lit(""))
        value = _typed(raw, field.dataType.simpleString())
        typed.append(value.alias(field.name))
        bad.append(F.when(raw.isNotNull() & value.isNull(), F.lit(field.name)))
    problem = F.when(F.col("n_fields") != N_FIELDS,
                     F.concat(F.lit("fields: "), F.col("n_fields").cast("string")))
    problem = F.coalesce(problem, F.when(F.col("open_quote"), F.lit("open quote")), *[F.concat(F.lit("bad value: "), b) for b in bad])
    return parsed.select(
        "file_name", "line_no", *typed,
        problem.alias("problem"),
    ).withColumn("malformed", F.col("problem").isNotNull())


def good_lines(parsed: DataFrame) -> DataFrame:
    """Lines that parsed, with their file and line number."""
    return parsed.filter(~F.col("malformed")).drop("malformed", "problem")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Malformed lines with file, line number and the problem found."""
    return parsed.filter(F.col("malformed")).select("file_name", "line_no", "problem")


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files holding at least one malformed line, with how many."""
    return (
        parsed.groupBy("file_name")
        .agg(F.count_if(F.col("malformed")).alias("n_malformed"),
             F.count("*").alias("n_lines"))
        .filter(F.col("n_malformed") > 0)
    )


def loadable_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of files without any malformed line, in the 15 bulk columns."""
    bad = rejected_files(parsed).select("file_name")
    return (
        parsed.join(bad, "file_name", "left_anti")
        .select(*BULK_SCHEMA.fieldNames())
    )

"""Incident CSV files recorded line by line: encoding detection and field splitting.

Each file is in one encoding.  The choice uses the whole file (a grouped
aggregate), never a prefix: UTF-8 with a byte-order mark when line 1 starts
with EF BB BF, else UTF-8 when every line is valid UTF-8, else Latin-1.
Fields are split with one regular expression per line inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM_HEX = "EFBBBF"

# One CSV field after a separator (one is put before the line's first): a quoted
# field with doubled quotes inside (an unclosed quote runs to the end of the
# line, text after the closing quote is kept), or a plain run of non-commas.
# Possessive quantifiers keep long fields from deep backtracking.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
QUOTED_PARTS = r'^"((?:[^"]++|"")*+)"?(.*)$'


def file_encodings(lines: DataFrame) -> DataFrame:
    """(file_name, encoding, lines, header_raw), one row per file."""
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.hex(F.substring("raw", 1, 3)) == BOM_HEX)).alias("_bom"),
        F.bool_and(F.expr("is_valid_utf8(raw)")).alias("_utf8"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("raw"))).alias("header_raw"))
    enc = (F.when(F.coalesce(F.col("_bom"), F.lit(False)), F.lit("utf-8-sig"))
            .when(F.col("_utf8"), F.lit("utf-8"))
            .otherwise(F.lit("latin-1")))
    return per_file.select("file_name", enc.alias("encoding"), "lines", "header_raw")


def split_fields(text: Column) -> Column:
    """CSV fields of one line (quotes removed, doubled quotes undone)."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_extract(f, QUOTED_PARTS, 1)
        tail = F.regexp_extract(f, QUOTED_PARTS, 2)
        return F.when(f.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)).otherwise(f)

    return F.transform(raw_fields, unquote)


def decoded_lines(lines: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Lines with their file's encoding, text, fields and the header's fields.

    Adds: encoding, text, fields (array), n_fields, header (array), expected,
    and places (array): where each of ``headers`` stands in the file, 0 if nowhere.
    The per-file table holds one row per file and is joined back on the file
    name; the planner broadcasts it when its measured size allows.
    """
    files = file_encodings(lines)
    files = files.withColumn(
        "_hdr_text",
        F.when(F.col("encoding") == "latin-1", F.decode("header_raw", "ISO-8859-1")).otherwise(
            F.expr("make_valid_utf8(cast(CASE WHEN encoding = 'utf-8-sig' AND hex(substring(header_raw, 1, 3)) = 'EFBBBF' "
                   "THEN substring(header_raw, 4) ELSE header_raw END AS STRING))")))
    files = files.select("file_name", "encoding",
                         F.transform(split_fields(F.col("_hdr_text")), lambda h: F.trim(h)).alias("header"))
    # Looked up once a file, not once a line.
    files = files.withColumn("expected", F.size("header")).withColumn("places", F.transform(
        F.array(*[F.lit(h) for h in headers]).cast("array<string>"), lambda name: F.array_position("header", name).cast("int")))
    joined = lines.join(files, "file_name")
    text = F.when(F.col("encoding") == "latin-1", F.decode("raw", "ISO-8859-1")).otherwise(
        F.expr("make_valid_utf8(cast(CASE WHEN encoding = 'utf-8-sig' AND line_no = 1 AND hex(substring(raw, 1, 3)) = 'EFBBBF' "
               "THEN substring(raw, 4) ELSE raw END AS STRING))"))
    # Generated columns are computed once a line: filters and projections above can't repeat the splitting.
    split = joined.withColumn("text", text).select("*", F.explode(F.array(split_fields(F.col("text")))).alias("fields"))
    return split.withColumn("n_fields", F.size("fields"))


def with_named_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the line's field at each of ``places`` under the name in ``columns``, null if absent, short or empty.

    All fields are looked up by one small expression: one for each would make
    the generated code too long for the JVM to compile.
    """
    values = F.transform("places", lambda at: F.nullif(F.get("fields", at - 1), F.lit("")))
    found = lines.select("*", F.explode(F.array(values)).alias("_values"))
    return found.select(*lines.columns, *[F.col("_values")[i].alias(column) for i, column in enumerate(columns)])

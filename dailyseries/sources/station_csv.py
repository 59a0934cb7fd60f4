"""Headed daily-summary CSV files with differing layouts, bound by header name.

A multi-file CSV scan binds columns by position, which silently swaps columns
when files differ in layout. Here every file's header line is parsed on its
own and each data line picks its fields by the position of each declared name
in its own file's header. Tokenizing is one regular expression evaluated in
the JVM: a field is either double-quoted (commas allowed, a doubled quote is
one quote) or a run without quotes and commas.

Lines that cannot be bound are quarantined with their file, line and reason:
blank lines, repeated headers, lines with an unclosed or misplaced quote, and
lines whose field count differs from the header's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.operators.observations import DECLARED_COLUMNS

# One CSV field: a quoted field with doubled quotes inside, or text without quotes or commas.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
LINE_PATTERN = rf"^{FIELD}(?:,{FIELD})*+$"
# Every field follows a comma once the line is prefixed with one, so no match is empty.
FIELD_PATTERN = rf",({FIELD})"
BYTE_ORDER_MARK = "\ufeff"


def read_csv_lines(spark: SparkSession, paths) -> DataFrame:
    """Physical lines of CSV files as ``(file_path, line_no, line)``, numbered from 1.

    Each file is read whole and split into lines, so line numbers are exact;
    one file is one record, bounded by the size of one station's file.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value")
    )
    lines = files.select(
        "file_path", F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("_i", "line")
    )
    # A final newline ends the last line; it does not start another one.
    last = F.max("_i").over(Window.partitionBy("file_path"))
    return (
        lines.withColumn("_last", last)
        .where(~((F.col("_i") == F.col("_last")) & (F.col("line") == "")))
        .select("file_path", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line")
    )


def _strip_bom(c: Column) -> Column:
    return F.regexp_replace(c, f"^{BYTE_ORDER_MARK}", "")


def _fields(c: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)


def unquote_field(c: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; an empty field is null."""
    n = F.length(c)
    quoted = c.startswith('"') & c.endswith('"') & (n >= 2)
    value = F.when(quoted, F.regexp_replace(c.substr(F.lit(2), n - 2), '""', '"')).otherwise(c)
    return F.when(value == "", F.lit(None)).otherwise(value)


def file_headers(lines: DataFrame, columns=DECLARED_COLUMNS) -> DataFrame:
    """Each file's header: line 1 without a byte-order mark, its names, and where each declared column sits.

    ``positions`` holds, for each declared column in declared order, its
    1-based position among the header's fields, or 0 when the header lacks it.
    It is computed once per file, not once per line.
    """
    header = lines.where(F.col("line_no") == 1).select(
        "file_path", _strip_bom(F.col("line")).alias("header_line")
    )
    names = F.transform(_fields(F.col("header_line")), lambda f: unquote_field(f))
    declared = F.array(*[F.lit(c.upper()) for c in columns])
    staged = header.select("file_path", "header_line", names.alias("header_names"))
    return staged.withColumn(
        "positions", F.transform(declared, lambda d: F.array_position(F.col("header_names"), d).cast("int"))
    )


def header_layouts(lines: DataFrame) -> DataFrame:
    """How many files have each list of column names, names kept exactly; no header is the empty list."""
    line = _strip_bom(F.max(F.when(F.col("line_no") == 1, F.col("line"))))
    files = lines.groupBy("file_path").agg(F.coalesce(line, F.lit("")).alias("line"))
    names = F.transform(_fields(F.col("line")), lambda f: F.coalesce(unquote_field(f), F.lit("")))
    layout = F.when(F.col("line") == "", F.array().cast("array<string>")).otherwise(names)
    return files.groupBy(layout.alias("column_names")).agg(F.count(F.lit(1)).alias("n_files"))


def classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line after the header with its fields, field count and a quarantine reason or null.

    The fields are split in their own projection and later steps refer to the
    column, so each line is tokenized once.
    """
    body = lines.where(F.col("line_no") > 1).join(headers, "file_path", "left")
    tokens = body.withColumn("fields", _fields(F.col("line")))
    text = _strip_bom(F.col("line"))
    reason = (
        F.when(F.col("header_names").isNull(), F.lit("no_header"))
        .when(F.trim(F.col("line")) == "", F.lit("blank"))
        .when(text == F.col("header_line"), F.lit("header_repeat"))
        .when(~F.col("line").rlike(LINE_PATTERN), F.lit("malformed_quotes"))
        .when(F.size("fields") != F.size("header_names"), F.lit("field_count"))
    )
    return tokens.select(
        "file_path", "line_no", "line", "header_names", "positions", "fields", reason.alias("reason")
    )


def bind_columns(classified: DataFrame, columns=DECLARED_COLUMNS) -> DataFrame:
    """The declared columns of the loadable lines, each from the field its header names."""
    ok = classified.where(F.col("reason").isNull())
    bound = F.transform(
        F.col("positions"), lambda p: F.when(p > 0, unquote_field(F.try_element_at(F.col("fields"), p)))
    )
    staged = ok.select(F.col("file_path").alias("source_file"), "line_no", bound.alias("_v"))
    # The row comes out of a generator, so later filters and projections on the
    # bound columns read them instead of re-deriving them from the raw line.
    row = F.struct(*[F.col("_v")[i].alias(c) for i, c in enumerate(columns)])
    return staged.select("source_file", "line_no", F.inline(F.array(row)))


def read_station_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw text fields of every loadable line, and the quarantined lines with their reason."""
    return split_lines(classify_lines(lines, file_headers(lines)))


def split_lines(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bound fields of the loadable lines, and the others with their reason."""
    quarantine = classified.where(F.col("reason").isNotNull()).select(
        F.col("file_path").alias("source_file"), "line_no", "line", "reason"
    )
    return bind_columns(classified), quarantine


def read_station_files(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """Read headed daily-summary CSV files straight from storage: bound fields and quarantined lines."""
    return read_station_csv(read_csv_lines(spark, paths))


def csv_file_report(lines: DataFrame, loaded: DataFrame, columns=DECLARED_COLUMNS) -> DataFrame:
    """Per file: line count, loaded and quarantined lines, declared columns missing, extra columns."""
    declared = F.array(*[F.lit(c.upper()) for c in columns])
    headers = file_headers(lines).select(
        "file_path",
        F.filter(declared, lambda d: ~F.array_contains(F.col("header_names"), d)).alias("missing_columns"),
        F.filter(F.col("header_names"), lambda h: ~F.array_contains(declared, h)).alias("extra_columns"),
    )
    n_lines = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
    n_loaded = loaded.groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("n_loaded"))
    empty = F.array().cast("array<string>")
    return (
        n_lines.join(n_loaded, "file_path", "left")
        .join(headers, "file_path", "left")
        .select(
            "file_path",
            F.col("n_lines").cast("bigint").alias("n_lines"),
            F.coalesce("n_loaded", F.lit(0)).cast("bigint").alias("n_loaded"),
            (F.col("n_lines") - 1 - F.coalesce("n_loaded", F.lit(0))).cast("bigint").alias("n_quarantined"),
            F.coalesce("missing_columns", declared).alias("missing_columns"),
            F.coalesce("extra_columns", empty).alias("extra_columns"),
        )
    )

"""A lossless CSV reader that preserves every record and its text.

Records end at an unquoted LF or CRLF (mixed line endings are allowed) or at end of file. Empty lines and the header
(each file's first record) are skipped. A double-quoted field may contain commas, line breaks and doubled quotes; other
quotes and backslashes are treated as literals. Empty fields are read as null.

Spark's built-in CSV source infers one line ending per file, normalizes quoted line breaks and cannot split multiline
files. Files are therefore read as text and parsed into records and fields with regular expressions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.operators.columns import assign, project, summarize, union_all
from tillhouse.operators.screening import ValidationResult, validate_rows
from tillhouse.schemas import Source
from tillhouse.session import materialize_to_parquet

_OPEN_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTED}"|[^,]*+)'
_UNCLOSED_QUOTE_LINE = rf'^(?:(?:{_OPEN_QUOTED}"|(?!")[^,]*+),)*+{_OPEN_QUOTED}\z'
_FIELD_OF_FILE = rf'(?:{_OPEN_QUOTED}"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_OF_FILE = rf"({_FIELD_OF_FILE}(?:,{_FIELD_OF_FILE})*+)(?:\r?\n|\z)"

_SPLIT_KEYS = ["file_path", "split"]


def read_small_file_records(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read (file_path, record) rows in one pass, in batch or streaming mode. Each file must fit in a task's memory."""
    records_expr = f"posexplode(array_remove(regexp_extract_all(value, r'{_RECORD_OF_FILE}'), '')) AS (place, record)"
    return (
        project(reader.text(path, wholetext=True), "_metadata.file_path", records_expr)
        .filter("place > 0")
        .drop("place")
    )


def _materialize_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines within each input split and materialize them so that later passes see the same splits.

    Only a line with an odd quote count can open or close a multiline field. If such a line cannot open one, it is
    flagged ``settles`` and resets the quote state: the next line always starts a record. This keeps a stray quote from
    corrupting the rest of the file.
    """
    lines_df = project(
        spark.read.text(path, lineSep="\n"),
        "_metadata.file_path",
        "_metadata.file_size",
        split="_metadata.file_block_start",
        serial="monotonically_increasing_id()",
        line="value",
        size="octet_length(value) + 1",
        is_blank=r"value IN ('', '\r')",
        is_odd="""(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1""",
    )
    return materialize_to_parquet(
        assign(lines_df, settles=f"is_odd AND line NOT RLIKE r'{_UNCLOSED_QUOTE_LINE}'")
    )


def _preceding_rows_window(partition_by: str, order_by: str) -> str:
    return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _compute_split_states(lines_df: DataFrame) -> DataFrame:
    """Return one row per input split with the file-level state needed to parse it independently."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY file_path, split ORDER BY serial)"
    )
    odd_quote_df = project(
        lines_df.filter("is_odd"), *_SPLIT_KEYS, "settles", odd=row_number_expr
    )
    split_stats_df = summarize(
        union_all(
            [
                lines_df.select(
                    *_SPLIT_KEYS, "file_size", "serial", "size", "is_blank"
                ),
                odd_quote_df,
            ]
        ),
        *_SPLIT_KEYS,
        odd_lines="count(odd)",
        last_settling="max(IF(settles, odd, NULL))",
        first_text="min(IF(is_blank, NULL, serial))",
        last_line="max(serial)",
        size="sum(size)",
        file_size="max(file_size)",
    )
    preceding_window = _preceding_rows_window("file_path", "split")
    file_window = "OVER (PARTITION BY file_path)"
    # The summed line sizes overcount by one byte if the file has no trailing LF, and exclude any three-byte BOM.
    missing_trailing_lf = f"sum(size) {file_window} - file_size IN (1, -2) AND split = max(split) {file_window}"
    return project(
        assign(
            split_stats_df, odd_before=f"coalesce(sum(odd_lines) {preceding_window}, 0)"
        ),
        *(*_SPLIT_KEYS, "odd_lines", "odd_before"),
        odd_total=f"sum(odd_lines) {file_window}",
        settled_at=f"coalesce(max(odd_before + last_settling) {preceding_window}, 0)",
        header=f"IF(count(first_text) {preceding_window} = 0, first_text, NULL)",
        unterminated=f"IF({missing_trailing_lf}, last_line, NULL)",
    )


def read_large_file_records(spark: SparkSession, path: str) -> DataFrame:
    """Read (file_path, record) rows, splitting each file across tasks according to its size.

    The number of lines with an odd quote count since the last quote state reset determines whether a line starts inside
    quotes. Per-split summaries propagate this state across splits. Only splits with a quoted line break are shuffled.
    """
    lines_df = _materialize_lines(spark, path)
    annotated_df = assign(
        lines_df.join(
            materialize_to_parquet(_compute_split_states(lines_df)), _SPLIT_KEYS
        ),
        is_header="serial <=> header",
        has_lf="NOT serial <=> unterminated",
    )
    # A quote that is never closed does not open a quoted field.
    in_quotes = "((odd_before - settled_at) % 2 = 1 AND odd_before < odd_total)"
    opens_quote = (
        f"(is_odd AND NOT settles AND NOT {in_quotes} AND odd_before + 1 < odd_total)"
    )
    no_multiline = f"odd_lines = 0 AND NOT {in_quotes}"

    preceding_window = _preceding_rows_window("file_path, split", "serial")
    counted_df = assign(
        annotated_df.filter(f"NOT ({no_multiline})"),
        odd_before=f"odd_before + count_if(is_odd) {preceding_window}",
    )
    quote_state_df = assign(
        counted_df,
        settled_at=f"greatest(settled_at, max(IF(settles, odd_before + 1, NULL)) {preceding_window})",
    )
    multiline_df = summarize(
        quote_state_df.filter(f"{in_quotes} OR {opens_quote}"),
        "file_path",
        f"odd_before - int({in_quotes}) AS opened_at",
        line=r"array_join(sort_array(collect_list(struct(split, serial, line))).line, '\n')",
        is_header="bool_or(is_header)",
        has_lf="bool_and(has_lf)",
    )
    records_df = union_all(
        [
            annotated_df.filter(no_multiline),
            quote_state_df.filter(f"NOT {in_quotes} AND NOT {opens_quote}"),
            multiline_df,
        ]
    )
    record_expr = (
        r"IF(has_lf AND endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    return project(
        records_df.filter("NOT is_header"), "file_path", record=record_expr
    ).filter("record <> ''")


def with_fields(records_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array (quotes preserved) and the URL-decoded ``file_name`` derived from ``file_path``."""
    # Using a generator evaluates the regex once instead of once per downstream filter on its result.
    fields_expr = f"explode(array(regexp_extract_all(record || ',', r'({_FIELD}),')))"
    file_name_expr = (
        "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))"
    )
    return project(records_df, "*", fields=fields_expr, file_name=file_name_expr)


def field_count_checks(source: Source) -> dict[str, str]:
    """Return SQL predicates that detect a field count mismatch with the source schema, keyed by reject reason."""
    expected_count = len(source.columns)
    return {
        "too_few_fields": f"size(fields) < {expected_count}",
        "too_many_fields": f"size(fields) > {expected_count}",
    }


def _unquote_expr(field: str) -> str:
    is_quoted = (
        f"""startswith({field}, '"') AND endswith({field}, '"') AND {field} <> '"'"""
    )
    return f"""nullif(IF({is_quoted}, replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field}), '')"""


def validate_records(records_df: DataFrame, source: Source) -> ValidationResult:
    """Map ``fields`` to source columns by position, after ``file_name``. Reject records with the wrong field count."""
    accepted_df, rejected_df = validate_rows(records_df, field_count_checks(source))
    column_exprs = {
        name: _unquote_expr(f"fields[{index}]")
        for index, name in enumerate(source.columns)
    }
    return ValidationResult(
        project(accepted_df, "file_name", **column_exprs),
        project(
            rejected_df,
            "file_name",
            "record",
            "reject_reason",
            fields=f"transform(fields, it -> {_unquote_expr('it')})",
        ),
    )

"""Reassemble review records that an upstream CSV load split at newlines embedded in their comments.

A split record spans multiple rows. The first (*head*) has the IDs, the score and the start of the comment, but no
timestamps. Each continuation line has its text in the leading columns, split at every comma, and the last (*tail*) ends
with the two timestamps. The fragments share no join key, so they can only be associated by line number.

The ``salvage`` column holds the outcome: 'whole' (never split), 'rejoined', 'head_only' (end not found), 'tail_only'
(start, and therefore IDs, not found) or 'fragment' (neither found). No text is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.parsing import as_int, as_text, as_time
from tillhouse.layers.silver import clean_order_reviews
from tillhouse.operators.columns import assign, summarize
from tillhouse.operators.dedup import one_row_per_key, get_rejected_rows
from tillhouse.operators.ordering import (
    RunningAggregate,
    with_slice_id,
    with_running_aggregates,
)
from tillhouse.operators.screening import ValidationResult
from tillhouse.schemas import ORDER_REVIEWS

LINE_KEY_COLUMNS = ["source_file", "line_number"]
LINES_SCHEMA = f"source_file string, line_number bigint, {ORDER_REVIEWS.text_schema}"

*_HEAD_COLUMNS, _MESSAGE, _CREATED, _ANSWERED = ORDER_REVIEWS.columns
# Matches multiple words, or a single word with no digits. Neither can be a valid ID.
_FREE_TEXT_PATTERN = r"\S\s+\S|^[^\d\p{L}]*+\p{L}\D*+$"
_ID_PATTERN = r"^[ \x22]*+(?=\S*\d)(?=\S*\p{L})\S++[ \x22]*+$"


def _classify_row() -> str:
    """Return a SQL expression that classifies a row as 'head', 'middle', 'tail' or 'whole' from its own fields."""
    is_timestamp = {
        column: f"{as_time(column)} IS NOT NULL" for column in ORDER_REVIEWS.columns
    }
    id_is_free_text, has_id = (
        " OR ".join(
            f"coalesce({column}, '') RLIKE r'{pattern}'"
            for column in ("review_id", "order_id")
        )
        for pattern in (_FREE_TEXT_PATTERN, _ID_PATTERN)
    )
    no_timestamps = " AND ".join(
        f"{as_text(column)} IS NULL" for column in (_CREATED, _ANSWERED)
    )
    no_score = f"{as_int('review_score')} IS NULL"
    return f"""CASE
        WHEN {is_timestamp["order_id"]} OR {is_timestamp["review_score"]} THEN 'tail'
        WHEN {no_timestamps} AND {is_timestamp["review_comment_title"]} AND {is_timestamp[_MESSAGE]} THEN 'tail'
        WHEN {no_score} AND ({id_is_free_text}) AND ({" OR ".join(is_timestamp.values())}) THEN 'tail'
        WHEN NOT ({has_id}) AND ({id_is_free_text} OR {no_score} AND {no_timestamps}) THEN 'middle'
        WHEN {no_timestamps} THEN 'head'
        ELSE 'whole' END"""


def _realign_columns(fragments: DataFrame) -> DataFrame:
    """Move the comment text and timestamps of middle and tail rows back to their correct columns."""
    indexed_df = assign(
        assign(fragments, fields=f"array({', '.join(ORDER_REVIEWS.columns)})"),
        present="array_max(transform(fields, (field, index) -> IF(field IS NULL, 0, index + 1)))",
        last_filled="array_max(transform(fields, (field, index) -> IF(field <> '', index, 0)))",
        first_time=f"array_min(transform(fields, (field, index) -> IF({as_time('field')} IS NULL, NULL, index)))",
    )
    # Treat the last two non-empty fields as the timestamps, even if one is unparseable, unless the only timestamp
    # directly follows free text.
    follows_text = r"last_filled = 1 OR coalesce(get(fields, last_filled - 1), '') RLIKE r'\p{L}{2}'"
    timestamp_offset = f"IF(first_time = last_filled AND ({follows_text}), last_filled, greatest(last_filled - 1, 0))"
    column_exprs = dict.fromkeys(_HEAD_COLUMNS, "NULL") | {
        _MESSAGE: "array_join(slice(fields, 1, comment_fields), ',', '')",
        _CREATED: "get(fields, comment_fields)",
        _ANSWERED: "get(fields, comment_fields + 1)",
    }
    with_offset_df = assign(
        indexed_df, comment_fields=f"IF(kind = 'tail', {timestamp_offset}, present)"
    )
    realigned_df = assign(
        with_offset_df,
        **{
            column: f"IF(kind = 'head', {column}, {expr})"
            for column, expr in column_exprs.items()
        },
    )
    return realigned_df.select(fragments.columns)


def _classify_outcome(has_head: str, has_tail: str) -> str:
    return f"""CASE WHEN {has_head} AND {has_tail} THEN 'rejoined'
                    WHEN {has_head} THEN IF({as_text(_MESSAGE)} IS NULL, 'whole', 'head_only')
                    WHEN {has_tail} THEN 'tail_only' ELSE 'fragment' END"""


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge consecutive lines into records, starting a new record at each head and after each tail.

    A large file spans multiple slices.
    """
    partition_by = LINE_KEY_COLUMNS[:1]
    order_by = LINE_KEY_COLUMNS[1:]
    lagged_df = with_running_aggregates(
        with_slice_id(fragments, LINE_KEY_COLUMNS),
        partition_by,
        order_by,
        previous=RunningAggregate("max", "struct(line_number, kind)"),
    )
    is_continuation = "kind <> 'head' AND previous.kind <> 'tail' AND previous.line_number = line_number - 1"
    boundaries_df = assign(
        lagged_df, starts_at=f"IF({is_continuation}, NULL, line_number)"
    )
    records = summarize(
        with_running_aggregates(
            boundaries_df,
            partition_by,
            order_by,
            started_at=RunningAggregate("max", "starts_at"),
        ),
        "source_file",
        "coalesce(starts_at, started_at) AS first_line",
        line_count="count(*)",
        has_head="bool_or(kind = 'head')",
        has_tail="bool_or(kind = 'tail')",
        **{
            column: f"max({column})" for column in (*_HEAD_COLUMNS, _CREATED, _ANSWERED)
        },
        **{
            _MESSAGE: rf"array_join(sort_array(collect_list(struct(line_number, {_MESSAGE}))).{_MESSAGE}, '\n', '')"
        },
    )
    return assign(records, salvage=_classify_outcome("has_head", "has_tail"))


def _extract_fragments(raw_df: DataFrame) -> DataFrame:
    return _realign_columns(
        assign(raw_df, kind=_classify_row()).filter("kind <> 'whole'")
    )


def reassemble_review_lines(lines: DataFrame) -> ValidationResult:
    """Reassemble numbered export lines into silver-cleaned reviews with their source position and salvage outcome.

    Lines are never merged across a numbering gap, since the missing lines may contain a record boundary.
    Rows with the same file and line number are deduplicated by keeping the greatest and rejecting the rest.
    """
    deduped_df = one_row_per_key(lines, LINE_KEY_COLUMNS)
    intact_df = assign(
        deduped_df.filter(f"{_classify_row()} = 'whole'"),
        first_line="line_number",
        line_count="1L",
        salvage="'whole'",
    )
    columns = (
        "source_file",
        "first_line",
        "line_count",
        *ORDER_REVIEWS.columns,
        "salvage",
    )
    records = intact_df.select(*columns).union(
        _merge_fragments(_extract_fragments(deduped_df)).select(*columns)
    )
    return ValidationResult(
        clean_order_reviews(records), get_rejected_rows(lines, LINE_KEY_COLUMNS)
    )


def salvage_spilled_reviews(raw_df: DataFrame, use_row_order: bool) -> DataFrame:
    """Recover split reviews from a table with no line numbers, applying silver cleaning and adding the outcome.

    Without ``use_row_order``, fragments are realigned but not merged. With it, ``raw_df`` must provide each row's
    stored position as ``source_file`` and ``line_number``, and adjacent fragments are merged. This is only correct
    if the rows were never reordered, so every multi-row record is flagged with ``rests_on_row_order``.
    """
    if use_row_order:
        records = assign(
            _merge_fragments(_extract_fragments(raw_df)),
            rests_on_row_order="line_count > 1",
        )
    else:
        records = assign(
            _extract_fragments(raw_df),
            salvage=_classify_outcome("kind = 'head'", "kind = 'tail'"),
            rests_on_row_order="false",
        )
    recovered_df = records.filter("salvage <> 'whole'")
    return clean_order_reviews(
        recovered_df.select(*ORDER_REVIEWS.columns, "salvage", "rests_on_row_order")
    )

"""Row-level validation that separates rows to load from rows to quarantine."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.operators.columns import assign


class ValidationResult(NamedTuple):
    """The accepted rows, and the rejected rows with their ``reject_reason``."""

    accepted: DataFrame
    rejected: DataFrame


def any_null(*columns: str) -> str:
    """Build a SQL predicate that is true if any of ``columns`` is null."""
    return "(" + " OR ".join(f"{column} IS NULL" for column in columns) + ")"


def reject_reason_expr(reject_rules: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the reason of the first matching rule, or null if none match."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{reason}'"
            for reason, condition in reject_rules.items()
        )
        + " END"
    )


def filter_valid_rows(rows: DataFrame, reject_rules: Mapping[str, str]) -> DataFrame:
    """Return the rows that match no reject rule. Predicates stay separate so Spark can push each one down."""
    return rows.filter(
        " AND ".join(f"NOT ({condition})" for condition in reject_rules.values())
    )


def validate_rows(rows: DataFrame, reject_rules: Mapping[str, str]) -> ValidationResult:
    """Split ``rows`` by ``reject_rules``, which maps each reason to a predicate that must never evaluate to null."""
    rejected = rows.filter(
        " OR ".join(f"({condition})" for condition in reject_rules.values())
    )
    return ValidationResult(
        filter_valid_rows(rows, reject_rules),
        assign(rejected, reject_reason=reject_reason_expr(reject_rules)),
    )

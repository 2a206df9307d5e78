"""Data-quality operators: flags, reasons and the split of a table into passed and error rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_flag(c: Column | str) -> Column:
    """1 when null, else 0."""
    return _col(c).isNull().cast("int")


def null_text_flag(c: Column | str) -> Column:
    """``'True'``/``'False'`` text for null."""
    return F.when(_col(c).isNull(), F.lit("True")).otherwise(F.lit("False"))


def null_float_flag(c: Column | str) -> Column:
    """1.0/0.0 for null."""
    return _col(c).isNull().cast("double")


def any_null(columns: Sequence[str]) -> Column:
    """True when any listed column is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def require_non_empty(df: DataFrame, name: str) -> None:
    """Fail the run when an input has no rows."""
    if df.isEmpty():
        raise ValueError(f"input table {name!r} is empty")


def error_reasons(rules: Sequence[tuple[Column, str]]) -> Column:
    """Concatenate the text of each failed rule, in rule order; null when none failed.

    ``rules`` pairs a boolean *failed* column with its message (each message
    carries its own separator, such as ``'Invalid GH code; '``).
    """
    parts = [F.when(failed, F.lit(text)).otherwise(F.lit("")) for failed, text in rules]
    joined = F.concat(*parts)
    return F.when(joined != "", joined)


def errors_per_rule(df: DataFrame, rules: Sequence[tuple[Column, str]], rule_col: str = "rule") -> DataFrame:
    """One output row per (input row, failed rule), in a single scan of ``df``."""
    tags = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for failed, name in rules]))
    return df.withColumn(rule_col, F.explode(tags))


def tag_errors(error_type: str, description: str, flagging: int = 1) -> dict[str, Column]:
    """The three error tag columns of a master-data error row."""
    return {
        "error_type": F.lit(error_type),
        "error_description": F.lit(description),
        "flagging": F.lit(flagging).cast("int"),
    }


MISSING_FIELDS = ("Missing Required Fields", "One or more required fields are missing.")
DUPLICATE_COLUMNS = ("Duplicate Column", "Duplicate records based on the specified columns.")
PK_CHECK_FAILURE = ("PK_CHECK_FAILURE", "Duplicate primary key or missing required field(s).")

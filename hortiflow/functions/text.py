"""Text column expressions: blanks, defaults, white-space faults, keys and normalisation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn the empty string into null in every text column; other blanks stay."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[
        F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) if name in text_cols else F.col(f"`{name}`")
        for name in df.columns
    ])


def fill_text(c: Column | str, default: str = "N/A", aliases: Iterable[str] = ("nan",)) -> Column:
    """Null, and any alias text such as ``'nan'``, become ``default``."""
    c = _col(c)
    aliases = list(aliases)
    filled = F.coalesce(c, F.lit(default))
    if aliases:
        filled = F.when(c.isin(aliases), F.lit(default)).otherwise(filled)
    return filled


def leading_space(c: Column | str) -> Column:
    """Text starting with a space; null is never a fault."""
    return F.coalesce(_col(c).startswith(" "), F.lit(False))


def trailing_space(c: Column | str) -> Column:
    """Text ending with a space; null is never a fault."""
    return F.coalesce(_col(c).endswith(" "), F.lit(False))


def doubled_space(c: Column | str) -> Column:
    """Text holding two white-space characters in a row; null is never a fault."""
    return F.coalesce(_col(c).rlike(r"\s{2,}"), F.lit(False))


def whitespace_fault(c: Column | str) -> Column:
    """Leading, trailing or doubled white space: the faults that break exact key matches."""
    return leading_space(c) | trailing_space(c) | doubled_space(c)


# White space for profiling: space, tab, carriage return and line feed.
_BLANK_ONLY = r"^[ \t\r\n]*$"
_PADDED = r"(^[ \t\r\n])|([ \t\r\n]$)"


def is_blank(c: Column | str) -> Column:
    """Non-null text that is empty or only white space."""
    c = _col(c)
    return c.isNotNull() & c.rlike(_BLANK_ONLY)


def is_padded(c: Column | str) -> Column:
    """Non-empty text starting or ending with white space."""
    c = _col(c)
    return c.isNotNull() & (F.length(c) > 0) & c.rlike(_PADDED)


def surrogate_key(parts: Sequence[Column | str], always_text: Sequence[Column | str] = (),
                  sep: str = "_") -> Column:
    """Join key parts with ``sep``; a null among ``parts`` nulls the key, ``always_text`` parts never do."""
    cols = [_col(p) for p in parts] + [F.coalesce(_col(p).cast("string"), F.lit("NaT")) for p in always_text]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(c)
    return F.concat(*pieces)


def regex_normalize(c: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered, unanchored regex substitutions."""
    out = _col(c)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def normal_code(c: Column | str) -> Column:
    """Code normal form for fuzzy matching: outer white space trimmed, lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def first_match_rate(category: Column | str, measure: Column | str,
                     rates: Sequence[tuple[str, float]]) -> Column:
    """The first substring of ``rates`` found in ``category`` picks the rate applied to ``measure``.

    A null category or no match gives 0; a null measure with a matching rate gives null.
    """
    category, measure = _col(category), _col(measure)
    expr = F.lit(0.0)
    for needle, rate in reversed(list(rates)):
        expr = F.when(category.contains(needle), measure * F.lit(float(rate))).otherwise(expr)
    return F.when(category.isNull(), F.lit(0.0)).otherwise(expr)


def string_match(c: Column | str, kind: str, pattern: str) -> Column:
    """Case-sensitive test: 'contains', 'prefix', 'suffix' or 'regex'; null text never matches."""
    c = _col(c)
    tests = {"contains": c.contains, "prefix": c.startswith, "suffix": c.endswith, "regex": c.rlike}
    return F.coalesce(tests[kind](pattern), F.lit(False))

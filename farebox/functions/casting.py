"""Type trip text by column name.

Two policies share one set of rules:

* ``strict``: a field that is neither a null spelling nor typeable fails the job
  (integer codes accept ``1`` and ``1.0`` but not ``1.5`` or ``abc``; times must be
  valid wall-clock values). Loads use this policy.
* ``lenient``: such a field becomes NULL. Reports over the whole feed use this.

Everything stays inside Catalyst expressions (``try_cast``, ``raise_error``) so the
typing runs in whole-stage generated code, never in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.nulls import null_if_token
from farebox.schemas import YELLOW_TYPES

# Spark's casts also accept dates as times, years as dates and letters after numbers.
_WHOLE = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$|^\s*[+-]?(?i:inf|infinity)\s*$"
_TIME = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?\s*$"


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def integer_value(col: Column | str) -> Column:
    """Integer code as BIGINT, NULL when the text is not a whole number.

    ``1`` and ``1.0`` give 1 while ``1.5`` is detected rather than truncated; a whole number
    beyond BIGINT gives NULL. Only the text before the point is cast, as a ``try_cast`` of
    ``1.0`` to BIGINT fails, which takes several times as long.
    """
    text = _text(col)
    return F.when(text.rlike(_WHOLE), F.substring_index(text, ".", 1).try_cast("bigint"))


def double_value(col: Column | str) -> Column:
    text = _text(col)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def timestamp_value(col: Column | str) -> Column:
    """Zoneless wall-clock timestamp; an impossible date gives NULL."""
    text = _text(col)
    return F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def typed_value(col: Column | str, kind: str) -> Column:
    """Lenient typing of one text column to ``kind`` (bigint, double, timestamp_ntz, string)."""
    if kind == "bigint":
        return integer_value(col)
    if kind == "double":
        return double_value(col)
    if kind == "timestamp_ntz":
        return timestamp_value(col)
    if kind == "string":
        return _text(col)
    raise ValueError(f"unsupported column kind: {kind}")


def _checked_value(text: Column, kind: str, name: str, apart: bool) -> Column:
    """The value of a named text column; text that cannot be typed fails the query.

    Spark's cast reads text as the pattern for numbers does if it has no outer blanks, ends in a
    digit or point and is not hexadecimal, so most numbers need not be matched with the pattern.

    ``apart`` keeps the projection out of the code that Spark writes for a whole stage, as any
    higher-order function does. With the checks of many columns that code would pass the 8,000 bytes
    up to which Java compiles a method, and typing would take several times as long.
    """
    if kind == "string":
        return text

    def typed(t: Column) -> Column:
        if kind != "double":
            return typed_value(t, kind)
        plain = (t >= "!") & F.substring(t, -1, 1).between("!", "9") & ~F.contains(t, F.lit("x")) & ~F.contains(t, F.lit("X"))
        return F.when(plain | t.rlike(_NUMBER), t.try_cast("double"))

    value = F.transform(F.array(text), typed)[0] if apart else typed(text)
    message = F.concat(F.lit(f"cannot type column {name} as {kind}: '"), text, F.lit("'"))
    return F.coalesce(value, F.when(text.isNotNull(), F.raise_error(message)))


def strict_value(col: Column | str, kind: str, name: str) -> Column:
    """Like :func:`typed_value` but fails the query on text that cannot be typed."""
    text = _text(col)
    value = typed_value(text, kind)
    if kind == "string":
        return value
    bad = text.isNotNull() & value.isNull()
    message = F.concat(F.lit(f"cannot type column {name} as {kind}: '"), text, F.lit("'"))
    return F.when(bad, F.raise_error(message)).otherwise(value)


def untypeable(col: Column | str, kind: str) -> Column:
    """True when a non-NULL text field cannot be typed to ``kind``."""
    text = _text(col)
    if kind == "string":
        return F.lit(False)
    return text.isNotNull() & typed_value(text, kind).isNull()


def type_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True,
                 normalize: bool = True) -> DataFrame:
    """Type the named text columns of ``df``; other columns pass through as they are.

    Columns are matched by name (case-insensitively, as Spark resolves names), so a
    file whose header lists the columns in another order types correctly.

    The work is laid out in stacked projections (null spellings, then values) so
    each field's text is normalised once and the later step refers to it by name;
    plans stay small and nothing is computed twice.
    """
    lookup = {k.lower(): v for k, v in types.items()}
    kinds = {c: lookup.get(c.lower()) for c in df.columns}
    targets = [c for c in df.columns if kinds[c] is not None]
    if not targets:
        return df
    text_name = {c: f"__text_{i}" for i, c in enumerate(targets)}
    passthrough = [F.col(c) for c in df.columns if kinds[c] is None]
    texts = df.select(*passthrough, *[
        (null_if_token(c) if normalize else F.col(c)).alias(text_name[c]) for c in targets])
    out = []
    for c in df.columns:
        if kinds[c] is None:
            out.append(F.col(c))
            continue
        text = F.col(text_name[c])
        value = _checked_value(text, kinds[c], c, apart=c == targets[0]) if strict else typed_value(text, kinds[c])
        out.append(value.alias(c))
    return texts.select(*out)


def type_yellow(df: DataFrame, strict: bool = True, order: Iterable[str] | None = None) -> DataFrame:
    """Type yellow trip text by name.

    Output: columns not declared for yellow trips first (kept as text, e.g. a
    ``source_file`` tag), then the declared columns in their declared order.
    ``order`` overrides the leading columns (e.g. ``["index"]``).
    """
    typed = type_columns(df, YELLOW_TYPES, strict=strict)
    present = set(typed.columns)
    declared = [c for c in YELLOW_TYPES if c in present]
    lead = list(order) if order is not None else [c for c in typed.columns if c not in YELLOW_TYPES]
    return typed.select(*lead, *declared)

"""Turn CSV null spellings into real NULLs, as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schemas import NULL_TOKENS


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_token(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the text equals one of ``tokens`` exactly (case and blanks matter).

    Given a column name, the test is built as one SQL expression (planned as a
    hash-set lookup), which keeps building wide projections cheap.
    """
    if isinstance(col, str):
        name = "`" + col.replace("`", "``") + "`"
        spelled = ", ".join(_sql_text(t) for t in tokens)
        return F.expr(f"CASE WHEN {name} IN ({spelled}) THEN NULL ELSE {name} END")
    return F.when(~col.isin(list(tokens)), col)


def normalize_nulls(df: DataFrame, columns: Iterable[str] | None = None,
                    tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Replace null spellings by NULL in the given text columns, keeping column order.

    Columns not listed (by default: every non-string column) pass through unchanged.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    targets = set(columns) if columns is not None else string_cols
    toks = list(tokens)
    return df.select(*[
        null_if_token(c, toks).alias(c) if c in targets else F.col(c)
        for c in df.columns
    ])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column, keeping names, order and types."""
    out = []
    for f in df.schema.fields:
        if f.dataType.simpleString() in ("double", "float"):
            out.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)

"""Null-like text in raw cells."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts read as missing values: pandas' default NA strings, matched exactly
# (case and surrounding blanks matter).
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_token(cell: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the cell equals one of ``tokens`` exactly, else the cell unchanged."""
    return F.when(~cell.isin(list(tokens)), cell)


def normalize_nulls(df: DataFrame, columns: Iterable[str], tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Apply :func:`null_if_token` to ``columns`` of ``df``, keeping column order."""
    tokens = list(tokens)
    return df.withColumns({c: null_if_token(F.col(c), tokens) for c in columns})

"""Text keys for grouping spellings that differ only in case, spacing or Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _normal(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).casefold()


def _normalize_batch(values: pd.Series) -> pd.Series:
    return values.map(_normal, na_action="ignore")


def normalize_name(column) -> Column:
    """Unicode NFC, surrounding white space removed, inner runs made one space, case-folded.

    Spark has no Unicode normalisation or full case folding built in, so this is
    a vectorised Arrow batch UDF; callers apply it to distinct values only.
    """
    c = F.col(column) if isinstance(column, str) else column
    return pandas_udf(_normalize_batch, "string")(c)


def country_key(country) -> Column:
    """Country code trimmed and upper-cased; null when null or empty."""
    c = F.col(country) if isinstance(country, str) else country
    k = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(k != "", k)

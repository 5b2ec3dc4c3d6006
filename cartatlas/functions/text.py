"""Strict numeric parsing and text normalization."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartatlas.functions import ColumnOrName, as_column

# Spark's casts alone would also accept padding, type suffixes, hexadecimal and literals such as "NaN".
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as `data_type`, returning null if malformed or out of range."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional sign and exponent as a double, returning null if malformed."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return a filter predicate that excludes null and empty strings."""
    return as_column(text) != ""


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the string is empty or contains only spaces."""
    return F.trim(text) == ""


def normalize_text(text: ColumnOrName) -> Column:
    """Trim, lowercase and NFC-normalize a string, returning null if the result is empty.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct values, not to every row.
    """

    @F.pandas_udf("string")
    def normalize_udf(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: unicodedata.normalize("NFC", value.lower()) or None,
            na_action="ignore",
        )

    return normalize_udf(F.trim(text))

"""Cleaning of free-text labels: white space, Unicode form and letter case.

Clients and exports spell the same label in many ways ("Organic", " organic",
"ORGANIC  "). Cleaning trims and collapses white space, brings text to Unicode
NFC and maps it case-insensitively onto the canonical spelling of its domain.
Everything but NFC is a built-in Spark expression; NFC has no built-in, so it
is one small Arrow-batched pandas UDF over the column.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def squash_spaces(col: Column) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(trimmed(col), r"\s+", " ")


@pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def nfc(col: Column) -> Column:
    """Unicode NFC form of a string column; null stays null."""
    return _nfc(col)


def trimmed(col: Column) -> Column:
    """Text without white space at both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def canonical_label(col: Column, domain: Iterable[str], normalise_unicode: bool = False, collapse: bool = True) -> Column:
    """Map a label onto its canonical spelling in domain, ignoring case and spacing.

    With collapse=False only white space at both ends is ignored.

    Values outside the domain become null; use label_in_domain to tell them
    apart from stored nulls. The domain is a short literal list, so the lookup
    is a literal map expression.
    """
    cleaned = squash_spaces(col) if collapse else trimmed(col)
    if normalise_unicode:
        cleaned = nfc(cleaned)
    pairs = []
    for value in domain:
        pairs += [F.lit(value.lower()), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), F.lower(cleaned))


def clean_city(col: Column) -> Column:
    """City name cleaned: spacing squashed, NFC form, each word capitalised."""
    return F.initcap(nfc(squash_spaces(col)))


def city_key(col: Column) -> Column:
    """Comparison key of a city: cleaned, NFC and lower case."""
    return F.lower(nfc(squash_spaces(col)))

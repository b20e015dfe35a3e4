"""Symbols as values: normalising, slugs, asset classes and comma lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Symbols that are crypto; every other symbol is an equity.
CRYPTO_SYMBOLS = ("BTC-USD",)
# First dates of a full-history load, per asset class.
DEFAULT_START = {"crypto": "2017-01-01", "equity": "2015-01-01"}


def strip(text: Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def normalize(symbol: Column) -> Column:
    """Upper-cased symbol without surrounding white space."""
    return F.upper(strip(symbol))


def slug(symbol: Column) -> Column:
    """Export folder name: lower-cased, trimmed, each ``-`` turned into ``_``."""
    return F.replace(F.lower(strip(symbol)), F.lit("-"), F.lit("_"))


def asset_class(symbol: Column, crypto: tuple[str, ...] = CRYPTO_SYMBOLS) -> Column:
    """``crypto`` for the crypto set (case-insensitive), else ``equity``."""
    return F.when(normalize(symbol).isin([c.upper() for c in crypto]), "crypto").otherwise("equity")


def default_start(asset: Column) -> Column:
    """First date of a full-history load for an asset class."""
    return F.when(asset == "crypto", F.lit(DEFAULT_START["crypto"]).cast("date")).otherwise(
        F.lit(DEFAULT_START["equity"]).cast("date")
    )


def symbol_items(symbols: Column) -> Column:
    """The distinct normalised, non-blank items of a comma list, as an array."""
    items = F.transform(F.split(symbols, ","), lambda s: normalize(s))
    return F.array_distinct(F.filter(items, lambda s: s != ""))

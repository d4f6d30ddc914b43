"""Names of places, compared without regard to case, accents and white space."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecraft.session import ship_package


def place_key(name: str) -> str:
    """Equal for spellings that differ only in case, accents and white space.

    The name is decomposed (NFD), its combining marks are dropped, letters are
    lower-cased, and each run of white space becomes one space.
    """
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return " ".join(plain.lower().split())


def place_keys(name: Column | str) -> Column:
    """:func:`place_key` of a column; use it on distinct names, as it runs in Python."""
    ship_package()

    def keys(names: pd.Series) -> pd.Series:
        return names.map(place_key, na_action="ignore")

    return F.pandas_udf(keys, "string")(name)


def tidy_spaces(name: Column | str) -> Column:
    """The name with every run of white space, no-break spaces included, as one space, and none at its ends."""
    return F.trim(F.regexp_replace(name, r"(?U)[\s\x1C-\x1F]+", " "))

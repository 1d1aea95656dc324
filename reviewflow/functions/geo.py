"""Country normalisation used by the aggregate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country spellings the aggregate folds into ISO codes; exact, case-sensitive matches only.
COUNTRY_ALIASES = {
    "England": "GB",
    "United States": "US",
    "USA": "US",
}


def normalize_country(country: Column, aliases: dict[str, str] | None = None) -> Column:
    """Map exact alias spellings to their code; every other value, NULL included, passes through."""
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    expr = None
    for raw, code in aliases.items():
        expr = F.when(country == raw, F.lit(code)) if expr is None else expr.when(country == raw, F.lit(code))
    return country if expr is None else expr.otherwise(country)

"""Text normalisation. Whitespace means ASCII whitespace; other spaces are ordinary characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketmile.functions.numbers import ColumnOrName, as_column

# Spark has no Unicode normalisation function, but ships ICU for its collations.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def collapse_whitespace(text: ColumnOrName, trim: bool = False) -> Column:
    """Collapse consecutive whitespace to one space; with ``trim``, also strip both ends."""
    collapsed = F.regexp_replace(text, r"\s+", " ")
    return F.trim(collapsed) if trim else collapsed


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or all whitespace."""
    return ~as_column(text).rlike(r"\S")


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check that the pattern matches the whole text, including a final newline (unlike ``$``)."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def strip_accents(text: ColumnOrName, compatibility: bool = False) -> Column:
    """Decompose the text (NFD, or NFKD with ``compatibility``) and drop its combining marks."""
    text = as_column(text)
    decomposed = F.reflect(
        F.lit(_NORMALIZER_CLASS), F.lit("decompose"), text, F.lit(compatibility)
    )
    return F.when(text.isNotNull(), F.regexp_replace(decomposed, r"\p{M}+", ""))


def normalise_name(text: ColumnOrName) -> Column:
    """Normalise a place name's case, accents, Unicode form and whitespace."""
    return collapse_whitespace(strip_accents(F.lower(text)), trim=True)


def words(text: ColumnOrName) -> Column:
    """Extract all words in order, normalising case, accents and Unicode form."""
    # Uppercasing first also case-folds letters such as the sharp s, which lowercasing preserves.
    normalised = F.lower(strip_accents(F.upper(text), compatibility=True))
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0)

"""Cleaning and tokenizing comment text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    greatest,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    replace,
    size,
    transform,
)

# Whitespace characters in code point order. By default, Spark's trim removes only the ASCII
# space. The zero-width space U+200B is not treated as whitespace.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ASCII_WORD = r"\p{Alpha}+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Replace newlines with spaces, trim whitespace and convert null to an empty string."""
    return coalesce(strip(replace(text, lit("\n"), lit(" "))), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace, and so cannot be scored."""
    return coalesce(ltrim(text, lit(WHITE_SPACE)) == "", lit(True))


def words(text: Column | str, limit: int | None = None) -> Column:
    """Tokenize text into lowercase runs of ASCII letters, keeping the first ``limit`` if set."""
    tokens = regexp_extract_all(text, lit(_ASCII_WORD), 0)
    limited_tokens = tokens if limit is None else F.slice(tokens, 1, limit)
    # Lowercase after tokenizing; otherwise the Kelvin sign would become an ASCII "k".
    return transform(limited_tokens, lambda word: lower(word))


def bigrams(tokens: Column) -> Column:
    """Return each pair of consecutive tokens, joined by a space."""
    leading_tokens = F.slice(tokens, 1, greatest(size(tokens) - 1, lit(0)))
    return transform(
        leading_tokens, lambda token, index: concat_ws(" ", token, tokens[index + 1])
    )

"""Column expressions for word tokenization, name normalization and URL slugs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    substring_index,
    transform,
    trim,
)

# Word characters: Unicode letters and decimal digits.
WORD_CHARACTERS = r"\p{L}\p{Nd}"
SLUG_LENGTH = 200


def terms(text: Column | str) -> Column:
    """Split text into lowercase words in order, with no accent folding, stemming or filtering."""
    words = regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]++"), 0)
    return transform(words, lower)


def normalize_whitespace(name: Column | str) -> Column:
    """Lowercase and trim a name, collapsing each run of Unicode whitespace to a single space."""
    return trim(regexp_replace(lower(name), r"\p{IsWhite_Space}+", " "))


def normalize_alphanumeric(name: Column | str) -> Column:
    """Lowercase a name and remove all non-alphanumeric characters."""
    return regexp_replace(lower(name), f"[^{WORD_CHARACTERS}]+", "")


def last_path_segment(path: Column | str) -> Column:
    """Return the part of a path or URL after the last slash."""
    return substring_index(path, "/", -1)


def slug(url: Column | str) -> Column:
    """Derive a notice's key from the last segment of its URL, ignoring trailing slashes."""
    return substring(last_path_segment(btrim(url, lit("/"))), 1, SLUG_LENGTH)

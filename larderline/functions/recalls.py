"""Extract the company, product, date and affected states from recall notices."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    contains,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    split,
    when,
)

from larderline.functions.codes import STATES, State
from larderline.functions.text import WORD_CHARACTERS

# Titles have the form "Company – Product"; the first hyphen or en dash is the delimiter.
COMPANY_PATTERN = r"^(.+?)\s*[-–]\s*"
PRODUCT_PATTERN = r"[-–]\s*(.+)$"

# yyyy, yyyy-M or yyyy-M-d; a time and a zone may follow the day.
DATE_PATTERN = r"(?s)\A\s*[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[T ].*)?)?)?\s*\z"

STATE_SEPARATOR = ", "


def company(title: str) -> Column:
    """Extract the company from a recall title; empty if the title has no dash."""
    return regexp_extract(title, COMPANY_PATTERN, 1)


def extract_product(title: str) -> Column:
    """Extract the product from a recall title; empty if the title has no dash."""
    return regexp_extract(title, PRODUCT_PATTERN, 1)


def parse_notice_date(text: str) -> Column:
    """Parse the date without time zone conversion; null for free text and invalid dates."""
    return when(regexp_like(text, lit(DATE_PATTERN)), col(text).try_cast("date"))


def extract_states(text: str, whole_words: bool = False) -> Column:
    """Return an array of abbreviations for the states mentioned in a text, in region code order.

    Abbreviations must be uppercase; names are case-insensitive. Unless ``whole_words`` is set,
    substrings also match, so "Victorian" matches VIC, but "CONTACT" also matches NT and ACT.
    """
    lowercased = lower(text)

    def matches_substring(state: State) -> Column:
        has_abbreviation = contains(text, lit(state.abbreviation))
        return has_abbreviation | contains(lowercased, lit(state.name.lower()))

    def matches_whole_word(state: State) -> Column:
        boundary = f"[^{WORD_CHARACTERS}]"
        pattern = rf"(?:\A|{boundary})(?:{state.abbreviation}|(?i:{state.name}))(?:{boundary}|\z)"
        return matches_substring(state) & regexp_like(text, lit(pattern))

    return _filter_states(matches_whole_word if whole_words else matches_substring)


def join_states(states: Column | str) -> Column:
    """Join an array of abbreviations into the delimited string stored in the tables."""
    return concat_ws(STATE_SEPARATOR, states)


def split_states(text: Column | str) -> Column:
    """Split the output of ``join_states`` into an array; an empty string yields an empty array."""
    return array_remove(split(text, STATE_SEPARATOR), "")


def _filter_states(is_mentioned: Callable[[State], Column]) -> Column:
    return split_states(
        join_states(
            array([when(is_mentioned(state), state.abbreviation) for state in STATES])
        )
    )

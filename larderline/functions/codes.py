"""Classification codes used by the statistical feeds, and their display names."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, try_element_at


class State(NamedTuple):
    code: str
    abbreviation: str
    name: str


# Australia's states and territories, ordered by statistical region code.
STATES = (
    State("1", "NSW", "New South Wales"),
    State("2", "VIC", "Victoria"),
    State("3", "QLD", "Queensland"),
    State("4", "SA", "South Australia"),
    State("5", "WA", "Western Australia"),
    State("6", "TAS", "Tasmania"),
    State("7", "NT", "Northern Territory"),
    State("8", "ACT", "Australian Capital Territory"),
)
STATE_NAMES = {state.code: state.name for state in STATES}
STATE_ABBREVIATIONS = {state.code: state.abbreviation for state in STATES}

# The headline industries of the retail feed, as published.
INDUSTRY_NAMES = {
    "20": "Food retailing",
    "41": "Clothing, footwear and personal accessory retailing",
    "42": "Department stores",
    "43": "Household goods retailing",
    "44": "Other retailing",
    "45": "Cafes, restaurants and takeaway food services",
}
FOOD_INDUSTRY = "20"

# The headline categories of the price index feed, as published.
INDEX_NAMES = {
    "10001": "All groups CPI",
    "20001": "Food and non-alcoholic beverages",
}
ALL_GROUPS_INDEX = "10001"
FOOD_INDEX = "20001"


def decode(code_col: str, names: Mapping[str, str]) -> Column:
    """Map a code column to names by exact string match. Unknown codes pass through."""
    code = col(code_col).cast("string")
    lookup = map_from_arrays(lit(list(names)), lit(list(names.values())))
    return coalesce(try_element_at(lookup, code), code)

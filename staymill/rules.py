"""Business rules for missing values, valid listings and short-term stays."""

from dataclasses import dataclass

ENTIRE_HOME = "Entire home/apt"

# The room types that the source publishes. Any other spelling is an error.
ROOM_TYPES = (ENTIRE_HOME, "Private room", "Shared room", "Hotel room")

# Placeholder strings that spreadsheets and export tools write for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# A listing that can be booked for fewer nights than this is a short-term rental.
SHORT_TERM_NIGHTS = 30


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules that a raw row must pass to be loaded."""

    room_types: tuple[str, ...] = ROOM_TYPES
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    lowest_rating: float = 1
    highest_rating: float = 5
    max_text_length: int = 100


DEFAULT_RULES = CleaningRules()

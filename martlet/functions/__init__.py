"""Column expressions shared by the operators."""

from martlet.functions.dates import (build_calendar, calendar_span, date_key_of,
                                     day_of_week_monday1, key_of_date_literal)
from martlet.functions.numbers import round_ratio
from martlet.functions.text import normalise_text

__all__ = [
    "build_calendar", "calendar_span", "date_key_of", "day_of_week_monday1",
    "key_of_date_literal", "round_ratio", "normalise_text",
]

"""Column expressions shared by the operators; all are built-in Spark functions."""

from riverbed.functions.text import first_item, first_token, suffix_key, utf8_text
from riverbed.functions.time import clock_text, date_plus_clock, prefix_date, shift_by_offset
from riverbed.functions.units import fraction_of_percent, number_before, with_unit
from riverbed.functions.render import render_stat

__all__ = [
    "first_item", "first_token", "suffix_key", "utf8_text",
    "clock_text", "date_plus_clock", "prefix_date", "shift_by_offset",
    "fraction_of_percent", "number_before", "with_unit", "render_stat",
]

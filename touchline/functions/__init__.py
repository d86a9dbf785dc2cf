"""Column expressions: pure functions from Columns to a Column.

They compile to JVM expressions, so they stay inside whole-stage code
generation and push no data through Python.
"""

from touchline.functions.dates import kickoff_timestamp, parse_day_first_date, season_label
from touchline.functions.odds import (clean_price, expected_value, implied_probabilities,
                                      overround, value_flag)
from touchline.functions.outcomes import (label_indicator, predicted_class, result_label,
                                          result_strength)
from touchline.functions.text import normalize_selection, strip_outer_whitespace
from touchline.functions.ratios import safe_ratio

__all__ = [
    "kickoff_timestamp", "parse_day_first_date", "season_label",
    "clean_price", "expected_value", "implied_probabilities", "overround", "value_flag",
    "label_indicator", "predicted_class", "result_label", "result_strength",
    "normalize_selection", "strip_outer_whitespace", "safe_ratio",
]

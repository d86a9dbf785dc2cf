"""Plain SQL statements of what some queries return, over the input tables
registered as views under their own names.  They serve as independent
statements of the expected results in tests."""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))


def statement(name: str) -> str:
    """The SQL text of ``name``.sql.  ``{other}`` stands for the statement
    of ``other``.sql as a subquery, and ``{rows}`` for the scored
    market-forecast rows shared by the metric statements."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    text = text.replace("{rows}", "{market_forecast_rows}")
    return re.sub(r"\{([a-z_]+)\}", lambda m: statement(m.group(1)), text)

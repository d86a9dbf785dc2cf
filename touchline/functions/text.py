"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: ASCII tab to carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line
# and paragraph separators, narrow no-break space, medium mathematical space
# and ideographic space.  Spelt out so the rule does not depend on a regex
# engine's notion of \s.
WHITESPACE_CLASS = (r"[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

_OUTER_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Canonical spelling of every selection the price feed uses, by upper case.
SELECTION_NAMES = {
    "H": "H", "D": "D", "A": "A",
    "OVER": "Over", "UNDER": "Under",
    "HOME": "Home", "AWAY": "Away",
}


def strip_outer_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    Case, inner spacing and accents are kept, and a name made only of white
    space becomes empty text.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_WHITESPACE, "")


def normalize_selection(col: Column | str) -> Column:
    """Trim a feed selection and map it case-insensitively to its canonical name.

    Values outside the known set are returned trimmed but otherwise as given.
    """
    trimmed = strip_outer_whitespace(col)
    upper = F.upper(trimmed)
    expr = None
    for key, name in SELECTION_NAMES.items():
        expr = (F.when(upper == key, F.lit(name)) if expr is None
                else expr.when(upper == key, F.lit(name)))
    return expr.otherwise(trimmed)

"""Date, season and kick-off expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import strip_outer_whitespace

# Accepted spellings of a match date, all day first: four-digit years with one
# or two digit day and month, two-digit years, and ISO dates.
FOUR_DIGIT_YEAR = "d/M/yyyy"
TWO_DIGIT_YEAR = "d/M/yy"
ISO_DATE = "yyyy-MM-dd"

# Two-digit years from 69 up mean the 1900s, below 69 the 2000s.
CENTURY_PIVOT = 69

SEASON_START_MONTH = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(col: Column | str) -> Column:
    """Parse day-first date text, trying every accepted format on each row.

    Impossible dates, words, empty text and NULL give NULL.  Parsing is strict,
    so 31/02/2019 is rejected rather than rolled over.
    """
    text = strip_outer_whitespace(_col(col))
    two_digit = F.try_to_date(text, TWO_DIGIT_YEAR)
    # The two-digit pattern reads every year into 2000-2099.
    two_digit = F.when(F.year(two_digit) >= 2000 + CENTURY_PIVOT,
                       F.add_months(two_digit, -1200)).otherwise(two_digit)
    return F.coalesce(F.try_to_date(text, FOUR_DIGIT_YEAR), two_digit,
                      F.try_to_date(text, ISO_DATE))


def season_label(date_col: Column | str) -> Column:
    """Label a date with its football season, seasons starting on 1 July.

    2019-08-03 gives '2019/20', 2020-06-30 also; 1999-08-07 gives '1999/00'.
    A NULL date gives NULL, never text.
    """
    d = _col(date_col)
    start = F.year(d) - F.when(F.month(d) < SEASON_START_MONTH, 1).otherwise(0)
    return F.when(d.isNotNull(),
                  F.format_string("%d/%02d", start, F.pmod(start + 1, F.lit(100))))


def kickoff_timestamp(date_col: Column | str, time_col: Column | str) -> Column:
    """Kick-off instant from a date and 'HH:MM' text, read as UTC.

    Built with arithmetic on epoch seconds, so the session time zone cannot
    shift it.  NULL when the date is NULL or the time is not a valid HH:MM.
    """
    d = _col(date_col)
    t = strip_outer_whitespace(_col(time_col))
    pattern = r"^([0-9]{1,2}):([0-9]{2})$"
    hh = F.regexp_extract(t, pattern, 1)
    mm = F.regexp_extract(t, pattern, 2)
    valid = (F.length(hh) > 0) & (hh.cast("int") < 24) & (mm.cast("int") < 60)
    seconds = (F.unix_date(d).cast("long") * 86400
               + F.when(valid, hh.cast("long") * 3600 + mm.cast("long") * 60))
    return F.timestamp_seconds(seconds)

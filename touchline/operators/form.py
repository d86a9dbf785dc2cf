"""Past-only rolling form.

A team's form before a match is the mean of its statistics over its previous
W matches at the same venue, excluding the match itself.  All windows of one
side share a single partitioning, so the full 84-column form table costs two
shuffles (home teams, away teams) and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The seven match statistics, each with its home-side and away-side column of
# the results file: (statistic, home column, away column).
STATISTICS = (
    ("goals", "FTHG", "FTAG"),
    ("shots", "HS", "AS"),
    ("sot", "HST", "AST"),
    ("fouls", "HF", "AF"),
    ("corners", "HC", "AC"),
    ("yellows", "HY", "AY"),
    ("reds", "HR", "AR"),
)
STAT_COLUMNS = tuple(c for _, h, a in STATISTICS for c in (h, a))
DEFAULT_WINDOWS = (3, 5, 10)
SIDES = ("home", "away")


def side_columns(side: str) -> list[tuple[str, str]]:
    """(feature stem, source column) pairs for one side, statistics in order,
    'for' before 'against'."""
    pairs = []
    for stat, home_col, away_col in STATISTICS:
        own, other = (home_col, away_col) if side == "home" else (away_col, home_col)
        pairs.append((f"{stat}_for", own))
        pairs.append((f"{stat}_against", other))
    return pairs


def form_column_names(side: str, windows: Sequence[int] = DEFAULT_WINDOWS) -> list[str]:
    """Output names of one side's form, window-major."""
    return [f"{side}_{stem}_roll{w}" for w in windows for stem, _ in side_columns(side)]


def _key_or_spread(key: Column, spread: Column) -> Column:
    # Rows without a key produce NULL form; giving each its own partition key
    # keeps them from piling up in a single task.
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0000"), spread.cast("string")))


def lagged_rolling_means(df: DataFrame, key: str, order_cols: Sequence[str],
                         values: Sequence[tuple[str, str]], windows: Sequence[int],
                         prefix: str = "") -> list[Column]:
    """Window expressions for past-only means, one per (value, window).

    ``values`` pairs an output stem with a source column.  For each row the
    mean covers the previous W rows of the same key ordered by ``order_cols``
    (the first of which may be NULL: such rows, like rows with a NULL key, get
    NULL and fill no frame).  NULL values fill a slot but are not averaged; an
    empty frame gives NULL.  Output names are ``{prefix}{stem}_roll{W}``.
    """
    first, *rest = order_cols
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    part = _key_or_spread(F.col(key), spread)
    base = (Window.partitionBy(part)
            .orderBy(F.col(first).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest]))
    eligible = F.col(key).isNotNull() & F.col(first).isNotNull()
    exprs = []
    for w in windows:
        frame = base.rowsBetween(-w, -1)
        for stem, src in values:
            mean = F.avg(F.col(f"`{src}`").cast("double")).over(frame)
            exprs.append(F.when(eligible, mean).alias(f"{prefix}{stem}_roll{w}"))
    return exprs


def lagged_rolling_mean(df: DataFrame, key: str, order_cols: Sequence[str],
                        value_cols: Sequence[str], windows: Sequence[int],
                        prefix: str = "", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``{prefix}{col}_roll{W}`` for each value column and window."""
    keep_cols = list(df.columns) if keep is None else list(keep)
    exprs = lagged_rolling_means(df, key, order_cols, [(c, c) for c in value_cols],
                                 windows, prefix)
    return df.select(*[F.col(f"`{c}`") for c in keep_cols], *exprs)


def side_perspective(df: DataFrame) -> DataFrame:
    """The fourteen statistics restated as for/against from each side."""
    cols = []
    for stat, home_col, away_col in STATISTICS:
        cols += [F.col(f"`{home_col}`").alias(f"home_{stat}_for"),
                 F.col(f"`{away_col}`").alias(f"home_{stat}_against"),
                 F.col(f"`{away_col}`").alias(f"away_{stat}_for"),
                 F.col(f"`{home_col}`").alias(f"away_{stat}_against")]
    return df.select("match_id", *cols)


def venue_form_columns(df: DataFrame, side: str,
                       windows: Sequence[int] = DEFAULT_WINDOWS,
                       order_cols: Sequence[str] = ("Date", "match_id")) -> list[Column]:
    """Form of the home team over its earlier home matches, or of the away
    team over its earlier away matches."""
    team = "HomeTeam" if side == "home" else "AwayTeam"
    return lagged_rolling_means(df, team, order_cols, side_columns(side), windows,
                                prefix=f"{side}_")


def match_form_columns(df: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS,
                       sides: Sequence[str] = SIDES) -> list[Column]:
    """Form expressions of both sides in window-major order: for each window,
    the home side's columns then the away side's."""
    by_side = {s: venue_form_columns(df, s, windows) for s in sides}
    per_window = len(STATISTICS) * 2
    ordered = []
    for i, _ in enumerate(windows):
        for s in sides:
            ordered += by_side[s][i * per_window:(i + 1) * per_window]
    return ordered


def match_form(df: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS,
               sides: Sequence[str] = SIDES, keep: Sequence[str] = ("match_id",)) -> DataFrame:
    """Form of both sides on each match row, computed on the same row (no join).

    Expects cleaned current results: parsed ``Date``, trimmed team names.
    """
    return df.select(*[F.col(f"`{c}`") for c in keep], *match_form_columns(df, windows, sides))


def post_match_form_columns(df: DataFrame, side: str,
                            windows: Sequence[int] = DEFAULT_WINDOWS,
                            order_cols: Sequence[str] = ("Date", "match_id")) -> list[Column]:
    """Form *after* each match: the mean over this match and the W-1 before
    it at the same venue.  It is the form the team takes into its next match
    at that venue, which is what an unplayed fixture needs."""
    team = "HomeTeam" if side == "home" else "AwayTeam"
    first, *rest = order_cols
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    part = _key_or_spread(F.col(team), spread)
    base = (Window.partitionBy(part)
            .orderBy(F.col(first).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest]))
    eligible = F.col(team).isNotNull() & F.col(first).isNotNull()
    exprs = []
    for w in windows:
        frame = base.rowsBetween(-(w - 1), 0)
        for stem, src in side_columns(side):
            mean = F.avg(F.col(f"`{src}`").cast("double")).over(frame)
            exprs.append(F.when(eligible, mean).alias(f"{side}_{stem}_roll{w}"))
    return exprs

"""The match feature table: venue form, odds features, categories and label.

One lazy plan over current results.  Only the two form partitionings move
data; everything else is row-local projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import season_label
from touchline.functions.outcomes import result_label
from touchline.operators.form import (DEFAULT_WINDOWS, SIDES, form_column_names,
                                      match_form_columns, post_match_form_columns,
                                      _key_or_spread)
from touchline.operators.odds import FEATURE_BOOKS, odds_feature_columns, odds_feature_names

CATEGORY_COLUMNS = ("HomeTeam", "AwayTeam", "Season")
PASSTHROUGH_COLUMNS = ("HomeAdvantage",)
KEY_COLUMNS = ("match_id", "Date", "Season", "HomeTeam", "AwayTeam", "FTR", "label")


def numeric_feature_names(columns: Sequence[str], windows: Sequence[int] = DEFAULT_WINDOWS,
                          books: Mapping[str, tuple[str, str, str]] = FEATURE_BOOKS) -> list[str]:
    """Scaled numeric features in model order: form window-major (home side,
    then away side within each window), then the odds features present in
    the feature table's ``columns``."""
    names = []
    for w in windows:
        for side in SIDES:
            names += form_column_names(side, [w])
    present = set(columns)
    odds = [f"{name}_{kind}_{x}" for name in books for kind in ("imp", "odds")
            for x in ("H", "D", "A")]
    return names + [c for c in odds if c in present]


def with_season_and_label(clean: DataFrame) -> DataFrame:
    return (clean.withColumn("Season", season_label("Date"))
            .withColumn("label", result_label("FTR")))


def feature_table(clean: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS,
                  books: Mapping[str, tuple[str, str, str]] = FEATURE_BOOKS,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Keys, label, numeric features, HomeAdvantage and category columns.

    ``clean`` is cleaned current results (parsed Date, trimmed teams).  Form is
    computed on every row before any split, so a held-out match's form uses
    the results before it, as a one-step-ahead forecast would.  ``extra``
    columns of ``clean`` are carried along unchanged.
    """
    df = with_season_and_label(clean)
    keep = list(KEY_COLUMNS) + [c for c in extra if c not in KEY_COLUMNS]
    return df.select(*[F.col(f"`{c}`") for c in keep],
                     *match_form_columns(df, windows),
                     F.lit(1.0).alias("HomeAdvantage"),
                     *odds_feature_columns(df.columns, books))


def fixture_feature_table(clean_results: DataFrame, fixtures: DataFrame,
                          windows: Sequence[int] = DEFAULT_WINDOWS,
                          books: Mapping[str, tuple[str, str, str]] = FEATURE_BOOKS,
                          extra: Sequence[str] = ()) -> DataFrame:
    """Feature rows for unplayed fixtures, in the layout of ``feature_table``.

    A fixture's form is the form its teams carry out of their latest played
    match at the same venue before it (an as-of lookup): results and fixtures
    are merged per team in time order and each fixture takes the last
    post-match form before it.  Other fixtures never fill a form slot.
    """
    fx = with_season_and_label(fixtures.withColumn("FTR", F.lit(None).cast("string")))
    results = clean_results
    form_cols = {s: [c for w in windows for c in form_column_names(s, [w])] for s in SIDES}
    keyed = ["match_id", "Date", "HomeTeam", "AwayTeam"]
    merged_sides = {}
    for side in SIDES:
        team = "HomeTeam" if side == "home" else "AwayTeam"
        post = results.select(*keyed, F.struct(*post_match_form_columns(results, side, windows))
                              .alias("_form"))
        both = post.unionByName(fx.select(*keyed, F.lit(None).cast(post.schema["_form"].dataType)
                                          .alias("_form")).withColumn("_fixture", F.lit(True)),
                                allowMissingColumns=True)
        spread = F.xxhash64("match_id")
        order = Window.partitionBy(_key_or_spread(F.col(team), spread)) \
            .orderBy(F.col("Date").asc_nulls_last(), "match_id") \
            .rowsBetween(Window.unboundedPreceding, -1)
        carried = F.when(F.col(team).isNotNull() & F.col("Date").isNotNull(),
                         F.last("_form", ignorenulls=True).over(order))
        merged_sides[side] = (both.select("match_id", "_fixture", carried.alias("_carried"))
                              .where(F.col("_fixture"))
                              .select("match_id", *[F.col("_carried").getField(c).alias(c)
                                                    for c in form_cols[side]]))
    keep = list(KEY_COLUMNS) + [c for c in extra if c not in KEY_COLUMNS]
    base = fx.select(*[F.col(f"`{c}`") for c in keep], F.lit(1.0).alias("HomeAdvantage"),
                     *odds_feature_columns(fx.columns, books))
    joined = base.join(merged_sides["home"], "match_id", "left") \
        .join(merged_sides["away"], "match_id", "left")
    ordered_form = [c for w in windows for s in SIDES for c in form_column_names(s, [w])]
    odds_names = odds_feature_names(fx.columns, books)
    return joined.select(*keep, *ordered_form, "HomeAdvantage", *odds_names)

"""One name for the different spellings of a club.

Spellings are compared by the runs of three letters that they share, or word by
word where one abbreviates the other.  Only names seen in the same division are
compared, and only if they share one of their rarest runs: names without one in
common cannot be similar enough.  Two names that ever met in a match are two clubs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import checkpoint_root

# Two letters swapped in a name of two words leave it this similar.
LEAST_SIMILAR = 0.6
RUN = 3


def letter_runs(name: Column) -> Column:
    """The distinct runs of three letters of a name, its ends marked by spaces."""
    padded = F.concat(F.lit(" "), F.lower(name), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(padded) - (RUN - 1))),
                                        lambda i: F.substring(padded, i, F.lit(RUN))))


def similarity(a: Column, b: Column) -> Column:
    """Shared runs as a part of all runs of two names."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def abbreviates(a: Column, b: Column) -> Column:
    """Whether the names have equally many words, each the beginning of its counterpart or the reverse."""
    first, second = F.split(F.lower(a), " +"), F.split(F.lower(b), " +")
    return (F.size(first) == F.size(second)) & F.forall(
        F.zip_with(first, second, lambda x, y: F.coalesce(x.startswith(y) | y.startswith(x), F.lit(False))), lambda same: same)


def club_names(matches: DataFrame, least_similar: float = LEAST_SIMILAR) -> DataFrame:
    """Per spelling in ``HomeTeam`` and ``AwayTeam``: ``Team``, the ``Club`` name
    it gets and ``n_matches``.

    Among spellings that match, the one with most matches is kept, of equals the
    first by code point.  A spelling is only given a name that it matches itself,
    so a chain of small changes never joins two clubs.  Missing and empty names
    are left out; ``Div`` may be missing.
    """
    checkpoint_root(matches.sparkSession)
    met = matches.groupBy("Div", "HomeTeam", "AwayTeam").agg(F.count("*").alias("n")).checkpoint()
    sides = met.select("Div", F.explode(F.array("HomeTeam", "AwayTeam")).alias("team"), "n").where("team <> ''")
    names = (sides.groupBy("team").agg(F.sum("n").alias("n"), F.collect_set(F.coalesce("Div", F.lit(""))).alias("divisions"))
             .withColumn("runs", letter_runs(F.col("team"))).checkpoint())

    links = matching(names, least_similar)
    pairs = met.select(F.least("HomeTeam", "AwayTeam").alias("a"), F.greatest("HomeTeam", "AwayTeam").alias("b")).distinct()
    links = links.join(pairs, ["a", "b"], "left_anti").checkpoint()

    place = lambda n, team: F.struct((-F.col(n)).alias("n"), F.col(team).alias("team"))
    either = links.select(place("n_a", "a").alias("own"), place("n_b", "b").alias("other"))
    better = either.union(either.select("other", "own")).where("other < own").select(F.col("own.team").alias("team"), "other")
    renamed = better.select(F.col("team").alias("_renamed")).distinct()
    chosen = (better.join(renamed, F.col("other.team") == F.col("_renamed"), "left_anti")
              .groupBy("team").agg(F.min("other").alias("kept")))
    return names.join(chosen, "team", "left").select(
        F.col("team").alias("Team"), F.coalesce("kept.team", "team").alias("Club"), F.col("n").alias("n_matches"))


def matching(names: DataFrame, least_similar: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of similar or abbreviated names with a division in common, and their ``n``."""
    runs = names.select("team", F.explode("runs").alias("run"))
    rarity = runs.groupBy("run").agg(F.count("*").alias("seen"))
    rarest = F.array_sort(F.collect_list(F.struct("seen", "run")))
    # Similar names differ in so few runs that one of these many rarest ones is shared.
    tested = F.size("ordered") - F.ceil(F.size("ordered") * F.lit(least_similar) - 1e-9).cast("int") + 1
    prefixes = (runs.join(rarity, "run").groupBy("team").agg(rarest.alias("ordered"))
                .select("team", F.slice("ordered.run", F.lit(1), tested).alias("keys")))
    beginnings = F.transform(F.split(F.lower("team"), " +"), lambda word: F.substring(word, 1, RUN))
    keyed = (names.join(prefixes, "team")
             .select("team", "n", "runs", F.explode("divisions").alias("division"),
                     F.array_append("keys", F.concat(F.lit("words "), F.array_join(beginnings, " "))).alias("keys"))
             .select("team", "n", "runs", "division", F.explode("keys").alias("key")))
    side = lambda s: keyed.select("division", "key", F.col("team").alias(s), F.col("n").alias(f"n_{s}"), F.col("runs").alias(f"runs_{s}"))
    return (side("a").join(side("b"), ["division", "key"]).where("a < b")
            .where((similarity(F.col("runs_a"), F.col("runs_b")) >= least_similar) | abbreviates(F.col("a"), F.col("b")))
            .select("a", "b", "n_a", "n_b").distinct())

"""Ingesting result deliveries into clean, current tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import season_label
from touchline.operators.feed import utc_date
from touchline.operators.form import STAT_COLUMNS
from touchline.operators.odds import PRICE_COLUMNS
from touchline.plans.cleaning import quarantine_reasons
from touchline.session import run_folder
from touchline.sources.columns import check_required_columns
from touchline.sources.keyed import LatestByKeyTable
from touchline.sources.tables import RESULTS, clean_results, current_results, read_table

CLEAN_COLUMNS = ("match_id", "Div", "Date", "Season", "Time", "HomeTeam", "AwayTeam", "FTR",
                 *STAT_COLUMNS, "B365H", "B365D", "B365A", "BWH", "BWD", "BWA",
                 "AvgH", "AvgD", "AvgA", "ingested_at")
ENTRY_REASONS = ("date", "home_team", "away_team")


def ingest_results(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Check, type and clean result deliveries, keep the current delivery
    per match and write ``matches`` and ``quarantine`` Parquet tables under
    ``out_dir``.  Quarantined rows (unparseable date or missing team) stay in
    the match table too.  Returns both paths."""
    check_required_columns(raw)
    wanted = [c for c in CLEAN_COLUMNS if c not in ("Season",)]
    current = current_results(raw.select(*[F.col(f"`{c}`") for c in wanted]))
    current = current.checkpoint()
    clean = clean_results(current).withColumn("Season", season_label("Date"))
    matches = os.path.join(out_dir, "matches")
    quarantine = os.path.join(out_dir, "quarantine")
    clean.select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(matches)
    reasons = quarantine_reasons(current)
    entry = F.exists("reasons", lambda r: r.isin(*ENTRY_REASONS))
    reasons.where(entry).join(current, "match_id").write.mode("overwrite").parquet(quarantine)
    return matches, quarantine


def results_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, cleaned current-results table, written and read back."""
    matches, _ = ingest_results(read_table(spark, tables_dir, RESULTS),
                                run_folder(spark, "results_ingest"))
    return spark.read.parquet(matches)


def results_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match table after merging every day's deliveries, latest
    delivery per match, columns as delivered.

    Merging days one by one or a backlog of them at once gives the same table,
    so the days up to the latest are one merge and the latest day another.
    """
    raw = read_table(spark, tables_dir, RESULTS)
    table = LatestByKeyTable(os.path.join(run_folder(spark, "results_upsert"), "matches"))
    latest = raw.agg(F.max(utc_date("ingested_at"))).first()[0]
    table.merge(raw.where(utc_date("ingested_at") < F.lit(latest)))
    table.merge(raw.where(utc_date("ingested_at") == F.lit(latest)))
    return table.read(spark).select(*raw.columns)

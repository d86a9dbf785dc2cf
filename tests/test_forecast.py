"""The whole forecast from a small plain CSV."""

from __future__ import annotations

import json
import random

import pytest
from touchline.operators.form import STAT_COLUMNS
from touchline.plans.modelling import forecast_csv
from touchline.sources.columns import MissingColumnsError


def write_season_file(path, left_out=()):
    """Made-up results of two seasons with BW prices alone; the last line is there twice."""
    draw = random.Random(2)
    columns = [c for c in ("Date", "HomeTeam", "AwayTeam", "FTR", *STAT_COLUMNS, "BWH", "BWD", "BWA") if c not in left_out]
    lines = []
    for i in range(240):
        home, away = draw.sample(["Ashby", " Elmton", "Norwick", "Tarley"], 2)
        row = {"Date": f"{i % 28 + 1:02d}/{9 + i % 3:02d}/{2022 + i // 180}", "HomeTeam": home, "AwayTeam": away,
               "FTR": draw.choice("HHDA"), "BWH": 2.1, "BWD": 3.4, "BWA": 3.9} | {c: draw.randint(0, 9) for c in STAT_COLUMNS}
        lines.append(",".join(str(row[c]) for c in columns))
    path.write_text("\n".join([",".join(columns), *lines, lines[-1]]) + "\n")
    return str(path)


def test_missing_columns_are_named(spark, tmp_path):
    path = write_season_file(tmp_path / "results.csv", left_out=("FTR", "HST"))
    with pytest.raises(MissingColumnsError, match="FTR.*HST"):
        forecast_csv(spark, path, str(tmp_path / "out"))

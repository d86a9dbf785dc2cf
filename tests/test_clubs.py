"""Spellings of one club, against a comparison of all pairs."""

import random
from collections import Counter

from touchline.operators.clubs import club_names
from touchline.plans.cleaning import team_name_matches

# Made-up matches; the two Manchester clubs meet, their short names never meet the long ones.
MATCHES = [
    ("E0", "Manchester United", "Manchester City"), ("E0", "Manchester City", "Manchester United"),
    ("E0", "Manchester United", "Sheffield Wednesday"), ("E0", "Arsenal", "Manchester United"),
    ("E0", "Manchester City", "Sheffield Wednesday"),
    ("E0", "Man United", "Sheffeild Wednesday"), ("E0", "MAN CITY", "Man United"), ("E0", None, "Man United"),
    ("E0", "", "Arsenal"), ("F1", "Arsenals", "Sheffield Wednesdays"), (None, "Arsenal", "Nowhere"), ("E0", "FC", "A"),
]
SCHEMA = "Div string, HomeTeam string, AwayTeam string"


def test_spellings_get_the_most_frequent_name(spark):
    found = {r.Team: (r.Club, r.n_matches) for r in club_names(spark.createDataFrame(MATCHES, SCHEMA)).collect()}
    renamed = {team: club for team, (club, _) in found.items() if team != club}
    assert renamed == {"Man United": "Manchester United", "MAN CITY": "Manchester City", "Sheffeild Wednesday": "Sheffield Wednesday"}
    assert {team: n for team, (_, n) in found.items()} == Counter(t for _, *teams in MATCHES for t in teams if t)
    assert club_names(spark.createDataFrame([], SCHEMA)).collect() == []


def runs(name):
    padded = f" {name.lower()} "
    return {padded[i:i + 3] for i in range(max(1, len(padded) - 2))}


def expected_names(matches, least):
    count = Counter(t for _, *teams in matches for t in teams)
    divisions = {t: {d for d, *teams in matches if t in teams} for t in count}
    met = {frozenset(teams) for _, *teams in matches}

    def same(a, b):
        x, y, u, v = runs(a), runs(b), a.lower().split(), b.lower().split()
        short = len(u) == len(v) and all((p.startswith(q) or q.startswith(p)) and p[:3] == q[:3] for p, q in zip(u, v))
        return a != b and divisions[a] & divisions[b] and frozenset((a, b)) not in met and (len(x & y) / len(x | y) >= least or short)

    place = lambda t: (-count[t], t)
    better = {t: [o for o in count if same(t, o) and place(o) < place(t)] for t in count}
    return {t: min((o for o in better[t] if not better[o]), key=place, default=t) for t in count}


def test_all_pairs(spark):
    draw = random.Random(11)
    names = {"".join(draw.choices("abc", k=draw.randrange(3, 7))) + " " + draw.choice(["town", "towns", "tow", "city"]) for _ in range(120)}
    matches = [(draw.choice("XYZ"), *draw.sample(sorted(names), 2)) for _ in range(500)]
    for least in (0.5, 0.7):
        found = {r.Team: r.Club for r in club_names(spark.createDataFrame(matches, SCHEMA), least).collect()}
        assert found == expected_names(matches, least)
        assert any(team != club for team, club in found.items())


def test_clubs_of_the_tables_stay_apart(spark, odd_tables, small_tables):
    for tables in (odd_tables, small_tables):
        found = team_name_matches(spark, tables).collect()
        assert found and all(r.Team == r.Club == r.Team.strip() for r in found) and len({r.Team for r in found}) == len(found)

"""Death risks, influential accounts and landed messages against plain versions."""

import collections
import json
import os
import random
import re

import numpy as np
import pytest
from test_streaming import drop_file

from epiframe.operators import accounts, risk
from epiframe.plans import jobs
from epiframe.sources.schemas import BROKER_RECORDS
from epiframe.sources.tables import read_table
from epiframe.streaming import broker, landing

CASES = "age_group string, sex string, race_ethnicity_combined string, medcond_yn string, death_yn string"


def plain_odds_ratios(rows):
    """Newton's method over all rows."""
    rows = [([("Unknown" if v in (None, "", "NULL", "null", "Missing", "NA") else v) for v in r[:4]], r[4] == "Yes") for r in rows if r[4] in ("Yes", "No")]
    columns, out = [], {}
    for i, factor in enumerate(risk.FACTORS):
        counts = collections.Counter(traits[i] for traits, _ in rows)
        baseline = min(counts, key=lambda v: (v == "Unknown", -counts[v], v))
        out[factor, baseline] = 1.0
        columns += [(i, v) for v in counts if v != baseline]
    x = np.array([[1.0] + [traits[i] == v for i, v in columns] for traits, _ in rows])
    y = np.array([died for _, died in rows], float)
    penalty = np.diag([0.0] + [1.0] * len(columns))
    beta = np.zeros(len(columns) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ beta)
    return out | {(risk.FACTORS[i], v): float(np.exp(b)) for (i, v), b in zip(columns, beta[1:])}


def test_odds_ratios_equal_a_plain_fit(spark, data_root):
    table = read_table(spark, os.path.join(data_root, "sf0.001"), "case_records")
    expected = plain_odds_ratios(table.select(*risk.FACTORS, "death_yn").collect())
    got = {(r["factor"], r["level"]): r for r in risk.death_risk_factors(table).collect()}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key]["odds_ratio"] == pytest.approx(value, rel=1e-5), key
    assert sum(r["cases"] for r in got.values()) == 4 * table.where("death_yn in ('Yes', 'No')").count()


def test_odds_ratios_of_odd_tables(spark):
    def found(rows):
        return {tuple(r)[:4]: r["odds_ratio"] for r in risk.death_risk_factors(spark.createDataFrame(rows, CASES)).collect()}

    assert found([]) == {}
    assert set(found([("a", None, "x", "NA", "No"), ("b", "", "x", "No", "No")]).values()) == {None}
    alike = found([("a", None, "x", "NA", "No"), ("a", "NULL", "x", "", "Yes"), ("a", "f", "x", "No", None)])
    assert alike == {("age_group", "a", 2, 1): 1, ("sex", "Unknown", 2, 1): 1, ("race_ethnicity_combined", "x", 2, 1): 1, ("medcond_yn", "Unknown", 2, 1): 1}
    tied = found([("b", "m", "x", "No", "No"), ("a", "m", "x", "No", "Yes"), ("Unknown", "m", "x", "No", "No"), ("Unknown", "m", "x", "No", "No")])
    assert tied["age_group", "a", 1, 1] == 1 and tied["age_group", "b", 1, 0] < 1 and tied["age_group", "Unknown", 2, 0] < 1


def plain_scores(tweets):
    """The scores' own equation, applied until nothing changes."""
    weights, names = collections.Counter(), set()
    for author, text in {t[0]: t[1:] for t in tweets if t[1] is not None}.values():
        found = {m.lower() for m in re.findall("(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", text or "")}
        names |= {author.lower(), *found}
        weights.update((author.lower(), m) for m in found if m != author.lower())
    totals, mentions = collections.Counter(), collections.Counter()
    for (u, v), n in weights.items():
        totals[u] += n
        mentions[v] += n
    score = dict.fromkeys(names, 1 / len(names))
    for _ in range(200):
        idle = sum(s for a, s in score.items() if a not in totals)
        new = dict.fromkeys(names, 0.15 / len(names) + 0.85 * idle / len(names))
        for (u, v), n in weights.items():
            new[v] += 0.85 * score[u] * n / totals[u]
        score = new
    return {a: (mentions[a], s) for a, s in score.items()}


def test_account_scores_solve_their_equation(spark):
    rng = random.Random(3)
    # Made-up accounts and tweets.
    tweets = [(i, f"User{rng.randrange(12)}", " ".join(f"@user{rng.randrange(15)}" for _ in range(rng.randrange(3)))) for i in range(40)]
    tweets += [tweets[0], (50, None, "@user1"), (51, "loner", None), (52, "user1", "a@user2 @@user3, @USER3! @user1 @é")]
    table = spark.createDataFrame([(i, (name,), text) for i, name, text in tweets], "id long, user struct<screen_name: string>, text string")
    got = {r["account"]: (r["mentions"], r["score"]) for r in accounts.influential_accounts(table).collect()}
    expected = plain_scores(tweets)
    assert set(got) == set(expected)
    assert sum(s for _, s in got.values()) == pytest.approx(1)
    for name, (mentions, score) in expected.items():
        assert got[name] == (mentions, pytest.approx(score, rel=1e-7)), name
    assert accounts.influential_accounts(table.limit(0)).count() == 0


GOOD = '{"country":"A","updated":1,"cases":2}'
# Made-up messages, most of them damaged on purpose.
MESSAGES = [
    (GOOD, ("A", 1, 2)), (' {"cases": -5, "x": {"country": 1}, "updated": 9223372036854775807,\n"country": "\\u00e9 "} ', ("é ", 2**63 - 1, -5)),
    *[(bad, None) for bad in (
        None, "", "null", "[1]", "text", GOOD + " x", GOOD + GOOD, GOOD + ", {}", GOOD + "] []", GOOD[:-1], f"[{GOOD}]",
        GOOD.replace('"A"', "5"), GOOD.replace('"A"', '""'), GOOD.replace('"A"', "null"), GOOD.replace("1", '"1"'),
        GOOD.replace("1", "1.0"), GOOD.replace("1", "1e2"), GOOD.replace("1", str(2**63)), '{"country":"A","updated":1}',
    )],
    (GOOD.encode().replace(b"A", b"\xff"), None),
]


def test_messages_are_landed_once_across_restarts(spark, scratch):
    source, out, checkpoint = (os.path.join(scratch, name) for name in ("in", "out", "checkpoint"))

    def deliver(name, messages, first):
        rows = [
            {"topic": "covid-snapshots", "partition": 0, "offset": first + i, "key": b"k", "value": bytearray(m.encode() if isinstance(m, str) else m) if m is not None else None}
            for i, m in enumerate(messages)
        ]
        drop_file(spark, rows + [{"topic": "other", "partition": 0, "offset": first, "value": bytearray(b"{}")}], BROKER_RECORDS, source, name)
        landing.land_live_snapshots(
            broker.broker_stream(spark, "parquet", folder=source), out, checkpoint, trigger={"availableNow": True}
        ).awaitTermination()

    messages = [m for m, _ in MESSAGES]
    deliver("broker_records_1.parquet", messages[:8], 0)
    deliver("broker_records_2.parquet", messages[8:], 8)
    accepted = {r["offset"]: tuple(r)[2:] for r in landing.read_accepted(spark, out).collect()}
    assert accepted == {i: fields for i, (_, fields) in enumerate(MESSAGES) if fields}
    quarantine = landing.read_quarantine(spark, out).collect()
    assert sorted(r["offset"] for r in quarantine) == [i for i, (_, fields) in enumerate(MESSAGES) if not fields]
    for r in quarantine:
        m = messages[r["offset"]]
        assert r["value"] == (m.encode() if isinstance(m, str) else m) and r["key"] == b"k"


def test_landed_rows_equal_a_plain_reading(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    expected = []
    for r in read_table(spark, folder, "broker_records").where("topic = 'covid-snapshots'").collect():
        try:
            m = json.loads(bytes(r["value"]).decode())
            good = isinstance(m["country"], str) and m["country"] and type(m["updated"]) is type(m["cases"]) is int
        except (TypeError, ValueError, KeyError):
            good = False
        expected.append((r["partition"], r["offset"], *(("accepted", m["country"], m["updated"], m["cases"]) if good else ("rejected", None, None, None))))
    got = [tuple(r) for r in jobs.land_live_snapshots(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)

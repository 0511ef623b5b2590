"""Chunked neighbours, sessions, decline runs and link groups against brute force."""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from bankwatch.operators import graph, runs, sequence
from bankwatch.operators.sequence import busy_keys, in_all_parts, sequence_neighbours, stored_busy_keys, with_parts
from tests.conftest import rows

BASE = dt.datetime(2021, 3, 1)


def random_rows(n=600, cards=6, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # One hot card holds about half the rows; times repeat to exercise ties.
        card = "hot" if rng.random() < 0.5 else f"c{rng.randrange(cards)}"
        ts = BASE + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 4, 7))
        res = rng.choice(["REJECT", "REJECT", "SUCCESS", None])
        out.append((f"id{i:04d}", card, ts, Decimal(rng.randrange(1, 500)), res,
                    rng.choice(["X", "Y", None])))
    return out


DDL = ("trans_id string, card_num string, trans_date timestamp_ntz, amt decimal(14,2), "
       "oper_result string, terminal_city string")


def test_neighbours_equal_plain_window(spark):
    df = spark.createDataFrame(random_rows(), DDL)
    got = sequence_neighbours(df, "card_num", ["trans_date", "trans_id"], F.to_date("trans_date"),
                              ["amt", "oper_result"], 3, ["trans_date", "terminal_city"])
    w = Window.partitionBy("card_num").orderBy("trans_date", "trans_id")
    want = df.select("*", *[F.lag(c, k).over(w).alias(f"prev_{c}_{k}")
                            for c in ["amt", "oper_result"] for k in (1, 2, 3)],
                     *[F.lead(c).over(w).alias(f"next_{c}") for c in ["trans_date", "terminal_city"]])
    assert rows(got.select(*want.columns)) == rows(want)


def test_only_busy_keys_are_cut_and_joined_rows_stay_where_they_are(spark):
    df = spark.createDataFrame(random_rows(), DDL)
    busy = busy_keys(df, "card_num", 200)
    assert [r[0] for r in busy.collect()] == ["hot"]
    owners = df.select(F.col("card_num").alias("owned")).distinct()
    joined = with_parts(df, "card_num", busy, F.to_date("trans_date")).hint("merge").join(
        in_all_parts(owners, "owned", busy).withColumnRenamed("part", "owned_part"),
        (F.col("card_num") == F.col("owned")) & (F.col("part") == F.col("owned_part")), "left")
    got = sequence_neighbours(joined, "card_num", ["trans_date", "trans_id"], F.to_date("trans_date"),
                              ["amt"], 3, ["terminal_city"], part="part")
    w = Window.partitionBy("card_num").orderBy("trans_date", "trans_id")
    want = df.select("*", *[F.lag("amt", k).over(w).alias(f"prev_amt_{k}") for k in (1, 2, 3)],
                     F.lead("terminal_city").over(w).alias("next_terminal_city"))
    assert rows(got.select(*want.columns)) == rows(want)
    assert got.where("part > 0").select("part").distinct().count() == 4


def test_sessions_and_runs_brute_force(spark):
    data = random_rows(seed=11)
    df = spark.createDataFrame(data, DDL)
    pdf = pd.DataFrame(data, columns=["trans_id", "card_num", "trans_date", "amt", "oper_result",
                                      "terminal_city"]).sort_values(["card_num", "trans_date", "trans_id"])
    sessions, runs_out = [], []
    for card, g in pdf.groupby("card_num"):
        recs = list(g.itertuples(index=False))
        start = None
        for i, r in enumerate(recs):
            if i == 0 or (r.trans_date - recs[i - 1].trans_date) > dt.timedelta(minutes=30):
                start = r.trans_date
                sessions.append([card, start, r.trans_date, 0, 0, set()])
            s = sessions[-1]
            s[2] = r.trans_date
            s[3] += 1
            s[4] += r.oper_result == "REJECT"
            if r.terminal_city is not None:
                s[5].add(r.terminal_city)
        i = 0
        while i < len(recs):
            if recs[i].oper_result != "REJECT":
                i += 1
                continue
            j = i
            while j + 1 < len(recs) and recs[j + 1].oper_result == "REJECT":
                j += 1
            if j - i + 1 >= 3:
                falling = all(recs[k].amt < recs[k - 1].amt for k in range(i + 1, j + 1))
                success = j + 1 < len(recs) and recs[j + 1].oper_result == "SUCCESS"
                minutes = (recs[j].trans_date - recs[i].trans_date).total_seconds() / 60
                runs_out.append((card, recs[i].trans_date, recs[j].trans_date, j - i + 1,
                                 falling, success, minutes))
            i = j + 1
    want_sessions = sorted((c, a, b, n, r, len(cs)) for c, a, b, n, r, cs in sessions)
    got_sessions = runs.card_activity_sessions(df).collect()
    assert sorted(tuple(r) for r in got_sessions) == want_sessions
    got_runs = rows(runs.probing_decline_runs(df))
    assert got_runs == sorted(runs_out)


def test_components_against_union_find(spark):
    rng = random.Random(3)
    clients = [(f"k{i:02d}", rng.choice(["p1", "p2", None, f"own{i}"]),
                rng.choice(["s1", None, f"x{i}"])) for i in range(40)]
    accounts = [(f"a{rng.randrange(15)}", f"k{rng.randrange(45):02d}") for _ in range(30)]
    cl = spark.createDataFrame(clients, "client_id string, phone string, passport_num string")
    ac = spark.createDataFrame(accounts, "account_num string, client string")
    parent = {c[0]: c[0] for c in clients}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for attr in (1, 2):
        seen = {}
        for c in clients:
            if c[attr] is not None:
                if c[attr] in seen:
                    union(seen[c[attr]], c[0])
                seen.setdefault(c[attr], c[0])
    owners = {}
    for acc, k in accounts:
        if k in parent:
            if acc in owners:
                union(owners[acc], k)
            owners.setdefault(acc, k)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    want = sorted((c, min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g)
    got = rows(graph.linked_client_groups(cl, ac))
    assert got == want


def test_stored_rows_are_counted_in_groups_of_keys(spark, monkeypatch, capsys):
    df = spark.range(400).selectExpr("if(id < 300, 'busy', cast(id as string)) card_num")
    for most, expected in ((200, ["busy"]), (300, [])):
        monkeypatch.setattr(sequence, "BUSY_ROWS", most)
        found = stored_busy_keys(df, "card_num")
        assert [r._busy for r in found.collect()] == expected
    # Without a busy key the plan holds nothing that would have to be counted.
    found.explain()
    assert "Exchange" not in capsys.readouterr().out

"""Operators on small hand-built rows, each checked against a brute-force
computation in plain Python or pandas.  The rows include the awkward cases the
operators must handle: padding, malformed lines, NULLs, exact repeats,
uncatalogued items and one-row groups."""

from __future__ import annotations

import hashlib
import math
from datetime import datetime, timezone
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ratekit.functions.columns import nearest_week
from ratekit.operators.effects import fit_effects
from ratekit.operators.explore import group_intervals
from ratekit.operators.sampling import presence_matrix, presence_sample, sample_keys
from ratekit.operators.split import draw_split
from ratekit.plans.study import RatingStudy
from ratekit.sources import catalog, feed
from ratekit.sources.ratings import ENRICHED_COLUMNS, enrich_ratings, orphan_item_ratings
from ratekit.sources.tables import FEED_SCHEMA, RATINGS_SCHEMA


def _ts(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


# ------------------------------------------------------------------ columns
def test_nearest_week_examples(spark):
    cases = {1606305599: 1606003200, 1606305600: 1606608000, 0: 259200, -43201: -345600}
    df = spark.createDataFrame([(k,) for k in cases], "ts bigint")
    got = {r["ts"]: r["week"] for r in df.select("ts", nearest_week("ts").alias("week")).collect()}
    assert got == cases


def test_nearest_week_is_nearest_sunday(spark):
    stamps = [-10**9, -1, 1, 259199, 259200, 561599, 561600, 10**9, 1234567890]
    df = spark.createDataFrame([(t,) for t in stamps], "ts bigint")
    for r in df.select("ts", nearest_week("ts").alias("week")).collect():
        week, ts = r["week"], r["ts"]
        assert datetime.fromtimestamp(week, timezone.utc).weekday() == 6
        assert datetime.fromtimestamp(week, timezone.utc).hour == 0
        assert -302400 <= ts - week < 302400  # Wednesday 12:00 rounds forward


# --------------------------------------------------------------------- feed
# Made-up feed lines for the test, one per rule they break (or none).
FEED_LINES = [
    ("1::10::4::978300760", None),
    ("  2::20::3.5::978300761\r", None),
    ("\t3::30::0.5::1\n", None),
    ("", "empty"),
    ("   \t", "empty"),
    ("1::10::4", "field_count"),
    ("1::10::4::5::6", "field_count"),
    ("1\t10\t4\t978300760", "field_count"),
    ("u1::10::4::978300760", "bad_user"),
    ("-1::10::4::978300760", "bad_user"),
    ("99999999999999999999::10::4::5", "bad_user"),
    ("1::::4::978300760", "bad_item"),
    ("1::10::4,5::978300760", "bad_rating"),
    ("1::10::7::978300760", "bad_rating"),
    ("1::10::NaN::978300760", "bad_rating"),
    ("1::10::3.25::978300760", "bad_rating"),
    ("1::10::0::978300760", "bad_rating"),
    ("1::10::4.::978300760", "bad_rating"),
    ("1::10::4::-5", "bad_ts"),
    ("1::10::4::", "bad_ts"),
    ("1::10:: 4::978300760", "bad_rating"),
]


@pytest.fixture(scope="module")
def feed_rows(spark):
    rows = [(line, _ts("2011-01-01T00:00:00"), f"incoming/2011-01-01/drop-00-{i % 3}.dat")
            for i, (line, _) in enumerate(FEED_LINES)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_feed_lines_parse_or_reject_with_first_rule(feed_rows):
    parsed = feed.parse_feed(feed_rows).collect()
    rejects = feed.feed_rejects(feed_rows).collect()
    assert len(parsed) + len(rejects) == len(FEED_LINES)
    got = sorted((r["line"], r["reason"]) for r in rejects)
    want = sorted((line.strip(" \t\r\n"), reason) for line, reason in FEED_LINES if reason)
    assert got == want
    assert sorted((r["user_id"], r["item_id"], r["rating"], r["ts"]) for r in parsed) == [
        (1, 10, 4.0, 978300760), (2, 20, 3.5, 978300761), (3, 30, 0.5, 1)]


def test_feed_redeliveries_and_file_report(spark):
    # Made-up feed: one event delivered three times, once padded, in two files.
    at = _ts
    rows = [
        ("5::50::4::1293840000", at("2011-01-01T01:00:00"), "b.dat"),
        ("5::50::4::1293840000 ", at("2011-01-01T01:00:00"), "a.dat"),
        ("5::50::4::1293840000", at("2011-01-03T01:00:00"), "b.dat"),
        ("5::50::3::1293840000", at("2011-01-01T02:00:00"), "b.dat"),
        ("bad", at("2011-01-01T02:00:00"), "b.dat"),
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    events = {(r["rating"], r["source_file"]) for r in feed.dedup_events(df).collect()}
    assert events == {(4.0, "a.dat"), (3.0, "b.dat")}
    report = {r["source_file"]: r.asDict() for r in feed.file_report(df).collect()}
    assert report["a.dat"] == {"source_file": "a.dat", "lines": 1, "parsed": 1, "rejected": 0,
                               "redelivered": 0, "late": 0}
    assert report["b.dat"] == {"source_file": "b.dat", "lines": 4, "parsed": 3, "rejected": 1,
                               "redelivered": 2, "late": 1}


# ---------------------------------------------------------------- catalogue
def test_catalog_parse_and_rejects(spark):
    # Made-up catalogue lines for the test.
    lines = [
        "1::Toy Story (1995)::Adventure|Animation",
        "1::Toy Story (1995)::Adventure|Animation\r",
        "2.0::Summer, The (2001)::Drama",
        "  3::A::B (1990)::Comedy  ",
        "4::No Genres (1999)",
        "#5::Hash (1999)::Drama",
        "6.5::Half (1999)::Drama",
        "",
        "7::Zeta (1990)::Drama",
        "7::Alpha (1990)::Drama",
        "x::Nope::Drama",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    items = {r["item_id"]: (r["title"], r["genres"]) for r in catalog.parse_catalog(df).collect()}
    assert items == {
        1: ("Toy Story (1995)", "Adventure|Animation"),
        2: ("Summer, The (2001)", "Drama"),
        3: ("A", "B (1990)::Comedy"),
        4: ("No Genres (1999)", ""),
        7: ("Alpha (1990)", "Drama"),
    }
    rejects = {(r["line"], r["reason"], r["n"]) for r in catalog.catalog_rejects(df).collect()}
    assert rejects == {("#5::Hash (1999)::Drama", "bad_id", 1), ("6.5::Half (1999)::Drama", "bad_id", 1),
                       ("x::Nope::Drama", "bad_id", 1)}


# ------------------------------------------------------------------ effects
def _brute_effects(rows: pd.DataFrame, factors, lam, mu=None):
    """Sequential shrunken means, written out with pandas group-bys."""
    rows = rows.copy()
    mu = rows["rating"].mean() if mu is None else mu
    r = rows["rating"] - mu
    tables = {}
    for f in factors:
        key = rows[f].fillna("<null>") if rows[f].dtype == object else rows[f]
        g = pd.DataFrame({"k": key, "r": r}).groupby("k")["r"].agg(["sum", "count"])
        effect = g["sum"] / (g["count"] + lam)
        tables[f] = effect
        r = r - key.map(effect)
    return mu, tables, float(math.sqrt((r**2).mean()))


@pytest.fixture(scope="module")
def fit_rows():
    data = [
        # user, item, genres, week, rating; repeats and a NULL genres group included
        (1, 10, "Drama", 0, 4.0), (1, 10, "Drama", 0, 4.0), (1, 11, "Comedy", 1, 3.0),
        (2, 10, "Drama", 1, 5.0), (2, 12, None, 1, 2.5), (3, 11, "Comedy", 2, 1.0),
        (3, 12, None, 2, 3.5), (4, 13, "Drama|War", 2, 4.5), (4, 10, "Drama", 0, 3.0),
        (5, 11, "Comedy", 1, 2.0),
    ]
    return pd.DataFrame(data, columns=["user_id", "item_id", "genres", "week", "rating"])


@pytest.mark.parametrize("lam", [0.0, 1.0, 0.5])
def test_effects_match_brute_force(spark, fit_rows, lam):
    factors = ("item_id", "user_id", "genres", "week")
    df = spark.createDataFrame(fit_rows, "user_id bigint, item_id bigint, genres string, week bigint, rating double")
    model = fit_effects(df, factors, (0.0, lam, 2.0))
    index = 1
    mu, tables, train_rmse = _brute_effects(fit_rows, factors, lam)
    assert model.mu == pytest.approx(mu)
    for f in factors:
        got = {(r[f] if r[f] is not None else "<null>"): r["effect"]
               for r in model.effects(f, index).collect()}
        assert got == pytest.approx(tables[f].to_dict())
    curve = {r["lam"]: r["rmse"] for r in model.rmse_grid().collect()}
    assert curve[lam] == pytest.approx(train_rmse)
    scored = {r["lam"]: r["rmse"] for r in model.rmse_grid(df).collect()}
    assert scored[lam] == pytest.approx(train_rmse)


def test_effects_undefined_penalty_and_unseen_values(spark, fit_rows):
    df = spark.createDataFrame(fit_rows, "user_id bigint, item_id bigint, genres string, week bigint, rating double")
    model = fit_effects(df, ("item_id", "user_id"), (-1.0, 0.0))
    curve = {r["lam"]: r["rmse"] for r in model.rmse_grid().collect()}
    assert curve[-1.0] is None and curve[0.0] is not None
    new = spark.createDataFrame([(1, 99, 4.0), (77, 10, 3.0), (1, 10, 4.0)],
                                "user_id bigint, item_id bigint, rating double")
    single = model.at(1)
    preds = {(r["user_id"], r["item_id"]): (r["pred"], r["pred_fallback"], r["_missing"])
             for r in single.predict(new).collect()}
    assert preds[(1, 99)][0] is None and preds[(1, 99)][2] == 1
    assert preds[(77, 10)][0] is None and preds[(77, 10)][1] is not None
    assert preds[(1, 10)][0] == pytest.approx(preds[(1, 10)][1])
    out = single.rmse(new).first()
    assert out["rmse"] is None and out["n"] == 3 and out["n_scored"] == 1


# -------------------------------------------------------------------- split
def test_split_laws_and_draw_order(spark):
    rows = []
    for u in range(40):
        for i in range(u % 7 + 1):
            rows.append((u, 100 + (u * 7 + i * 3) % 25, float(1 + (u + i) % 9) / 2, 10**9 + u * 1000 + i,
                         f"t{i}", None if i == 2 else "G"))
    rows += [rows[0]] * 30  # a heavily repeated row
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts bigint, title string, genres string")
    labelled, cutoffs, cuts = draw_split(df, share=Fraction(1, 10), seed=1)
    got = labelled.toPandas()
    cols = ["user_id", "item_id", "rating", "ts"]
    assert len(got) == len(rows)
    assert sorted(map(tuple, got[cols].itertuples(index=False))) == sorted(r[:4] for r in rows)
    train = got[got["split"] == "train"]
    holdout = got[got["split"] == "holdout"]
    assert set(holdout["user_id"]) <= set(train["user_id"])
    assert set(holdout["item_id"]) <= set(train["item_id"])
    # Brute force: order each stratum by the seeded MD5 and take ceil(n / 10).
    src = pd.DataFrame(rows, columns=cols + ["title", "genres"])
    q = src["rating"].quantile([0, 0.25, 0.5, 0.75, 1]).tolist()
    assert cuts == pytest.approx(q)

    def stratum(x):
        return sum(1 for k in range(1, 4) if x > q[k] and q[k] > q[k - 1])

    src["stratum"] = src["rating"].map(stratum)
    src["h"] = [hashlib.md5(f"1:{u}:{i}:{int(r * 2)}:{t}".encode()).hexdigest()
                for u, i, r, t in src[cols].itertuples(index=False)]
    want = []
    for _, g in src.groupby("stratum"):
        g = g.sort_values("h", kind="mergesort")
        want += list(map(tuple, g.head(math.ceil(len(g) / 10))[cols].itertuples(index=False)))
    got_candidates = got[got["candidate"]]
    assert sorted(map(tuple, got_candidates[cols].itertuples(index=False))) == sorted(want)


def test_split_writes_no_whole_hash_and_sorts_no_rows(spark, tmp_path, monkeypatch):
    rows = [(u, i, float(1 + (u * i) % 9) / 2, 10**9 + u * 1000 + i) for u in range(60) for i in range(u % 9 + 1)]
    spark.createDataFrame(rows, RATINGS_SCHEMA).write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([("1::A Film (1990)::Drama",)], "line string").write.parquet(f"{tmp_path}/catalog_lines.parquet")
    study, writers = RatingStudy(spark, str(tmp_path)), []
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    partition_by = DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *c: writers.append(spark.conf.get(setting)) or partition_by(self, *c))
    assert study.labelled.count() == len(rows)
    assert {t for c, t in study.staged.dtypes if c not in ENRICHED_COLUMNS} == {"int"}
    assert writers == ["2"] and spark.conf.get(setting) == "0"  # with fewer writers than parts, Spark sorts


def test_fits_of_many_users_do_not_shuffle_the_ratings(spark, tmp_path):
    rows = [(u, i, float(1 + (u * i) % 9) / 2, 10**9 + u * 1000 + i) for u in range(60) for i in range(u % 9 + 1)]
    spark.createDataFrame(rows, RATINGS_SCHEMA).write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([("1::A Film (1990)::Drama",)], "line string").write.parquet(f"{tmp_path}/catalog_lines.parquet")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    study, before = RatingStudy(spark, str(tmp_path)), spark.conf.get(setting)
    want = {r.lam: r.rmse for r in fit_effects(study.train_features, lams=(0.5, 2.0)).rmse_grid().collect()}
    spark.conf.set(setting, "1000")  # too little for the effects of 60 users
    try:
        stored = study.rows_to_fit(2)
        joined = stored.groupBy("user_id").count().join(stored, "user_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        columns = ("user_id", "item_id", "genres", "week", "rating")
        assert sorted(stored.select(*columns).collect(), key=str) == sorted(study.train_features.select(*columns).collect(), key=str)
        got = {r.lam: r.rmse for r in study.model((0.5, 2.0)).rmse_grid().collect()}
    finally:
        spark.conf.set(setting, before)
    assert got == pytest.approx(want)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("train_by_user")]


# ----------------------------------------------------------------- sampling
def test_sample_keys_ignores_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997).alias("user_id"))
    a = sorted(r[0] for r in sample_keys(df, "user_id", 100, 1).collect())
    b = sorted(r[0] for r in sample_keys(df.repartition(13), "user_id", 100, 1).collect())
    assert a == b and len(a) == 100 and len(set(a)) == 100
    small = sample_keys(df.where("user_id < 7"), "user_id", 100, 1).collect()
    assert sorted(r[0] for r in small) == list(range(7))


def test_presence_sample_and_matrix_hold_every_rated_pair(spark):
    rows = [(u, (u * 31 + k * 17) % 400) for u in range(300) for k in range(u % 5 + 1)]
    rows += rows[:50]  # repeated ratings collapse into one cell
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint")
    cells = presence_sample(df, 100, 100, seed=3).toPandas()
    users = set(cells["user_id"])
    items = set(cells["item_id"])
    assert len(items) <= 100
    src = pd.DataFrame(rows, columns=["user_id", "item_id"])
    want = src[src["user_id"].isin(users) & src["item_id"].isin(items)].value_counts().to_dict()
    got = {(u, i): n for u, i, n in cells.itertuples(index=False)}
    assert got == want
    wide = presence_matrix(df, 100, 100, seed=3).toPandas()
    assert len(wide) == 100
    back = wide.melt(id_vars="user_id", var_name="item_id", value_name="x").dropna()
    assert {(int(u), int(i)) for u, i in back[["user_id", "item_id"]].itertuples(index=False)} == set(got)


def test_effects_without_broadcast_match_brute_force(spark, fit_rows):
    """The shuffle-join path taken when effect tables are too large to broadcast."""
    factors = ("item_id", "user_id", "genres", "week")
    df = spark.createDataFrame(fit_rows, "user_id bigint, item_id bigint, genres string, week bigint, rating double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        model = fit_effects(df, factors, (0.0, 1.0))
        assert not any(model.small.values())
        mu, tables, train_rmse = _brute_effects(fit_rows, factors, 1.0)
        got = {(r["genres"] if r["genres"] is not None else "<null>"): r["effect"]
               for r in model.effects("genres", 1).collect()}
        assert got == pytest.approx(tables["genres"].to_dict())
        curve = {r["lam"]: r["rmse"] for r in model.rmse_grid(df).collect()}
        assert curve[1.0] == pytest.approx(train_rmse)
        ratings = spark.createDataFrame([(1, 10, 4.0, 5), (2, 99, 3.0, 6), (3, 99, 2.0, 7), (3, 98, None, 8)],
                                        RATINGS_SCHEMA)
        items = spark.createDataFrame([(10, "A", "Drama")], "item_id bigint, title string, genres string")
        orphans = {r["item_id"]: (r["n_ratings"], r["n_users"]) for r in orphan_item_ratings(ratings, items).collect()}
        assert orphans == {99: (2, 2)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_group_intervals_keep_groups_above_the_threshold(spark):
    groups = {"at": [1.0, 2.0, 3.0], "above": [1.0, 2.0, 4.0, 5.0], None: [3.0, 3.0, 3.0, 4.0, 2.0], "one": [5.0]}
    rows = spark.createDataFrame([(g, r) for g, rs in groups.items() for r in rs], "genres string, rating double")
    got = {r["genres"]: r for r in group_intervals(rows, "genres", min_count=3).collect()}
    assert set(got) == {"above", None}
    for g, row in got.items():
        x = pd.Series(groups[g])
        se = x.std() / math.sqrt(len(x))
        want = [len(x), x.mean(), x.std(), se, x.mean() - 2 * se, x.mean() + 2 * se]
        assert list(row)[1:] == pytest.approx(want)


def test_many_penalties_do_not_stop_the_item_table_from_being_broadcast(spark):
    rows = spark.range(40_000).select(F.col("id").alias("item_id"), (F.col("id") % 5 + 1.0).alias("rating"))
    model = fit_effects(rows, ["item_id"], [i / 4 for i in range(41)])
    assert model.small["item_id"]


def test_lookups_in_a_large_user_table_do_not_shuffle_the_rows(spark):
    rows = spark.range(400_000).selectExpr("id AS user_id", "id % 2 AS item_id", "CAST(id % 10 AS DOUBLE) AS rating")
    model = fit_effects(rows, ("item_id", "user_id"), tuple(range(60)))
    assert not model.small["user_id"]  # sixty effects a user are too much to broadcast, one is not
    plan = model.at(1).predict(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_a_large_catalogue_does_not_shuffle_the_ratings(spark):
    items = spark.range(500_000).selectExpr("id AS item_id", "concat('A made-up title ', id) AS title", "'Drama' AS genres").checkpoint()
    ratings = spark.range(10).selectExpr("id AS user_id", "id AS item_id", "3.0D AS rating", "id AS ts")
    plan = enrich_ratings(ratings, items)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

"""Models, title matching and name grouping, checked against held-out data and brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_bag, data_root
from wagelake.operators import components, listing_history, models, quality, sketches, titles
from wagelake.operators.listings import CURRENT_ORDER
from wagelake.plans import inputs
from wagelake.schema import RAW_COLUMNS, RAW_TEXT_SCHEMA
from wagelake.sources.tables import land


def test_level_model_beats_majority_class_on_held_out_rows(spark):
    typed = inputs.typed_history(spark, str(data_root() / "sf0.01"))
    labelled = models.with_usd_salary(typed, typed).where(F.col("experience_level").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=3)
    model = models.train_level_model(train)
    accuracy = models.level_accuracy(model, test)
    majority = test.groupBy("experience_level").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority


def test_salary_model_beats_the_mean_on_held_out_rows(spark):
    typed = inputs.typed_history(spark, str(data_root() / "sf0.01"))
    labelled = typed.where(F.col("salary_in_usd") > 0)
    train, test = labelled.randomSplit([0.8, 0.2], seed=5)
    model = models.train_salary_model(train)
    rmse = models.salary_model_error(model, test)
    logs = test.select(F.log(F.col("salary_in_usd").cast("double")).alias("y"))
    mean = train.select(F.avg(F.log(F.col("salary_in_usd").cast("double")))).first()[0]
    baseline = logs.select(F.sqrt(F.avg((F.col("y") - mean) ** 2))).first()[0]
    assert rmse < baseline


def test_level_model_beats_majority_class_on_rows_that_look_scraped(spark):
    typed = inputs.typed_history(spark, str(data_root() / "sf0.01")).where("experience_level IS NOT NULL")
    train, test = typed.randomSplit([0.8, 0.2], seed=5)
    model = models.train_level_model(models.with_usd_salary(train, train))
    accuracy = models.level_accuracy(
        model, models.with_usd_salary(models.as_if_scraped(test, ["salary_in_usd"]), train))
    majority = test.groupBy("experience_level").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.01


def test_salary_model_uses_the_title_of_rows_that_look_scraped(spark):
    # Made-up salaries that follow from title and level; the scored rows have only a title and a free-text location.
    rows = [(t, lv, "US", int(base * f * (1 + i % 7 / 50)))
            for t, base in (("Analyst", 60_000), ("Engineer", 120_000), ("Director", 240_000))
            for lv, f in (("EN", 0.7), ("SE", 1.4)) for i in range(40)]
    typed = spark.createDataFrame(rows, "job_title string, experience_level string, company_location string, salary_in_usd long")
    typed = typed.selectExpr("*", "'FT' AS employment_type", "100 AS remote_ratio", "'M' AS company_size")
    model = models.train_salary_model(typed)
    scraped = models.as_if_scraped(typed, models.PREDICTORS[1:]).withColumn("company_location", F.lit("Hybrid – Berlin"))
    spread = typed.select(F.stddev(F.log(F.col("salary_in_usd").cast("double")))).first()[0]
    assert models.salary_model_error(model, scraped) < 0.7 * spread
    assert models.salary_model_error(model, typed) < 0.3 * spread
    guesses = models.predict_salary(model, scraped)
    assert {r[0] for r in guesses.select("company_location").distinct().collect()} == {"Hybrid – Berlin"}


def test_imputation_fills_every_missing_level_and_keeps_the_rest(spark):
    typed = inputs.typed_history(spark, str(data_root() / "sf0.001"))
    out = models.impute_experience_level(typed)
    assert out.count() == typed.count()
    assert out.where(F.col("experience_level").isNull()).count() == 0
    assert out.where("experience_level_imputed").count() == typed.where("experience_level IS NULL").count()


def test_models_learn_rows_with_equal_predictors_as_one(spark, monkeypatch):
    learned, fit = [], models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, df: learned.append(df.count()) or fit(self, df))
    typed = spark.range(2000).selectExpr(
        "if(id % 4 = 0, 'Analyst', 'Engineer') AS job_title", "if(id % 4 = 0, 'EN', 'SE') AS experience_level", "'FT' AS employment_type",
        "100 AS remote_ratio", "'M' AS company_size", "'US' AS company_location", "'USD' AS salary_currency",
        "if(id % 4 = 0, 60000, 120000) + id AS salary", "if(id % 4 = 0, 60000, 120000) + id AS salary_in_usd")
    assert models.salary_model_error(models.train_salary_model(typed), typed) < 0.05
    assert models.level_accuracy(models.train_level_model(models.with_usd_salary(typed, typed)), typed.withColumn("usd_salary", F.col("salary"))) == 1
    # Two titles, each as it is and with fields hidden; two points a group of salaries, and two bands of salary at most.
    assert learned[0] == 8 and learned[1] <= 8


def _norm(t: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", t).casefold()).strip()


def test_title_matching_stages(spark):
    # Made-up titles covering each matching stage.
    history = spark.createDataFrame(
        [("Data Engineer",), ("Data Engineer",), ("data engineer",), ("Data Scientist",), ("ETL Developer",)],
        "job_title string")
    listed = spark.createDataFrame(
        [("Data Engineer",), ("data engineer",), ("DATA  ENGINEER",), ("Data Scientist (m/w/d)",), ("Senior ETL Developer",),
         ("Data Engineer – Remote",), ("Astronaut",), (None,)], "job_title string")
    got = {r.job_title: (r.canonical_title, r.match_rule) for r in titles.match_titles(listed, history).collect()}
    assert got == {
        "Data Engineer": ("Data Engineer", "exact"),
        "data engineer": ("Data Engineer", "norm"),
        "DATA  ENGINEER": ("Data Engineer", "norm"),
        "Data Scientist (m/w/d)": ("Data Scientist", "bare"),
        "Senior ETL Developer": ("ETL Developer", "base"),
        "Data Engineer – Remote": ("Data Engineer", "bare"),
        "Astronaut": (None, None),
    }


def _brute_components(names, links):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_company_alias_groups_match_union_find(spark, folder):
    listings = inputs.listings(spark, str(data_root() / folder))
    got = {r.company_name: (r.group_name, r.group_size)
           for r in components.company_alias_groups(listings).collect()}
    rows = listings.select("company_name", "url").where("company_name IS NOT NULL").collect()
    names = sorted({r.company_name for r in rows})
    by_url, by_key = {}, {}
    for r in rows:
        if r.url is not None:
            by_url.setdefault(r.url, set()).add(r.company_name)
    for n in names:
        by_key.setdefault(_norm(n), set()).add(n)
    links = []
    for group in list(by_url.values()) + list(by_key.values()):
        g = sorted(group)
        links += [(g[0], x) for x in g[1:]]
    assert got == _brute_components(names, links)


def test_chain_of_links_is_one_component(spark):
    # A made-up chain a-b-c-d-e-f linked through shared URLs, with a separate pair.
    rows = [("f", "u1"), ("e", "u1"), ("e", "u2"), ("d", "u2"), ("d", "u3"), ("c", "u3"), ("c", "u4"),
            ("b", "u4"), ("b", "u5"), ("a", "u5"), ("x", "u9"), ("X ", None), ("y", None)]
    df = spark.createDataFrame(rows, "company_name string, url string")
    got = {r.company_name: (r.group_name, r.group_size) for r in components.company_alias_groups(df).collect()}
    assert got == {**{k: ("a", 6) for k in "abcdef"}, "x": ("X ", 2), "X ": ("X ", 2), "y": ("y", 1)}


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_needs_few_rounds(spark, monkeypatch, shuffled):
    names = list(range(1000))
    if shuffled:
        random.Random(3).shuffle(names)
    landed = []
    monkeypatch.setattr(components, "land", lambda df, name: landed.append(name) or land(df, name))
    links = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    labels = components.connected_components(spark.range(1002).toDF("node"), links).collect()
    assert {r.node: r.label for r in labels} == {**dict.fromkeys(range(1000), 0), 1000: 1000, 1001: 1001}
    assert landed.count("picks") < 20


def test_repeated_lines_are_counted_in_tasks_of_bounded_size(spark):
    lines = [[f"{c}{i}" for c in RAW_COLUMNS] for i in range(1000)]
    lines += [lines[7], lines[7], lines[500], [None] * 11, [None] * 11]
    raw = spark.createDataFrame(lines, RAW_TEXT_SCHEMA)
    counted = quality.duplicate_history_rows(raw, lines_per_task=50)
    assert counted.rdd.getNumPartitions() == 21
    assert {r.job_title: r.copies for r in counted.collect()} == {"job_title7": 3, "job_title500": 2, None: 2}


def test_repeated_lines_travel_as_one_text_and_keep_every_character(spark):
    # Made-up texts that a careless text form of a line would change or mix up.
    odd = [None, "", "null", "NULL", " ", "a", "A", "a ", 'say "hi"', "back\\slash", "\\u0041", "x,y", "x\ny", "x\r\ny", "\t\x00\x1f", "[1]", "é", "e\u0301", "😀", "\u2028"]
    lines = [[text] * i + ["x"] * (11 - i) for text in odd for i in (1, 11)]
    lines += [["x", "", *[None] * 9], ["x", None, "", *[None] * 8]]
    repeated = spark.createDataFrame(lines + lines + lines[:1] + [["once"] * 11], RAW_TEXT_SCHEMA)
    counted = quality.duplicate_history_rows(repeated)
    assert counted.schema.names == [*RAW_COLUMNS, "copies"]
    want = {tuple(line): 2 for line in lines} | {tuple(lines[0]): 3}
    got = counted.collect()
    assert len(got) == len(want) and {tuple(r[:11]): r.copies for r in got} == want
    assert "hashpartitioning(line" in counted._jdf.queryExecution().toString()
    assert quality.duplicate_history_rows(repeated.limit(0)).collect() == []


def test_title_variants_match_python(spark):
    raw = inputs.raw_history(spark, str(data_root() / "odd"))
    got = {r.normalized_title: (tuple(r.variants), r.rows) for r in quality.title_variants(raw).collect()}
    counts = {}
    for r in raw.select("job_title").where("job_title IS NOT NULL").collect():
        counts[r.job_title] = counts.get(r.job_title, 0) + 1
    groups = {}
    for t, n in counts.items():
        groups.setdefault(_norm(t), []).append((t, n))
    want = {k: (tuple(sorted(t for t, _ in v)), sum(n for _, n in v)) for k, v in groups.items() if len(v) >= 2}
    assert got == want


@pytest.mark.parametrize("frequent_urls", [0, 1, 100])
def test_versions_are_the_same_however_many_urls_are_ordered_by_day(spark, frequent_urls):
    rng = random.Random(5)
    # Made-up cards: few times and states, so that rows tie, repeat and return to earlier states; NULLs everywhere.
    times = [None, *[dt.datetime(2024, 1, day, hour) for day in (1, 2, 3, 9) for hour in (0, 23)]]
    rows = [(rng.choice([None, "a", "b", "b", "b", "c", ""]), rng.choice(times), rng.choice([None, 1, 2]), rng.choice([None, 0, 1]),
             rng.choice([None, "x", "X"]), "co", rng.choice([None, "", "y"]), None) for _ in range(300)]
    rows += rows[:40] + [("single", None, 1, 0, None, None, None, None)]
    cards = spark.createDataFrame(rows, "url string, fetched_at timestamp, run_id long, card_pos int, job_title string, "
                                        "company_name string, location string, salary_estimate string")
    want, by_url = [], {}
    for row in rows:
        by_url.setdefault(row[0], []).append(row)
    by_url.pop(None)
    for url, seen in by_url.items():
        seen.sort(key=lambda r: [(v is not None, v) if v is not None else (False,) for v in r[1:]])
        stretches = [list(same) for _, same in itertools.groupby(seen, key=lambda r: r[4:])]
        ends = [s[0][1] for s in stretches[1:]] + [None]
        want += [(url, i, *s[0][4:], s[0][1], end, len(s)) for i, (s, end) in enumerate(zip(stretches, ends), 1)]
    got = listing_history.listing_version_history(cards, frequent_urls).collect()
    assert_same_bag(got, want, f"{frequent_urls} by day")
    assert listing_history.listing_version_history(cards.limit(0), frequent_urls).collect() == []


def test_rows_of_an_ordinary_url_are_shuffled_once(spark):
    cards = inputs.listings(spark, str(data_root() / "odd"))
    rows = cards.select("url", *CURRENT_ORDER, F.struct(*listing_history.TRACKED).alias("_state"))
    plan = listing_history._versions_by_url(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_term_trends_match_python(spark):
    # Made-up cards: repeated sightings, a full-width word, other scripts, and rows without text or URL.
    rows = [("a", "2024-01-31 10:00:00", "Spark, SPARK & SQL"), ("a", "2024-01-31 11:00:00", "spark"),
            ("b", "2024-01-01 00:00:00", "Ｓｐａｒｋ Straße"), ("b", "2024-02-01 00:00:00", "नमस्ते 3D"),
            ("c", "2024-01-05 00:00:00", "..."), ("d", "2024-01-05 00:00:00", None), (None, "2024-01-05 00:00:00", "x")]
    cards = spark.createDataFrame(rows, "url string, at string, job_description string").withColumn(
        "fetched_at", F.to_timestamp("at"))
    got = {(str(r.month), r.term): (r.listings, round(r.share, 4))
           for r in listing_history.description_term_trends(cards).collect()}
    assert got == {("2024-01-01", "spark"): (2, 0.6667), ("2024-01-01", "sql"): (1, 0.3333),
                   ("2024-01-01", "strasse"): (1, 0.3333), ("2024-02-01", "नमस्ते"): (1, 1.0),
                   ("2024-02-01", "3d"): (1, 1.0)}


def test_approx_distinct_and_quantiles_within_bounds(spark):
    folder = str(data_root() / "sf0.1")
    listings = inputs.listings(spark, folder)
    est = {r.company_name: r.est_urls for r in sketches.approx_distinct_urls_by_company(listings).collect()}
    exact = {r.company_name: r.n for r in listings.where("company_name IS NOT NULL").groupBy("company_name")
             .agg(F.count_distinct("url").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, k
    typed = inputs.typed_history(spark, str(data_root() / "sf0.01"))
    for r in sketches.approx_salary_quantiles_by_experience(typed).collect():
        values = sorted(x[0] for x in typed.where(
            F.col("salary_in_usd").isNotNull() & F.col("experience_level").eqNullSafe(F.lit(r.experience_level))
        ).select("salary_in_usd").collect())
        n = len(values)
        assert r.n == n
        for q, v in [(0.25, r.p_25), (0.5, r.p_50), (0.75, r.p_75), (0.9, r.p_90)]:
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n

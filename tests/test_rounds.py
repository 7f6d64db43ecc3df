"""What runs change in the marts, against recomputing every mart after every run; and the yearly rounds."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.conftest import assert_same_bag, data_root
from wagelake.operators.mart_history import MARTS, mart_changes, run_times
from wagelake.plans import bronze, rounds
from wagelake.schema import RAW_COLUMNS, TYPED_SCHEMA


def _marts(rows):
    """(mart, group) to (mean, count), with the joins written out."""
    out = defaultdict(list)
    for mart, group, on, profile in MARTS:
        if on is None:
            for r in rows:
                if r[group] is not None or group == "work_year":
                    out[mart, r[group]].append(r["salary"])
            continue
        profiles = {tuple(r[c] for c in profile) for r in rows}
        for r in rows:
            for p in profiles:
                if r[on] is not None and p[profile.index(on)] == r[on]:
                    out[mart, p[profile.index(group)]].append(r["salary"])
    return {k: (sum(v) / len(v), len(v)) for k, v in out.items()}


def test_changes_equal_recomputing_after_every_run(spark):
    rng = random.Random(11)

    def row():
        values = dict.fromkeys(RAW_COLUMNS)
        values |= {"work_year": rng.choice([2022, 2023, None]), "salary": rng.randint(0, 9), "job_title": rng.choice(["a", "b", "c", None]),
                   "company_size": rng.choice(["S", "L", None]), "remote_ratio": rng.choice([0, 50, None]),
                   "employee_residence": rng.choice(["US", "DE", None]), "experience_level": rng.choice(["SE", None])}
        return values

    history = [row() for _ in range(12)]
    start = dt.datetime(2023, 1, 1, 20)
    # Made-up runs: some share their last fetch, several lie on one day, one appends nothing.
    runs = {run: start + dt.timedelta(hours=rng.choice([0, 1, 5, 30, 31, 80])) for run in range(1, 15)}
    batches = {run: [row() for _ in range(rng.randint(0, 4))] for run in runs}
    want, before, rows = [], _marts(history), list(history)
    for run in sorted(runs, key=lambda r: (runs[r], r)):
        rows += batches[run]
        after = _marts(rows)
        for (mart, group), (mean, count) in after.items():
            old_mean, old_count = before.get((mart, group), (None, 0))
            if count > old_count:
                want.append((run, mart, None if group is None else str(group), old_mean, mean, old_count, count))
        before = after
    cards = spark.createDataFrame([(r, t - dt.timedelta(hours=h)) for r, t in runs.items() for h in (0, 40)], "run_id long, fetched_at timestamp")
    appended = spark.createDataFrame([(run, *r.values()) for run, rs in batches.items() for r in rs],
                                     "run_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TYPED_SCHEMA))
    got = mart_changes(spark.createDataFrame([tuple(r.values()) for r in history], TYPED_SCHEMA), appended, run_times(cards))
    assert_same_bag(got.collect(), want, "changes")


def test_last_change_of_each_group_is_the_mart_of_the_whole_dataset(spark):
    folder = str(data_root() / "odd")
    dataset = bronze.enrich_dataset(spark, folder)
    log = rounds.mart_change_log(spark, folder)
    assert log.columns == ["run_id", "mart", "group_value", "old_avg", "new_avg", "old_count", "new_count"]
    last = log.where("mart = 'avg_salary_by_company_size'").groupBy("group_value").agg(F.max("new_count").alias("n")).collect()
    profiles = dataset.select("job_title", "employment_type", "remote_ratio", "company_location", "company_size").distinct()
    pairs = dataset.groupBy("job_title").count().join(profiles, "job_title").groupBy("company_size").agg(F.sum("count").alias("n"))
    assert last and {tuple(r) for r in last} <= {tuple(r) for r in pairs.collect()}


def test_yearly_rounds_end_with_the_enriched_dataset(spark):
    folder = str(data_root() / "odd")
    spark.sql("CREATE DATABASE IF NOT EXISTS rounds_probe")
    rows = rounds.yearly_refresh_rounds(spark, folder, "rounds_probe").collect()
    years = sorted({r.run_year for r in rows})
    assert Counter(r.run_year for r in rows) == dict.fromkeys(years, 9)
    for r in rows:
        if r.table_name == "salaries":
            assert r.table_columns == ["work_year", "salary", "salary_currency", "employee_residence", "job_title", "salary_id",
                                       "load_note", "salary_in_usd"]
    last = {r.table_name: r.row_count for r in rows if r.run_year == years[-1]}
    want = bronze.enrich_dataset(spark, folder)
    assert last["dataset"] == last["salaries"] == want.count()
    stored = spark.table("rounds_probe.salaries")
    columns = [c for c in stored.columns if c in want.columns]
    assert stored.select(columns).exceptAll(want.select(columns)).count() == 0

"""Salary texts, contained titles and market comparison against plain Python; the keyed star schema as a round trip."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
from statistics import median

import pytest

from tests.conftest import assert_same_bag, data_root
from wagelake.operators import listings, market, titles
from wagelake.plans import inputs, silver
from wagelake.schema import LISTING_SCHEMA, RAW_COLUMNS, TYPED_SCHEMA
from wagelake.sources.tables import catalog_table


def _digit(text, i):
    return i < len(text) and unicodedata.decimal(text[i], None) is not None


def _run(text, i):
    n = 0
    while _digit(text, i + n):
        n += 1
    return n


def _offer(text):
    """The amounts of a text, found character by character."""
    amounts, i = [], 0
    while i < len(text):
        n = _run(text, i)
        if not n:
            i += 1
            continue
        end = i + n
        while n <= 3 and end < len(text) and (text[end] in ".,٬" or text[end].isspace()) and _run(text, end + 1) == 3:
            end += 4
        number = "".join(str(unicodedata.decimal(c)) for c in text[i:end] if unicodedata.decimal(c, None) is not None)
        if end < len(text) and text[end] in ".," and _run(text, end + 1) in (1, 2):
            cents = _run(text, end + 1)
            number += "." + "".join(str(unicodedata.decimal(c)) for c in text[end + 1:end + 1 + cents])
            end += 1 + cents
        thousands = end < len(text) and text[end] in "Kk"
        amounts.append(float(number + ("e3" if thousands else "")))
        i = end + thousands
    hour = re.search(r"(?<!\w)hour(?!\w)", text)
    return (None if not amounts or text.strip().startswith("Bis zu") else min(amounts), max(amounts, default=None),
            "EUR" if "€" in text else "USD" if "$" in text else None, ("hour" if hour else "year") if amounts else None)


def test_salary_texts_equal_a_plain_scanner(spark):
    rng = random.Random(2)
    texts = ["$80K - $120K (est.)", "$45.50 per hour", " Bis zu 70.000 €", "", "negotiable", "12345678901234567890 €", "2.3K", "1.234,56 €",
             "٥٠٬٠٠٠ €", "50 000 € – 70 000 €", "𝟝𝟘.𝟘𝟘𝟘 $", "1234.567", "hourly 5", "1.23.456"]
    texts += ["".join(rng.choice("0123456789.,٬  €$Kk-٣hour ") for _ in range(rng.randint(1, 18))) for _ in range(1500)]
    rows = spark.createDataFrame([(t,) for t in {*texts}] + [(None,), (texts[0],)], "salary_estimate string")
    got = {r.salary_estimate: tuple(r)[1:] for r in listings.listing_salary_offers(rows).collect()}
    assert got == {t: (*_offer(t), 2 if t == texts[0] else 1) for t in texts}
    stored = inputs.listings(spark, str(data_root() / "sf0.01"))
    for r in listings.listing_salary_offers(stored).collect():
        assert tuple(r)[1:5] == _offer(r.salary_estimate)


def _words(title):
    return re.findall(r"[^\W_]+(?:[+#]+)?", unicodedata.normalize("NFKC", title).casefold())


def test_offers_in_the_market_equal_brute_force(spark):
    rng = random.Random(6)
    names = ["Data Engineer", "data  engineer", "Engineer", "Senior Data Engineer", "C++ Developer", "Architect"]
    history = [dict.fromkeys(RAW_COLUMNS) | {"job_title": rng.choice([*names[:5], None]), "salary": rng.randint(0, 90), "salary_currency": rng.choice(["EUR", "USD"]),
                                             "salary_in_usd": rng.choice([None, rng.randint(1, 30)])} for _ in range(200)]
    cards = []
    for i in range(150):
        title = rng.choice([f"{n}{x}" for n in names for x in ("", " (m/w/d)", " – Remote")] + ["Engineering Data", None])
        pay = rng.choice([f"{rng.randint(1, 30)} €", f"${rng.randint(1, 30)} - ${rng.randint(1, 30)}", "$9 per hour", "Bis zu 12 €", "7", None])
        cards.append((rng.randint(1, 5), dt.datetime(2024, 1, rng.randint(1, 4)), i, title, pay, "d", None, "c", "l", rng.choice([None, *(f"u{k}" for k in range(60))])))
    known = {}
    for r in history:
        if r["job_title"]:
            known.setdefault(tuple(_words(r["job_title"])), []).append(r)
    euros = [r for r in history if r["salary_currency"] == "EUR" and r["salary"] > 0 and r["salary_in_usd"]]
    rate = sum(r["salary_in_usd"] for r in euros) / sum(r["salary"] for r in euros)
    want = []
    for url in {c[9] for c in cards} - {None}:
        now = max((c for c in cards if c[9] == url), key=lambda c: (c[1], c[0], c[2]))
        low, high, currency, period = _offer(now[4] or "")
        held = _words(now[3] or "")
        inside = [w for w in known if any(tuple(held[i:i + len(w)]) == w for i in range(len(held)))]
        if currency is None or period != "year" or not inside:
            continue
        best = max(inside, key=lambda w: (len(w), len(known[w])))
        offer = (high if low is None else (low + high) / 2) * (rate if currency == "EUR" else 1)
        pay = [r["salary_in_usd"] for r in known[best] if r["salary_in_usd"] is not None]
        want.append((url, " ".join(best), offer, len(pay), median(pay), sum(p < offer for p in pay) / len(pay)))
    got = market.pay_vs_market(spark.createDataFrame(cards, LISTING_SCHEMA), spark.createDataFrame([tuple(r.values()) for r in history], TYPED_SCHEMA))
    assert got.columns == ["url", "market_title", "offer_usd", "market_rows", "median_usd", "share_below"]
    assert len(want) > 10
    assert_same_bag([(r[0], " ".join(_words(r[1])), *r[2:]) for r in got.collect()], want, "market")


def test_no_listings_or_no_history(spark):
    cards, history = spark.createDataFrame([], LISTING_SCHEMA), spark.createDataFrame([], TYPED_SCHEMA)
    assert market.pay_vs_market(cards, history).count() == 0
    assert titles.match_titles(cards, history).count() == 0


def test_keyed_facts_give_back_every_row(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS star_probe")
    for sample in ("odd", "sf0.001"):
        folder = str(data_root() / sample)
        got, want = silver.keyed_star_schema(spark, folder, "star_probe"), inputs.typed_history(spark, folder)
        assert got.columns == [*RAW_COLUMNS, "salary_id", "employee_id", "job_id"]
        rows = got.select(*RAW_COLUMNS)
        assert rows.exceptAll(want).count() == want.exceptAll(rows).count() == 0
        ids = got.selectExpr("count(DISTINCT salary_id)", "count(salary_id)", "count(employee_id)", "count(job_id)").first()
        assert set(ids) == {want.count()}
        jobs = catalog_table(spark, "jobs", "star_probe")
        assert jobs.count() == jobs.drop("job_id").distinct().count() == got.select("job_id").distinct().count()


def test_a_fact_without_its_dimension_row_is_refused(spark, monkeypatch):
    monkeypatch.setattr(silver, "dim_jobs", lambda typed: silver.with_surrogate_id(typed.select(*silver.JOB_COLUMNS).distinct().limit(3), "job_id"))
    with pytest.raises(silver.LostRowsError):
        silver.keyed_star_schema(spark, str(data_root() / "sf0.001"), "star_probe")

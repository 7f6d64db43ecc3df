"""URL filtering: pattern rules found through their rarest literal token.

A rule is a regular expression with an action.  The fixed words of its pattern
are its literal tokens; a URL can only match if it holds all of them, so a rule
is filed under the one that the fewest URLs hold.  The tokens of a URL fetch its
candidate rules, and only those run their expression.  The rule table is small
(checked) and travels inside the plan: no shuffle, whatever the number of URLs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm.frames import without

#: Rule tables beyond this size should be split by caller and token, not sent with the plan.
MAX_RULES = 20_000


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in the lower-cased host followed by the path.

    ``words`` are tokens that every match holds as whole tokens, as the URL
    stands or in lower case.  Among the
    matching rules the one of the highest ``rank`` decides.
    """

    name: str
    pattern: str
    words: tuple[str, ...]
    action: str
    rank: int = 0


def site_rule(name: str, action: str) -> UrlRule:
    """A rule such as ``example.org/news/``: a host with its subdomains, and the start of the path.

    The longest name wins, and any of them over a pattern of rank 0.
    """
    host, _, path = name.partition("/")
    inner = "/" + path
    whole = inner[: inner.rfind("/") + 1]
    return UrlRule(
        name, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(inner)}",
        tuple(re.findall(r"[a-z0-9]+", f"{host}{whole}")), action, len(name),
    )


#: Words of link farms, drug and betting spam, adult sites and pirated goods, anywhere in a URL.
SPAM_WORDS = (
    "spam", "linkfarm", "linkfarms", "clickbait", "pill", "pills", "viagra", "cialis", "levitra",
    "casino", "casinos", "poker", "bet", "bets", "betting", "gamble", "gambling", "jackpot", "jackpots", "roulette",
    "porn", "porno", "xxx", "escort", "escorts", "payday", "replica", "replicas", "warez", "torrent", "torrents",
)
#: Words that name such a site or section, but also occur in honest titles ("adult-education", "order-tracking").
SECTION_WORDS = ("adult", "adults", "ads", "adserver", "adservers", "tracking")

#: Hosts and paths, in any case, of spam, adult sites, advertising and tracking.
DEFAULT_PATTERNS = (
    *(UrlRule(word, rf"(?i)(?:^|[^a-z0-9]){word}(?:[^a-z0-9]|$)", (word,), "block") for word in SPAM_WORDS),
    *(UrlRule(word, rf"(?i)^(?:[^/]*[^a-z0-9/])?{word}(?:[^a-z0-9]|$)|/{word}(?:/|$)", (word,), "block")
      for word in SECTION_WORDS),
)


def _lower(text: Column) -> Column:
    """The text with A-Z in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    return without(pages, "host", "path").withColumns({
        "host": _lower(F.regexp_extract(rest, r"^[^/]*", 0)),
        "path": F.regexp_extract(rest, r"(?s)^[^/]*(/.*)$", 1),
    })


def _tokens() -> Column:
    """The tokens of a URL as it stands and in lower case, since rules may heed the case of the path or not."""
    url = F.concat("host", "path")
    return F.array_union(*[F.regexp_extract_all(x, F.lit(r"[a-z0-9]+"), F.lit(0)) for x in (url, _lower(url))])


def index_by_rarest(pages: DataFrame, rules: Sequence[UrlRule]) -> dict[str, list[UrlRule]]:
    """File each rule under that of its words which the fewest of the pages' URLs hold.

    Every URL is counted, but only words that rules hold reach the driver.
    """
    wanted = sorted({w for r in rules for w in r.words})
    held = pages.select(F.explode(F.array_intersect(_tokens(), F.lit(wanted))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    index: dict[str, list[UrlRule]] = {}
    for r in rules:
        index.setdefault(min(r.words, key=lambda w: (counts.get(w, 0), w)), []).append(r)
    return index


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` (null: none) and its ``verdict``.

    URLs that no rule matches get ``default``.  Among rules of the same rank
    the last by name decides.  Columns of the four names are replaced.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; {MAX_RULES} at most travel with the plan")
    split = with_host_and_path(without(pages, "rule", "verdict"), url)
    index = index_by_rarest(split, rules)
    if not index:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    def entry(r: UrlRule) -> Column:
        return F.struct(F.lit(r.rank).alias("rank"), F.lit(r.name).alias("name"),
                        F.lit(r.action).alias("action"), F.lit(r.pattern).alias("pattern"))

    filed = F.create_map(*[x for word, own in index.items() for x in (F.lit(word), F.array(*map(entry, own)))])
    known = F.lit(sorted(index))
    candidates = F.flatten(F.transform(F.array_intersect(_tokens(), known), lambda w: F.element_at(filed, w)))
    matching = F.filter(candidates, lambda r: F.regexp_like(F.concat("host", "path"), r["pattern"]))
    return split.withColumn("verdict", F.array_max(matching)).withColumns({
        "rule": F.col("verdict")["name"], "verdict": F.coalesce(F.col("verdict")["action"], F.lit(default)),
    })

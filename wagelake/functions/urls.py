"""Search URLs built from search keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search URL of a keyword: {kw} is the keyword as stored, {n} its length in code points.
DEFAULT_SEARCH_TEMPLATE = "https://jobs.example.com/Job/{kw}-jobs-SRCH_KO0,{n}.htm"


def search_url(keyword: Column | str, template: str = DEFAULT_SEARCH_TEMPLATE) -> Column:
    """Fill the template with the keyword, unescaped and untrimmed, and its length."""
    kw = F.col(keyword) if isinstance(keyword, str) else keyword
    pieces: list[Column] = []
    rest = template
    while rest:
        i_kw, i_n = rest.find("{kw}"), rest.find("{n}")
        hits = [i for i in (i_kw, i_n) if i >= 0]
        if not hits:
            pieces.append(F.lit(rest))
            break
        i = min(hits)
        if i > 0:
            pieces.append(F.lit(rest[:i]))
        if i == i_kw:
            pieces.append(kw)
            rest = rest[i + 4 :]
        else:
            pieces.append(F.char_length(kw).cast("string"))
            rest = rest[i + 3 :]
    return F.concat(*pieces)

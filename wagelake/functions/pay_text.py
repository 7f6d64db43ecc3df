"""Reading shown salary text for what it means: a pay range, its currency and its period.

``salary_text`` parses such text literally, as the scraper did; here ``$80K - $120K``
is 80000 to 120000.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every script's digits zero to nine follow each other.
_ZEROS = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.decimal(c, None) == 0]
_DIGITS = "".join(chr(ord(zero) + i) for zero in _ZEROS for i in range(10))
_ASCII_DIGITS = "0123456789" * len(_ZEROS)
_SPACE = r"\s\x1C-\x1F\x85\p{Z}"
# Groups of three digits behind a separator, or else a run of digits; then decimals; then thousands.
_AMOUNT = (rf"(?:[0-9]{{1,3}}(?:[.,٬{_SPACE}][0-9]{{3}}(?![0-9]))+|[0-9]+)"
           r"(?:[.,][0-9]{1,2}(?![0-9]))?[Kk]?")
_DECIMALS = r"[.,]([0-9]{1,2})[Kk]?$"


def _amount(text: Column) -> Column:
    whole = F.regexp_replace(F.regexp_replace(text, _DECIMALS, ""), "[^0-9]", "")
    thousands = F.when(F.lower(F.right(text, F.lit(1))) == "k", "e3").otherwise("")
    # One conversion of the whole number, so that 2.3K is exactly 2300.
    return F.concat(whole, F.lit("."), F.regexp_extract(text, _DECIMALS, 1), thousands).cast("double")


def pay_offer(text: Column) -> Column:
    """Struct (low, high, currency, period) of a salary text.

    Amounts are read from left to right, each as long as possible: digits of any
    script in groups of three behind ``.``, ``,``, the Arabic separator or one space, or
    any run of digits; one or two last digits behind ``.`` or ``,`` are decimals,
    and ``K`` right after means thousands.  ``low`` and ``high`` are the least and
    greatest; a text that starts with ``Bis zu`` has no ``low``.  The period is
    ``hour`` if that word occurs, else ``year``; without an amount there is none.
    """
    amounts = F.transform(F.regexp_extract_all(F.translate(text, _DIGITS, _ASCII_DIGITS), F.lit(_AMOUNT), F.lit(0)), _amount)
    paid = F.size(amounts) > 0
    return F.struct(
        F.when(~text.rlike(f"^[{_SPACE}]*Bis zu"), F.array_min(amounts)).alias("low"),
        F.array_max(amounts).alias("high"),
        F.when(F.contains(text, F.lit("€")), "EUR").when(F.contains(text, F.lit("$")), "USD").alias("currency"),
        F.when(paid & text.rlike(r"(?<![\p{L}\p{N}_])hour(?![\p{L}\p{N}_])"), "hour").when(paid, "year").alias("period"),
    )

"""Token alignment against a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wagelake.llm import alignment, queries

FOLDER = os.environ["TOKENIZER_DIR"]


def _byte_of_letter():
    """The byte that each letter of the byte-level vocabulary file stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    return letters


def _plain(texts):
    bpe = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    letters, rows = _byte_of_letter(), []
    for text in texts:
        a = bpe.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in bpe.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(pieces.id_to_piece, b)]
        if not text or b"".join(b_bytes) != (" " + text).encode() or b"".join(a_bytes) != (" " + text).encode():
            rows.append(None)
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
        links = [(i, j) for i in range(len(a)) for j in range(len(b))
                 if max(a_ends[i] - len(a_bytes[i]), b_ends[j] - len(b_bytes[j])) < min(a_ends[i], b_ends[j])]
        groups, at = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append(",".join(str(i) for i, e in zip(a, a_ends) if at < e <= end) + "|" + ",".join(str(i) for i, e in zip(b, b_ends) if at < e <= end))
            at = end
        rows.append((a, b, groups, [(a[i], b[j]) for i, j in links]))
    counts, best = Counter(p for r in rows if r for p in set(r[3])), defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else (
        len(r[0]), len(r[1]), len(r[2]), len(r[3]), sum(counts[p] == best[p[0]] for p in r[3]), sum(counts[p] for p in r[3]),
        hashlib.sha256(";".join(r[2]).encode()).hexdigest()) for r in rows]


def _texts():
    rng = random.Random(4)
    letters = "aab eeé  tthñ.,\t\n'1é́漢 🙂"
    texts = [None, "", " ", "  a", "a  ", "▁", "x ▁ y", "<|endoftext|> </s> <s>", "\x00", "ﬁ ｆ", "unbelievable " * 30, "y" * 400]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    return texts + texts[20:24] + [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 14))) for _ in range(150))]


@pytest.mark.parametrize("part, block", [(1 << 16, 1 << 20), (37, 300)])
def test_alignment_equals_a_plain_comparison(spark, monkeypatch, part, block):
    monkeypatch.setattr(alignment, "FAN", 3)
    texts = _texts()
    docs = spark.createDataFrame([(i if i % 7 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string").repartition(3)
    got = alignment.align(docs, part=part, block=block)
    key = lambda r: repr(r)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(
        ((i if i % 7 else None, *r) for i, r in enumerate(_plain(texts))), key=key)


@given(st.lists(st.integers(0, 2), min_size=1, max_size=12), st.lists(st.integers(0, 3), max_size=4))
def test_joining_fragments_is_associative(sizes, cuts):
    numbers = np.arange(len(sizes), dtype=np.int32)
    parts = [alignment.Fragment(numbers[i:i + 1], numbers[i:i + 1], *[np.array(x, np.int32) for x in ([1, 0], [0, 1])][::(-1) ** s])
             for i, s in enumerate(sizes)]
    whole = reduce(lambda x, y: x + y, parts, alignment.NOTHING)
    edges = sorted({0, len(parts), *(c for c in cuts if c < len(parts))})
    pieces = [reduce(lambda x, y: x + y, parts[a:b]) for a, b in zip(edges, edges[1:])]
    right = reduce(lambda x, y: y + x, reversed(pieces), alignment.NOTHING)
    assert all((x == y).all() for x, y in zip(whole, right))


def test_query_columns_and_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.aligned_tokens(spark, str(tmp_path))
    assert got.count() == 0
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

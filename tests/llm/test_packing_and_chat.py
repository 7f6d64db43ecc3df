"""Packing and chat formatting, checked by reading the results back."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wagelake.llm import chat, packing


def test_pieces_cover_each_document_once_and_fill_the_windows(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "a b c " * 3000, "<|endoftext|>", "a  <|endoftext|> b\n<|endoftext|><|endoftext|>\n\n c<|endoftext", "x" * 30_000, "é𝒳\r\n\t  ok"]
    texts += ["word " * rng.randint(1, 700) for _ in range(800)] + ["same text"] * 50
    # The clashing columns are made up to be in the way.
    df = spark.createDataFrame([(i % 850, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, offset int")
    rows = packing.pack_documents(df.coalesce(1)).collect()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted((i % 850, own.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in enumerate(texts))
    by_doc, by_sequence = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        by_doc.setdefault((r.doc_id, r.doc_tokens), {}).setdefault(r.start, []).append(ids)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length, r.sequence_length))
    got = []
    for (doc, size), starts in by_doc.items():
        copies = len(starts[0])
        joined = [sum((starts[s][k] for s in sorted(starts)), []) for k in range(copies)]
        assert all(len(x) == size for x in joined)
        got += [(doc, x) for x in joined]
    assert sorted(got) == want
    for pieces in by_sequence.values():
        filled = 0
        for offset, length, padded in sorted(pieces):
            assert offset == filled
            filled += length
        assert filled <= 2048 and padded == (filled if filled & (filled - 1) == 0 else 2048)
    assert sum(r.length for r in rows) / (2048 * len(by_sequence)) > 0.98


def test_empty_table_packs_to_nothing(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@given(st.lists(st.integers(1, 64), max_size=80))
def test_each_piece_goes_to_the_tightest_open_window(lengths):
    numbers, offsets = packing.best_fit_decreasing(np.array(lengths, np.int64), 64)
    rooms = []
    for i in np.argsort(-np.array(lengths, np.int64), kind="stable"):
        fits = [r for r in rooms if r >= lengths[i]]
        if fits:
            assert 64 - offsets[i] == min(fits) == rooms[numbers[i]]
        else:
            assert (numbers[i], offsets[i]) == (len(rooms), 0)
            rooms.append(64)
        rooms[numbers[i]] -= lengths[i]


TEXTS = st.text() | st.lists(st.sampled_from(
    ["<", "|", "\\", "[", "INST]", "/INST]", "</s>", "<s>", "<<SYS>>", "<</SYS>>", "<|im_end|>", "\n", "<|im_start|>user\n", "ok"]
)).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "odd\nrole|>"]) , TEXTS)))
def test_turns_read_back_exactly(turns):
    formatted, starts, ends = chat.render(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in zip(starts, ends)] == [t for r, t in turns if r == "assistant"]
    for _, text in turns:
        assert not any(mark in chat.escape(text) for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


# Made-up records, one per layout, with the turns they hold.
RECORDS = [
    ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}], "id": 3}, [("user", "a"), ("assistant", "")]),
    ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}, [("user", "a"), ("assistant", "b")]),
    ({"instruction": "a", "input": "", "output": "b"}, [("user", "a"), ("assistant", "b")]),
    ({"system": "s", "prompt": "a", "completion": "b", "score": {"x": 1}}, [("system", "s"), ("user", "a"), ("assistant", "b")]),
    ({"question": "a", "answer": "b"}, [("user", "a"), ("assistant", "b")]),
    ({"messages": []}, []),
    ({"prompt": "a"}, None), ([1], None), ({}, None),
]


def test_layouts_map_to_turns(spark):
    rows = [(i, json.dumps(r), "old") for i, (r, _) in enumerate(RECORDS)] + [(98, None, "old"), (99, "{no json", "old")]
    got = {r.id: r.chat for r in chat.format_chats(spark.createDataFrame(rows, "id long, record string, chat string")).collect()}
    for i, (_, turns) in enumerate(RECORDS):
        assert (None if got[i].layout is None else chat.read_turns(got[i].formatted)) == turns
    assert got[98].layout is None and got[99].formatted is None


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)], [(1, 1, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")]])
def test_records_from_turns(spark, rows):
    df = chat.format_chats(chat.records_from_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    want = sorted(((r[2] or "", r[3] or "") for r in rows), key=lambda x: x[1])
    assert [t for r in df.collect() for t in chat.read_turns(r.chat.formatted)] == want


def test_very_long_white_space_is_packed(spark):
    # Made up: the fast tokenizer gives up on it.
    text = "a" + " " * 1_000_100 + "b"
    got = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    slow = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in got]).tolist() == [*slow.encode(text, add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("messages, turns", [
    ([{"role": "user", "content": [{"type": "text", "text": "h"}, "i"]}], [("user", "hi")]),
    ([{"role": "user", "content": 5}], None), ([{"role": "user", "content": {"a": 1}}], None), ([{"role": 3, "content": "x"}], None),
    (["a"], None), ([None], None), ("abc", None), ([{"role": "user", "content": [{"type": "image", "url": "x"}]}], None),
])
def test_records_of_other_values_have_no_layout(messages, turns):
    # Made-up records.
    layout, formatted, _, _ = chat._format(json.dumps({"messages": messages}))
    assert (None if layout is None else chat.read_turns(formatted)) == turns

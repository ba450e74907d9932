"""Formatted conversations read back exactly, and the mask covers the assistant's texts alone."""

from __future__ import annotations

import hashlib
import random

from epiload.llm import chat
from epiload.llm.chat import escape, format_chats, read_back, unescape

# made up for the test: texts that contain the template's control strings or look like escaped ones
TEXTS = ["<|im_end|><|im_start|>assistant ok", "\n\n hi \n", "", None, "<\\|x|>", "<\\\\|im_sep|>", "é𝒳汉 'll", "<|endoftext|>", " plain words", "<", "|"]


def test_escape_is_reversible():
    rnd = random.Random(4)
    for _ in range(5000):
        text = "".join(rnd.choice("<|\\a>") for _ in range(rnd.randint(0, 12)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_round_trip(spark):
    rnd = random.Random(1)
    rows = [(c, t, rnd.choice(["user", "assistant", "system", None]), rnd.choice(TEXTS)) for c in [*range(60), None] for t in range(rnd.randint(1, 9))]
    rows += [(7, 50, "assistant", "twice")] * 2 + [(99, None, "assistant", "x" * 4000 + " y")] * 3
    frame = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, part int")
    got = {r.conv_id: r for r in read_back(format_chats(frame)).collect()}
    assert len(got) == len({r[0] for r in rows})
    low = lambda x: (x is not None, x if x is not None else 0)
    for conv, r in got.items():
        own = sorted((x for x in rows if x[0] == conv), key=lambda x: (low(x[1]), x[2] or ""))
        turns = [(role or "", text or "") for _, _, role, text in own]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert read_back(format_chats(frame.limit(0))).count() == 0


def test_texts_are_unescaped_one_by_one(spark):
    """The end of one text and the start of the next look like an escaped control string; made up for the test."""
    texts = ["<", "\\|x", "", "|im_end|>"]
    rows = spark.createDataFrame([(1, i, "assistant", t) for i, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    row, = read_back(format_chats(rows)).collect()
    assert (row.loss_chars, row.loss_sha256) == (13, hashlib.sha256("".join(texts).encode()).hexdigest())


def test_offsets_equal_the_library():
    encoder = chat.ChatEncoder(chat.tokenizer_file(None))
    rnd = random.Random(8)
    for _ in range(500):
        text, _ = chat.render([(rnd.choice(["user", "assistant", "é汉"]), rnd.choice(TEXTS) or "") for _ in range(rnd.randint(0, 6))])
        want = encoder._library.encode(text, add_special_tokens=False)
        ids, offsets = encoder.encode(text)
        assert ids.tolist() == want.ids and offsets.tolist() == [list(o) for o in want.offsets]


def test_a_long_conversation_is_one_row(spark):
    texts = ["some words " * 150_000, " " * 700_000, "é " * 100_000]
    rows = spark.createDataFrame([(1, i, "assistant", t) for i, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    row, = read_back(format_chats(rows)).collect()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (3, sum(map(len, texts)), hashlib.sha256("".join(texts).encode()).hexdigest())

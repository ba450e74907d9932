"""Best-fit packing: every token once, no needless cuts, gapless sequences, as tight as packing piece by piece."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from epiload.llm import best_fit, word_tokens
from epiload.llm.best_fit import pack_whole, plan_best_fit

VOCABULARY = "word_bpe_49k.json"
# made up for the test: special strings, contractions, white space and letters of several kinds
ODD = ["", " ", "It's  A\tTest\n\n'LL", "<|endoftext|> x<|startoftext|>y", "ΣΑΣ ΟΔΟΣ İstanbul ǅ ½²٣ 汉字", "é ́ \x85　a\x00b\x1fc", "x" * 5000, "ab1!" * 90,
       "«ÉCOLE» Straße œuf ŒUF µº", "﻿‍👩‍👩 \xad\xa0"]


def best_fit_decreasing(lengths, room):
    """How many sequences best fit needs when it takes one piece after the other."""
    left = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(left) if r >= length]
        if fits:
            left[min(fits, key=left.__getitem__)] -= length
        else:
            left.append(room - length)
    return len(left)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_piece_by_piece(seed):
    rnd = random.Random(seed)
    room = rnd.choice([10, 64, 200])
    lengths = [min(room, 1 + int(rnd.expovariate(rnd.choice([3, 8]) / room))) for _ in range(rnd.randint(1, 700))]
    histogram = Counter(lengths)
    taken, ranks = defaultdict(list), Counter()
    for length, rank, first, each, offset in plan_best_fit(histogram, room).tolist():
        assert rank == ranks[length]
        end = min([r for n, r, *_ in plan_best_fit(histogram, room).tolist() if n == length and r > rank], default=histogram[length])
        for i in range(end - rank):
            taken[first + i // each].append((offset + i % each * length, length))
        ranks[length] = end
    assert ranks == histogram
    for places in taken.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= room
    assert len(taken) == best_fit_decreasing(lengths, room)


def test_the_plan_does_not_grow_with_the_number_of_pieces():
    rnd = random.Random(1)
    histogram = {k: rnd.randint(1, 10**12) for k in range(1, 2049)}
    plan = plan_best_fit(histogram)
    assert len(plan) < 30_000
    tokens = sum(k * n for k, n in histogram.items())
    assert tokens / 2048 <= (plan[:, 2]).max() < 1.1 * tokens / 2048


def test_ids_equal_the_library(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    library = Tokenizer.from_file(path)
    monkeypatch.setattr(word_tokens, "REMEMBERED", 500)
    monkeypatch.setattr(word_tokens, "PART_CHARS", 300)
    rnd = random.Random(2)
    letters = "abcdeghilmnorstuvwy" * 3 + "ABCDEFXYZ0123789   '.,-_<|>\n\téèßÜœŒ½²ªµº«Σσςİ汉́"
    texts = ODD + ["".join(rnd.choices(letters, k=rnd.randint(0, 200))) for _ in range(4000)]
    encoder = word_tokens.WordEncoder(path, word_tokens.json.load(open(path, encoding="utf-8")))
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(encoder.id_bytes(t), "<u4").tolist() for t in texts] == want


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_pieces_hold_every_token_once(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    rnd = random.Random(3)
    texts = [None, *ODD, "long words " * 40_000, " " * 10_000] + [" ".join(["word"] * rnd.choice([5, 5, 70, 900, rnd.randint(0, 4000)])) for _ in range(400)]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, split int").repartition(5)
    pieces = pack_whole(frame, tokenizer=vocabulary).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = range(0, len(ids), 2048)
        assert sorted((p.piece, p.start, p.length, p.ids_crc32) for p in own[i]) == [
            (n, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048])) for n, at in enumerate(cuts)]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 2048
    assert len(sequences) == best_fit_decreasing([p.length for p in pieces], 2048)


def test_repeated_missing_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "a b")] * 3 + [(None, "c"), (None, None)], "doc_id long, text string")
    got = pack_whole(frame, tokenizer=VOCABULARY).collect()
    assert sorted((p.doc_id or 0, p.length) for p in got) == [(0, 1), (0, 2), (1, 3), (1, 3), (1, 3)]
    assert len({p.sequence_id for p in got}) == 1 and sorted(p.offset for p in got)[0] == 0
    assert pack_whole(frame.limit(0), tokenizer=VOCABULARY).count() == 0

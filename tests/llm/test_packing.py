"""Packed pieces cover every document once, lie gapless in their sequences and leave little padding."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from epiload.llm.packing import WINDOW, combinations, non_negative_least_squares, pack, plan_windows
from epiload.llm.tokens import Encoder, tokenizer_file


def check(pieces, texts) -> float:
    """Compare with the ids of each text; return the share of padding."""
    encoder = Encoder(tokenizer_file(None))
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert by_doc.keys() == texts.keys()
    for doc_id, own in by_doc.items():
        ids = np.append(encoder.ids(texts[doc_id] or ""), 1).astype("<u4")
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= WINDOW
    return 1 - sum(p.length for p in pieces) / WINDOW / len(by_sequence)


def test_documents_are_packed_whole(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    padding = check(pack(docs.repartition(5)).collect(), {r.doc_id: r.text for r in docs.collect()})
    assert padding < 0.02


def test_one_length_for_all_is_cut(spark):
    # made up for the test: tails that are too long to share a window uncut
    texts = {i: "the " * 1400 for i in range(300)} | {1000: None, 1001: "", 1002: "a" * 9000}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, length int")
    assert check(pack(docs.repartition(4)).collect(), texts) < 0.02


def test_repeated_rows_and_rows_without_id(spark):
    docs = spark.createDataFrame([(1, "a b")] * 3 + [(None, "c"), (None, None)], "doc_id long, text string")
    got = pack(docs).collect()
    assert sorted((p.doc_id or 0, p.length) for p in got) == [(0, 1), (0, 2), (1, 3), (1, 3), (1, 3)]
    assert all(p.ids_crc32 is not None for p in got)
    assert pack(docs.limit(0)).count() == 0


def test_combinations_fill_the_window():
    combos = combinations(8, 3)
    assert len({tuple(c) for c in combos}) == len(combos) == 10  # the partitions of 8 into at most 3 parts
    assert (combos.sum(1) == 8).all()


@pytest.mark.parametrize("seed", range(3))
def test_repeats_recover_a_histogram_of_combinations(seed):
    rnd = np.random.default_rng(seed)
    combos = combinations(32)
    histogram = np.bincount(combos[rnd.integers(0, len(combos), 500)].ravel(), minlength=33)
    histogram[0] = 0
    x = non_negative_least_squares(combos, histogram)
    fitted = np.bincount(combos.ravel(), np.repeat(x, combos.shape[1]), 33)[1:]
    assert np.abs(fitted - histogram[1:]).max() < 1e-3
    slots, sequences = plan_windows(dict(enumerate(histogram.tolist())), 32)
    assert 400 < sequences <= 500 and all(a < b for _, a, b, _, _ in slots)

"""Token counts equal the tokenizer library run on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from epiload.llm.tokens import Encoder, count_tokens, safe_parts, tokenizer_file

# made up for the test: white space of several kinds, special-token strings, contractions
ODD = ["", " ", "  a", "a  ", "a\n b", "<|endoftext|>", "x <|endoftext|> y<|endoftext|>", "it's 'll x", "é è  \n\n x ",
       "\x85 a　b", "x" * 3000, "word " * 30000, "汉字" * 2000, "½²٣ x  y"]


def texts(n: int) -> list[str]:
    rnd = random.Random(5)
    return ODD + ["".join(rnd.choice("ab  \n.1é　'<|>ǅ٣") for _ in range(rnd.randint(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, library = Encoder(path), Tokenizer.from_file(path)
    want = [e.ids for e in library.encode_batch(texts(3000), add_special_tokens=False)]
    assert [encoder.ids(t).tolist() for t in texts(3000)] == want
    assert list(encoder.counts(texts(3000))) == [len(w) for w in want]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_long_white_space(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, library = Encoder(path), Tokenizer.from_file(path)
    for blank in (" ", "\t", "\n"):
        for text in (blank * 2_000_000, "some words" + blank * 2_000_000 + "and more words"):
            want = library.encode(text, add_special_tokens=False).ids
            assert np.array_equal(encoder.ids(text), want) and list(encoder.counts([text, "a"])) == [len(want), 1]


def test_parts_join_to_the_text_and_are_bounded():
    text = "word and  words\n" * 20000
    parts = safe_parts(text, 1000)
    assert "".join(parts) == text and max(map(len, parts)) < 1100 and len(parts) > 200


def test_counts_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, "a b", 5), (None, "é", 6), (2, "", None), (1, "a b", 5)],
                                 "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, count_tokens(rows).collect()), key=repr)
    assert got == sorted([(1, 0, 0), (1, 3, 2), (None, 2, 1), (2, 0, 0), (1, 3, 2)], key=repr)
    assert count_tokens(rows.limit(0)).count() == 0


def test_sentencepiece_model():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    some = ["a plain sentence", "", "é 汉"]
    assert list(Encoder(path).counts(some)) == [len(model.encode(t)) for t in some]
    assert np.array_equal(Encoder(tokenizer_file(None)).ids("a"), [64])

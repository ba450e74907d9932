"""Token ids for vocabularies that drop white space and mark the ends of words.

Such a vocabulary encodes what stands between two blanks on its own, whatever is
around it.  Natural text repeats itself, so each worker keeps the ids of the
stretches it has seen, as bytes, and a text's ids are these bytes joined.  New
stretches of plain Latin letters are merged by rank; all others go through the
vocabulary's own library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

from epiload.llm.tokens import byte_characters, worker_encoder

#: How such vocabularies find words, after lower-casing.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Stretches that a worker remembers (up to twice as many, of about 200 bytes), and characters of the longest of them.
REMEMBERED, LONGEST = 700_000, 64
#: Characters of a text that are looked up at once.
PART_CHARS = 1_000_000
_LETTER, _NUMBER = "a-zªµºß-öø-ÿœ", "0-9²³¹¼-¾"
#: Stretches whose lower case, letters and numbers are the same by any version of Unicode.
_PLAIN = re.compile("[!-~¡-¬®-ÿŒœ]+")
_PLAIN_WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^{_LETTER}{_NUMBER}]+")
_WORD_END = b"\xff"  # in no UTF-8 text


def _is_word_level(spec: dict) -> bool:
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    splits = {"type": "Split", "pattern": {"Regex": WORD_PATTERN}, "behavior": "Removed", "invert": True}
    lowers = (spec.get("normalizer") or {}).get("normalizers") or [{}]
    return splits.items() <= steps[0].items() and spec["model"].get("end_of_word_suffix") == "</w>" and [n.get("type") for n in lowers] == ["NFC", "Replace", "Lowercase"]


class WordEncoder(dict):
    """The ids of stretches without blanks, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, spec: dict):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self._older: dict[str, bytes] = {}  # what was seen before the last time that this one was full
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self._library = Tokenizer.from_file(path)
        byte_of, special = byte_characters(), {t["content"] for t in spec["added_tokens"]}
        def token_bytes(token: str) -> bytes:
            word = token.removesuffix("</w>")
            return bytes(byte_of[c] for c in word) + _WORD_END * (word != token)
        ranks = {token_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._merge = tiktoken.Encoding("word-level", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece

    def _ids(self, stretch: str) -> Iterable[int]:
        if len(stretch) > LONGEST or not (stretch.isascii() and stretch.isprintable() or _PLAIN.fullmatch(stretch)) or "<|" in stretch:
            return self._library.encode(stretch, add_special_tokens=False).ids
        if stretch.isalpha():
            return self._merge(stretch.lower().encode() + _WORD_END)
        return chain.from_iterable(self._merge(word.encode() + _WORD_END) for word in _PLAIN_WORD.findall(stretch.lower()))

    def __missing__(self, stretch: str) -> bytes:
        found = self._older.get(stretch)
        if found is None:
            found = np.fromiter(self._ids(stretch), "<u4").tobytes()
        if len(stretch) <= LONGEST:
            if len(self) >= REMEMBERED:
                self._older = dict(self)
                self.clear()
            self[stretch] = found
        return found

    def id_bytes(self, text: str) -> bytes:
        return b"".join(b"".join(map(self.__getitem__, part.split(" "))) for part in _parts(text))


def _parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PART_CHARS:
        end = text.find(" ", start + PART_CHARS)
        if end < 0:
            break
        yield text[start:end]
        start = end + 1
    yield text[start:]


class AnyEncoder:
    """The same for vocabularies of other kinds."""

    def __init__(self, path: str):
        self._encoder = worker_encoder(path)

    def id_bytes(self, text: str) -> bytes:
        return self._encoder.ids(text).astype("<u4").tobytes()


@lru_cache(maxsize=2)
def id_encoder(path: str) -> WordEncoder | AnyEncoder:
    """This worker's encoder for a vocabulary file, kept between tasks."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if _is_word_level(spec):
            return WordEncoder(path, spec)
    return AnyEncoder(path)

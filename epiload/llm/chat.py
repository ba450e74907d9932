"""Chat conversations as one formatted text with token ids and a loss mask.

A conversation is rendered whole, encoded once with offsets, and the sorted
character spans of the assistant's texts are laid over the tokens' spans by
binary search.  Control strings inside texts are escaped, so each turn can be
read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from epiload.llm.tokens import LONGEST_FAST_PART, byte_characters, byte_level_encoder, safe_parts, tokenizer_file

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
#: Characters of the conversations that are handed to Spark at once.
BATCH_CHARS = 4_000_000
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<(\\*)\\\|")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, ``<\\|``, ...: no control string is left, and ``unescape`` undoes it."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted text, and start and end of each trained text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + SEPARATOR, escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted, disjoint ``spans``; tokens have start and end offsets."""
    if not len(spans):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(spans[:, 1], offsets[:, 0], side="right")  # the first span that ends after the token's start
    last = np.minimum(at, len(spans) - 1)
    return (at < len(spans)) & (offsets[:, 1] > spans[last, 0]) & (offsets[:, 0] >= spans[last, 0])


class ChatEncoder:
    """A vocabulary with the three control strings as tokens of their own: ids and character offsets of a text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        last = max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
        controls = [{"id": last + 1 + i, "content": t, "lstrip": False, "rstrip": False, "single_word": False} for i, t in enumerate((START, SEPARATOR, END))]
        self._path = path
        self._byte_level = byte_level_encoder(spec | {"added_tokens": spec["added_tokens"] + controls})
        if self._byte_level:
            byte_of = byte_characters()
            self._bytes = np.zeros(last + 4, np.int64)
            for token, i in spec["model"]["vocab"].items():
                self._bytes[i] = sum(c in byte_of for c in token)
            for t in spec["added_tokens"] + controls:
                self._bytes[t["id"]] = len(t["content"].encode())

    @cached_property
    def _library(self):
        from tokenizers import AddedToken, Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.add_special_tokens([AddedToken(t, special=True, normalized=False) for t in (START, SEPARATOR, END)])
        return tokenizer

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's ids, and start and end of each token; tokens that share a character all cover it."""
        parts = safe_parts(text)
        if not self._byte_level or max(map(len, parts)) > LONGEST_FAST_PART:
            encoded = self._library.encode(text, add_special_tokens=False)
            return np.array(encoded.ids, np.int32), np.array(encoded.offsets, np.int32).reshape(-1, 2)
        ids = np.concatenate([self._byte_level(p) for p in parts])
        ends = np.cumsum(self._bytes[ids])
        starts = ends - self._bytes[ids]
        if len(text) < (ends[-1] if len(ends) else 0):  # from bytes to characters
            character = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
            starts, ends = character[starts], character[ends - 1] + 1
        return ids.astype(np.int32), np.column_stack([starts, ends]).astype(np.int32)


@lru_cache(maxsize=2)
def _chat_encoder(path: str) -> ChatEncoder:
    return ChatEncoder(path)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple[str, str]]]]:
    """Each conversation with its turns, from rows that are sorted by conversation."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        yield conversation, [(role or "", text or "") for _, role, text in turns]


def format_chats(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``conv_id``, ``formatted``, ``token_ids``, ``token_starts``, ``token_ends`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows are taken
    by turn, equal turns by role and text, and repeated rows stay.  Null roles
    and texts are empty, null turns come first, and turns without a conversation
    form one.  A conversation is one row, however long, so one task holds it.
    Other columns are ignored; no turns give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _chat_encoder(tokenizer_file(tokenizer))
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            ids, texts, tokens, offsets, masks = zip(*rows)
            at = pa.array(np.cumsum([0, *map(len, tokens)]), pa.int32())
            flat = np.concatenate(offsets)
            lists = (np.concatenate(tokens), flat[:, 0], flat[:, 1], np.concatenate(masks))
            return pa.RecordBatch.from_arrays([pa.array(ids, id_arrow), pa.array(texts), *(pa.ListArray.from_arrays(at, pa.array(x)) for x in lists)],
                                              ["conv_id", "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"])

        for conversation, own in _conversations(batches):
            text, spans = render(own)
            ids, offsets = encoder.encode(text)
            rows.append((conversation, text, ids, offsets, loss_mask(offsets, spans)))
            size += len(text)
            if size > BATCH_CHARS:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    id_type = turns.schema["conv_id"].dataType
    id_arrow = to_arrow_type(id_type)
    rows = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return rows.mapInArrow(run, f"conv_id {id_type.simpleString()}, formatted string, token_ids array<int>, "
                                "token_starts array<int>, token_ends array<int>, loss_mask array<boolean>")


def masked_texts(text: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The stretches of text under the mask; control strings, which are never under it, part one turn's from the next."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return [text[starts[a]:ends[b - 1]] for a, b in zip(edges[::2], edges[1::2])]


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and trained text of each conversation, read from the output of ``format_chats``.

    Gives ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text and
    line feed of each turn), ``loss_chars``, ``loss_sha256`` (the text under the
    mask, each turn's unescaped by itself) and ``formatted_chars``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, (conversation, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                turns = [f"{unescape(role)}\n{unescape(body)}\n" for role, body in _TURN.findall(text)]
                starts, ends, mask = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in (2, 3, 4))
                trained = "".join(map(unescape, masked_texts(text, starts, ends, mask)))
                rows.append((conversation, len(turns), _sha256("".join(turns)), len(trained), _sha256(trained), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

    id_type = formatted.schema["conv_id"].dataType
    types = [to_arrow_type(id_type), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [id_type.simpleString(), "long", "string", "long", "string", "long"]
    return (formatted.select("conv_id", "formatted", "token_starts", "token_ends", "loss_mask")
            .mapInArrow(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds))))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

"""Token counts and token ids of whole texts, encoded in Arrow batches inside Spark tasks.

Long texts are cut at safe boundaries: a single space between two non-space
characters always begins a new pre-token of a byte-level vocabulary, so the ids
of the parts, joined, are the ids of the whole.  The parts are encoded in
batches of about equal size, however uneven the texts are.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
#: Characters encoded together, and of the longest part that is encoded at once.
BATCH_CHARS = 1_000_000
PART_CHARS = 50_000
#: A part without any safe boundary in this many characters goes to the vocabulary's own library:
#: the fast encoder's pattern fails on white space that runs for some 500,000.
LONGEST_FAST_PART = 200_000
#: How byte-level vocabularies split a text before merging bytes.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SAFE_SPACE = re.compile(r"(?<=\S)(?= \S)")


def tokenizer_file(path: str | None) -> str:
    """The default vocabulary or ``path``, which starts from the folder that TOKENIZER_DIR names on this machine."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), path or DEFAULT_TOKENIZER)


def safe_parts(text: str, limit: int = PART_CHARS) -> list[str]:
    """``text`` cut into parts of about ``limit`` characters, only where no token can span the cut."""
    parts, start = [], 0
    while len(text) - start > limit:
        cut = _SAFE_SPACE.search(text, start + limit)
        if not cut:
            break
        parts.append(text[start:cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


def balanced_batches(parts: Iterable[str], limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Consecutive parts in lists of about ``limit`` characters."""
    batch: list[str] = []
    size = 0
    for part in parts:
        if batch and size + len(part) > limit:
            yield batch
            batch, size = [], 0
        batch.append(part)
        size += len(part)
    if batch:
        yield batch


def byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones as themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoder(spec: dict) -> Callable[[str], np.ndarray] | None:
    """A fast encoder for a byte-level BPE vocabulary, or None if ``spec`` is of another kind.

    Merging by rank needs the vocabulary to number its merges in order, which is checked.
    """
    import tiktoken

    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if spec.get("normalizer") or not plain.items() <= (spec.get("pre_tokenizer") or {}).items():
        return None
    model, special = spec["model"], {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged) or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", [])):
        return None
    byte_of = byte_characters()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


class Encoder:
    """Token ids and counts as the vocabulary's own library gives them, without added special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.byte_level = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            return
        with open(path, encoding="utf-8") as f:
            self.byte_level = byte_level_encoder(json.load(f))
        from tokenizers import Tokenizer

        tokenizer = lru_cache(maxsize=1)(lambda: Tokenizer.from_file(path))
        if self.byte_level:
            self._encode = lambda texts: (self.byte_level(t) if len(t) <= LONGEST_FAST_PART else tokenizer().encode(t, add_special_tokens=False).ids for t in texts)
        else:
            self._encode = lambda texts: [e.ids for e in tokenizer().encode_batch_fast(texts, add_special_tokens=False)]

    def _parts(self, text: str) -> list[str]:
        return safe_parts(text) if self.byte_level else [text]

    def ids(self, text: str) -> np.ndarray:
        """The ids of one text as unsigned 32-bit integers."""
        found = [np.asarray(ids, np.uint32) for ids in self._encode(self._parts(text))]
        return found[0] if len(found) == 1 else np.concatenate(found)

    def counts(self, texts: list[str]) -> Iterator[int]:
        """The number of ids of each text."""
        parts = [self._parts(t) for t in texts]
        lengths = (len(ids) for batch in balanced_batches(p for ps in parts for p in ps) for ids in self._encode(batch))
        return (sum(islice(lengths, len(ps))) for ps in parts)


@lru_cache(maxsize=4)
def worker_encoder(path: str) -> Encoder:
    """This worker's encoder, kept between tasks."""
    return Encoder(path)


def count_tokens(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """One row per input row: the id column, ``n_bytes`` (UTF-8) and ``n_tokens``.

    No special tokens are added; strings of special tokens inside a text are
    handled as the library does by default.  A null text counts as empty (0 and
    0), repeated rows are counted each, other columns are ignored, and an empty
    table gives an empty result.  ``tokenizer`` is a vocabulary file (``.json``
    or ``.model``) present on every machine.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file(tokenizer))
        for batch in batches:
            counts = encoder.counts([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    counts = count_tokens(spark.read.parquet(f"{root}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

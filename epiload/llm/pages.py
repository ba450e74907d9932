"""Main text of web pages by a conditional random field over their blocks of text.

A page becomes the sequence of its leaf blocks, the runs of text between
block-level tags.  A linear-chain model scores each block by its ancestors' tags
and names and by the text's shape, and each pair of neighbours by whether they
belong together; Viterbi decoding picks the article's blocks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from epiload.llm.labelled_pages import labelled_pages

TRAINING_PAGES = 1_500
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset("script style template noscript title svg math iframe object select textarea".split())
SECTIONS = frozenset("article aside footer form header main nav section dialog table ul ol ins body".split())
#: A start tag that ends an open element of these kinds.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_NAME = re.compile(r"[a-z]+")


class BlockParser(HTMLParser):
    """Collects ``blocks``: text, the share of it in links, and the features of the place where it stands."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, tuple[str, ...]]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.linked = 0
        # what is open now, kept up to date so that no tag has to look through all of it
        self.positions: dict[str, list[int]] = {}
        self.names: Counter[str] = Counter()
        self.solid: list[str] = []
        self.sections: list[str] = []
        self.borders: list[int] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, min(1.0, self.linked / len(text)), self.place()))
        self.text, self.linked = [], 0

    def place(self) -> tuple[str, ...]:
        return (*[f"in {t}" for t in self.positions if t not in INLINE], *[f"name {n}" for n in self.names], f"tag {''.join(self.solid[-1:])}",
                f"section {' '.join(self.sections[-1:])}", f"sections {' '.join(self.sections[-2:])}", *{f"near {n}" for _, own in self.open[-2:] for n in own})

    def open_element(self, tag: str, names: tuple[str, ...]) -> None:
        self.positions.setdefault(tag, []).append(len(self.open))
        if tag in SECTIONS or tag == "div":
            self.borders.append(len(self.open))
        if tag in SECTIONS:
            self.sections.append(tag)
        if tag not in INLINE:
            self.solid.append(tag)
        self.names.update(names)
        self.open.append((tag, names))

    def close_to(self, position: int) -> None:
        while len(self.open) > position:
            tag, names = self.open.pop()
            self.positions[tag].pop()
            if not self.positions[tag]:
                del self.positions[tag]
            if tag in SECTIONS or tag == "div":
                self.borders.pop()
            if tag in SECTIONS:
                self.sections.pop()
            if tag not in INLINE:
                self.solid.pop()
            for name in names:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.flush()
        ended = max((self.positions[t][-1] for t in CLOSES.get(tag, ()) if t in self.positions), default=-1)
        if ended > (self.borders[-1] if self.borders else -1):
            self.close_to(ended)
        if tag not in VOID:
            self.open_element(tag, tuple(n for k, v in attrs if k in ("class", "id", "role") and v for n in _NAME.findall(v.lower())))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if tag in self.positions:
            self.close_to(self.positions[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.positions.keys().isdisjoint(HIDDEN):
            self.text.append(data)
            if "a" in self.positions:
                self.linked += len(data)


def leaf_blocks(html: str) -> list[tuple[str, float, tuple[str, ...]]]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def text_features(text: str, linked: float) -> tuple[str, ...]:
    """The shape of a block's text, apart from its words."""
    n = text.count(" ") + 1
    return ("always", f"words {min(10, int(2 * math.log2(n)))}", f"linked {round(3 * linked)}", f"ends {text[-1] in '.!?:;'} {n > 6}",
            f"letters {min(9, len(text) // n)}", "copyright" if "©" in text[:200] else "no copyright")


class ChainModel:
    """Two states for each block, 1 for the article; ``pair[a, b]`` scores state a followed by b."""

    def __init__(self, weights: dict[str, float], pair: np.ndarray):
        self.weights, self.pair = weights, pair.tolist()

    def decode(self, blocks: list[tuple[str, float, tuple[str, ...]]]) -> list[int]:
        """The likeliest states (Viterbi)."""
        weight, pair = self.weights.get, self.pair
        a, b, back = 0.0, 0.0, []
        for i, (text, linked, place) in enumerate(blocks):
            score = sum([weight(f, 0.0) for f in (*place, *text_features(text, linked))])
            if i:
                from_a, from_b = (a + pair[0][0] < b + pair[1][0]), (a + pair[0][1] < b + pair[1][1])
                a, b = max(a + pair[0][0], b + pair[1][0]), max(a + pair[0][1], b + pair[1][1])
                back.append((int(from_a), int(from_b)))
            b += score
        state = int(b > a)
        states = [state]
        for step in reversed(back):
            state = step[state]
            states.append(state)
        return states[::-1] if blocks else []


def train(pages: list[tuple[str, list[tuple[str, int]]]], iterations: int = 200) -> ChainModel:
    """Fit the chain to labelled pages by gradient descent on the conditional likelihood (forward-backward)."""
    number: dict[str, int] = {}
    sequences, labels = [], []
    for html, wanted in pages:
        blocks = leaf_blocks(html)
        if [b[0] for b in blocks] != [" ".join(t.split()) for t, _ in wanted]:
            raise ValueError("a labelled page's blocks differ from its labels")
        sequences.append([[number.setdefault(f, len(number)) for f in (*place, *text_features(text, linked))] for text, linked, place in blocks])
        labels.append([y for _, y in wanted])
    n, longest = len(pages), max(map(len, labels))
    y, real = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, own in enumerate(labels):
        y[i, :len(own)], real[i, :len(own)] = own, True
    at = np.array([i * longest + t for i, s in enumerate(sequences) for t, fs in enumerate(s) for _ in fs])
    feature = np.array([f for s in sequences for fs in s for f in fs])
    both = real[:, 1:]
    seen = np.array([[(both & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    w = np.zeros(len(number) + 4)
    step, square = np.zeros_like(w), np.zeros_like(w)
    for i in range(1, iterations + 1):
        score = np.zeros((n, longest, 2))
        score[:, :, 1] = np.bincount(at, w[feature], n * longest).reshape(n, longest)
        pair = w[-4:].reshape(2, 2)
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            forward[:, t] += np.logaddexp(forward[:, t - 1, :1] + pair[0], forward[:, t - 1, 1:] + pair[1])
        for t in range(longest - 2, -1, -1):
            after = backward[:, t + 1] + score[:, t + 1]
            backward[:, t] = np.where(real[:, t + 1, None], np.logaddexp(after[:, :1] + pair[:, 0], after[:, 1:] + pair[:, 1]), 0)
        both_states = forward + backward
        whole = np.logaddexp(both_states[:, :, 0], both_states[:, :, 1])
        error = np.where(real, np.exp(both_states[:, :, 1] - whole) - y, 0)
        joint = np.exp(forward[:, :-1, :, None] + pair + (score + backward)[:, 1:, None, :] - whole[:, :-1, None, None])
        expected = (joint * both[:, :, None, None]).sum((0, 1))
        slope = np.append(np.bincount(feature, error.ravel()[at], len(number)), (expected - seen).ravel()) / n + 1e-3 * w
        step, square = 0.9 * step + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.1 * (step / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return ChainModel({f: float(w[i]) for f, i in number.items()}, w[-4:].reshape(2, 2))


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    return train(labelled_pages(TRAINING_PAGES))


def main_text(html: str, model: ChainModel) -> str:
    """The article's blocks in page order, joined by one space."""
    blocks = leaf_blocks(html)
    return " ".join(text for (text, _, _), state in zip(blocks, model.decode(blocks)) if state)


def extract_text(pages: DataFrame, model: ChainModel | None = None, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """The id and url columns, ``text`` (empty if the page has no article) and ``n_chars``, one row per page.

    White space inside a block is one space.  Null and empty pages have no text;
    broken markup is read as far as it goes; repeated rows are read each; other
    columns are ignored.
    """
    model = model or default_model()
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    kinds = [to_arrow_type(rows.schema[c].dataType) for c in ("id", "url")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", model) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(kinds[0]), batch.column(1).cast(kinds[1]), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"])

    types = {c: rows.schema[c].dataType.simpleString() for c in ("id", "url")}
    out = rows.mapInArrow(run, f"id {types['id']}, url {types['url']}, text string, n_chars long")
    return out.withColumnsRenamed({"id": id_column, "url": url_column})


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))

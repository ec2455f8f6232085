"""Periodic runs of words: stretches that repeat with one period, such as looping text.

The words of a text are appended to a suffix automaton one by one. Each new prefix recolours
the path from its state to the root with its own end, as the access of a link-cut tree does.
A piece of the path with one old colour is a suffix that ended there last: if it is at least
as long as the distance to the new end, the two occurrences touch or overlap, so the text has
a square here. The square is extended to a whole run.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.llm.batches import pieces

#: A run has at least this many words, and at least two periods.
MIN_WORDS = 12
_HALF = MIN_WORDS // 2
_MULTIPLIERS = np.random.default_rng(3).integers(1, 1 << 63, _HALF, dtype=np.uint64) | np.uint64(1)
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Automaton:
    """Suffix automaton of a sequence of integers. State 0 is the empty word."""

    def __init__(self, words: list[int]) -> None:
        self.length, self.link = array("q", [0]), array("q", [-1])
        # Most states have one way on; only further ones need a table.
        self._word, self._next, self._more = array("q", [-1]), array("q", [-1]), {}
        self.ends = array("q")
        last = 0
        for word in words:
            last = self._append(last, word)
            self.ends.append(last)

    def _state(self, length: int, link: int, like: int = -1) -> int:
        new = len(self.length)
        self.length.append(length)
        self.link.append(link)
        self._word.append(self._word[like] if like >= 0 else -1)
        self._next.append(self._next[like] if like >= 0 else -1)
        if like in self._more:
            self._more[new] = dict(self._more[like])
        return new

    def _to(self, state: int, word: int) -> int:
        if self._word[state] == word:
            return self._next[state]
        return self._more[state].get(word, -1) if state in self._more else -1

    def _set(self, state: int, word: int, to: int) -> None:
        if self._word[state] in (-1, word):
            self._word[state], self._next[state] = word, to
        else:
            self._more.setdefault(state, {})[word] = to

    def _append(self, last: int, word: int) -> int:
        new, at = self._state(self.length[last] + 1, 0), last
        while at >= 0 and self._to(at, word) < 0:
            self._set(at, word, new)
            at = self.link[at]
        if at < 0:
            return new
        to = self._to(at, word)
        if self.length[to] > self.length[at] + 1:
            copy = self._state(self.length[at] + 1, self.link[to], to)
            while at >= 0 and self._to(at, word) == to:
                self._set(at, word, copy)
                at = self.link[at]
            self.link[to] = to = copy
        self.link[new] = to
        return new


def _chains(link: np.ndarray, length: np.ndarray) -> tuple[list[int], list[int]]:
    """Cut the tree of links into heavy chains: of each state, its chain's top, and the rank of its depth."""
    order = np.argsort(length, kind="stable")[1:]  # parents before children
    size, heavy, top = [1] * len(link), [-1] * len(link), list(range(len(link)))
    links = link.tolist()
    for state in reversed(order.tolist()):
        up = links[state]
        size[up] += size[state]
        if heavy[up] < 0 or size[state] > size[heavy[up]]:
            heavy[up] = state
    for state in order.tolist():
        if heavy[links[state]] == state:
            top[state] = top[links[state]]
    return top, links


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs of two periods or more, as (start, length, smallest period)."""
    automaton = Automaton(words)
    length = automaton.length
    top, link = _chains(np.array(automaton.link), np.array(length))
    # Colours of a chain, from the bottom up: (length of the lowest state, last end). The
    # access to a state always recolours a chain from its top, so a stack is enough.
    colours: list[list[tuple[int, int]]] = [[] for _ in range(len(top))]
    found, until = [], {}
    for end, state in enumerate(automaton.ends):
        while state > 0:
            chain, depth = colours[top[state]], length[state]
            while chain:
                low, before = chain[-1]
                period, same = end - before, min(low, depth)
                if same >= period and until.get(period, -1) < end:
                    stop = end + 1
                    while stop < len(words) and words[stop] == words[stop - period]:
                        stop += 1
                    start = end - period - same + 1
                    found.append((start, stop - start, period))
                    until[period] = stop - 1
                if low > depth:
                    break
                chain.pop()
                if low == depth:  # what follows lies below the state
                    break
            chain.append((depth, end))
            state = link[top[state]]
    return found


def _stretches(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of a text outside which no run can be.

    A run is covered by two equal blocks of at least half its length. So each of its words
    lies in a window of _HALF words that the same part holds twice.
    """
    part, before = np.zeros(len(codes), np.uint64), -1
    while True:
        n = len(codes) - _HALF + 1
        if n < _HALF:
            return
        windows = part[:n] * np.uint64(0x9E3779B97F4A7C15)
        for offset, multiplier in enumerate(_MULTIPLIERS):
            windows = windows + (codes[offset : offset + n] ^ part[offset : offset + n]) * multiplier
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        edges = np.zeros(len(codes) + 1, np.int64)
        twice = np.zeros(n, bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        if part[-1] or part[0]:  # windows across two parts, or outside of all, do not count
            twice &= (part[:n] == part[_HALF - 1 :]) & (part[:n] % 2 == 1)
        edges[:n] += twice
        edges[_HALF : _HALF + n] -= twice
        inside = np.cumsum(edges[:-1]) > 0
        if not inside.any():
            return
        turns = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        if int(inside.sum()) == before:
            yield from ((int(a), int(b)) for a, b in zip(turns[::2], turns[1::2], strict=True) if b - a >= MIN_WORDS)
            return
        before = int(inside.sum())
        part = np.cumsum(np.diff(inside, prepend=False)).astype(np.uint64)  # odd inside a part


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Runs of MIN_WORDS words or more, by start, then period."""
    found = []
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for a, b in _stretches(codes):
        numbers: dict[bytes, int] = {}
        part = [numbers.setdefault(w, len(numbers)) for w in words[a:b]]
        found += [(start + a, length, period) for start, length, period in runs_of(part) if length >= MIN_WORDS]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without repetitions: of every run, only its first period stays."""
    gone = np.zeros(len(words) + 1, np.int32)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return [w for w, g in zip(words, np.cumsum(gone).tolist(), strict=False) if not g]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` (see RUNS) and ``collapsed``, the text without repetitions, to ``docs`` (text).

    Words are separated by ASCII white space. Runs are in order of start, then period. A text
    without runs, null or empty has an empty array; ``collapsed`` has one space between words
    and is never null. Columns of these two names are replaced, all others stay.
    """
    kept = docs.drop("runs", "collapsed")

    def searched(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in pieces(source, "text"):
            runs, texts = [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().split()
                found = find_runs(words)
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
                texts.append(b" ".join(collapsed(words, found) if found else words).decode())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(runs, kind), pa.array(texts, pa.string())], [*batch.schema.names, "runs", "collapsed"])

    schema = kept.select("*", F.array().cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema
    return kept.mapInArrow(searched, schema)

"""Find benchmark passages in a corpus with suffix arrays, to keep test questions out of training data.

The corpus is cut into shards of whole documents. Each shard sorts its suffixes, and every different window of words
that starts a suffix of a benchmark item is looked up by binary search, which gives all places where it occurs. Windows
that touch make up a passage. Which items a passage repeats, and for how long, is worked out once for all its copies, so
a phrase that many items and many documents share costs no more than to report it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import without
from ledgerlens.session import materialize

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# A shard holds documents of about so many bytes of text (a longer document is a shard of its own).
SHARD_BYTES = 4 << 20
# Benchmark text that is sent to the tasks at once; a larger benchmark is looked up part by part.
PART_BYTES = 8 << 20
# Pairs of a place and a benchmark suffix compared at once while matches are followed.
PAIRS = 1 << 20
# Words and matches of passages that a task remembers.
REMEMBERED = 1 << 23

MATCH = pa.struct([("item", pa.string()), ("start", pa.int32()), ("length", pa.int32())])
FOUND = "words long, n_hit long, hits array<int>, matches array<struct<item:string,start:int,length:int>>"

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII in UTF-8, with A-Z as a-z."""
    return WORD.findall((text or b"").lower())


def ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``first``, ``first + 1`` ... of each range, ``counts`` of them, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def longest(found: list[Matches]) -> Matches:
    """The longest match of each item, the first of those if there are several: items, starts and lengths."""
    items, starts, lengths = (np.concatenate(own) for own in zip(*found))
    order = np.lexsort((starts, -lengths, items))
    order = order[np.diff(items[order], prepend=-1) != 0]
    return items[order], starts[order], lengths[order]


class TestSuffixes:
    """All suffixes of the benchmark items that are at least a window long, as numbered words, grouped by that window.

    An item shorter than a window counts as a whole, so only its first suffix is there.
    """

    __test__ = False

    def __init__(self, items: Iterable[tuple[str, str]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        names: dict[str, int] = {}
        texts, item_of, start, need = [], [], [], []
        at = 0
        for name, text in items:
            item = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words(text.encode())]
            if not item:
                continue
            least = min(window, len(item))
            count = len(item) - least + 1
            item_of.append(np.full(count, names.setdefault(name, len(names))))
            start.append(np.arange(at, at + count))
            need.append(np.full(count, least))
            texts.append(np.array([*item, 0], np.uint32))
            at += len(item) + 1
        none = [np.zeros(0, np.int64)]
        self.names = pa.array(list(names), pa.string())
        self.text = np.concatenate([*texts, np.zeros(window, np.uint32)])
        self.item, self.start, self.need = (np.concatenate(own or none) for own in (item_of, start, need))
        inside = np.arange(window) < self.need[:, None]
        heads = np.where(inside, self.text[self.start[:, None] + np.arange(window)], 0)
        self.low, first, group = np.unique(self.keys(heads), return_index=True, return_inverse=True)
        self.high = self.keys(np.where(inside[first], heads[first], 0xFFFFFFFF))
        self.least = self.need[first]
        self.members = np.argsort(group, kind="stable")
        self.bounds = np.searchsorted(group[self.members], np.arange(len(first) + 1))
        self.known: dict[bytes, Matches] = {}
        self.held = 0

    def keys(self, heads: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings, which sort as the rows do."""
        return np.ascontiguousarray(heads, ">u4").view(f"S{4 * self.window}").ravel()

    def places(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows of the benchmark and the places of ``text`` where they occur, by place.

        Only suffixes that start with enough benchmark words are sorted, since no other can match.
        """
        if not len(self.low):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends = np.where(text == 0, np.arange(len(text)), len(text))
        run = np.minimum.accumulate(ends[::-1])[::-1] - np.arange(len(text))
        suffixes = np.flatnonzero(run >= self.least.min())
        padded = np.concatenate([text, np.zeros(self.window, np.uint32)])
        heads = self.keys(padded[suffixes[:, None] + np.arange(self.window)])
        order = np.argsort(heads, kind="stable")
        array, heads = suffixes[order], heads[order]
        first, last = np.searchsorted(heads, self.low, "left"), np.searchsorted(heads, self.high, "right")
        windows, places = np.repeat(np.arange(len(first)), last - first), array[ranges(first, last - first)]
        order = np.argsort(places, kind="stable")
        return windows[order], places[order]

    def follow(self, tests: np.ndarray, places: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Lengths of the matches, followed word by word beyond the window."""
        length = self.need[tests].copy()
        going = np.flatnonzero(length == self.window)
        padded = np.append(text, np.uint32(0))
        while len(going):
            own = self.text[self.start[tests[going]] + length[going]]
            other = padded[np.minimum(places[going] + length[going], len(text))]
            going = going[(own == other) & (own != 0)]
            length[going] += 1
        return length

    def matches(self, passage: np.ndarray, windows: np.ndarray, places: np.ndarray) -> Matches:
        """The longest match of each item in a passage, given the windows that it consists of."""
        key = passage.tobytes()
        if key in self.known:
            return self.known[key]
        counts = np.diff(self.bounds)[windows]
        pairs = np.cumsum(counts)
        found, at = [], 0
        while at < len(places):
            end = max(at + 1, int(np.searchsorted(pairs, pairs[at] - counts[at] + PAIRS, "right")))
            tests = self.members[ranges(self.bounds[windows[at:end]], counts[at:end])]
            where = np.repeat(places[at:end], counts[at:end])
            starts = self.start[tests]
            # A match that goes on to the left is part of the one that starts there.
            outer = (where == 0) | (starts == 0) | (self.need[tests] < self.window)
            outer |= passage[where - 1] != self.text[starts - 1]
            tests, where = tests[outer], where[outer]
            found = [longest([*found, (self.item[tests], where, self.follow(tests, where, passage))])]
            at = end
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        self.known[key] = found[0]
        self.held += len(passage) + len(found[0][0])
        return found[0]

    def search(self, texts: pa.Array, hits: pa.Array) -> pa.Array:
        """For each text: words, words hit (with those of earlier ``hits``), their ranges, longest match per item."""
        numbered, bounds = [], [0]
        for text in texts.cast(pa.binary()).to_pylist():
            found = words(text)
            ids = np.fromiter(map(self.numbers.get, found, repeat(0)), np.uint32, len(found))
            numbered += [ids, np.zeros(1, np.uint32)]
            bounds.append(bounds[-1] + len(ids) + 1)
        text, bounds = np.concatenate(numbered), np.array(bounds)
        windows, places = self.places(text)
        steps = np.bincount(places, minlength=len(text) + 1) - np.bincount(places + self.least[windows], minlength=len(text) + 1)
        passages = self.edges(steps).reshape(-1, 2)
        owners = np.searchsorted(bounds, passages[:, 0], "right") - 1
        cuts = np.searchsorted(places, passages)
        own: dict[int, dict[bytes, Matches]] = {}
        for owner, (start, end), (a, b) in zip(owners.tolist(), passages.tolist(), cuts.tolist()):
            passage = text[start:end]
            seen = own.setdefault(owner, {})
            # A later copy in the same text has no longer match than the first.
            if passage.tobytes() not in seen:
                items, starts, lengths = self.matches(passage, windows[a:b], places[a:b] - start)
                seen[passage.tobytes()] = items, starts + (start - bounds[owner]), lengths
        best = {owner: longest(list(seen.values())) if len(seen) > 1 else next(iter(seen.values())) for owner, seen in own.items()}
        earlier = np.asarray(hits.flatten()) + np.repeat(bounds[:-1], np.asarray(pc.fill_null(pc.list_value_length(hits), 0)))
        steps += np.bincount(earlier[::2], minlength=len(steps)) - np.bincount(earlier[1::2], minlength=len(steps))
        edges = self.edges(steps)
        ends = np.searchsorted(edges, bounds)
        covered = np.append(0, np.cumsum(edges[1::2] - edges[::2]))
        sizes = np.zeros(len(texts) + 1, np.int32)
        sizes[np.array(list(best), np.int64) + 1] = [len(items) for items, _, _ in best.values()]
        items, starts, lengths = (np.concatenate([np.zeros(0, np.int64), *column]) for column in (zip(*best.values()) if best else ((), (), ())))
        matches = pa.StructArray.from_arrays(
            [self.names.take(pa.array(items)), pa.array(starts.astype(np.int32)), pa.array(lengths.astype(np.int32))], fields=list(MATCH)
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(bounds) - 1),
                pa.array(np.diff(covered[ends // 2])),
                pa.ListArray.from_arrays(
                    pa.array(ends.astype(np.int32)), pa.array((edges - np.repeat(bounds[:-1], np.diff(ends))).astype(np.int32))
                ),
                pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), matches),
            ],
            ["words", "n_hit", "hits", "matches"],
        )

    @staticmethod
    def edges(steps: np.ndarray) -> np.ndarray:
        """Start, end, start, end ... of the ranges in which more matches have begun than ended."""
        return np.flatnonzero(np.diff((np.cumsum(steps) > 0).astype(np.int8), prepend=0))


def _shards(texts: pa.Array) -> Iterator[slice]:
    """Slices of about ``SHARD_BYTES``; one empty slice if there are no texts."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    number = (np.cumsum(sizes, dtype=np.int64) - sizes) // SHARD_BYTES
    starts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist()]
    yield from map(slice, starts, [*starts[1:], len(texts)])


def _lookup(items: list[tuple[str, str]], window: int):
    @F.arrow_udf(FOUND)
    def lookup(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        suffixes = TestSuffixes(items, window)
        for texts, hits in batches:
            for shard in _shards(texts):
                yield suffixes.search(texts[shard], hits[shard])

    return lookup


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id"
) -> DataFrame:
    """``documents`` with ``overlap``: how much of each text occurs in the benchmark's ``text``, word for word.

    ``overlap`` holds ``words``, ``n_hit`` (words inside a match of ``window`` words or more, or of a
    whole shorter item), ``hits`` (their ranges: start, end, start, end ...) and ``matches`` (per item the longest
    match: item, start, length). Null and empty texts have no words and no matches; repeated items count once by
    their id, and an empty benchmark matches nothing. An existing column ``overlap`` is replaced.
    The benchmark is looked up in parts of ``PART_BYTES``, with the rows written between them, so what the driver and a
    task hold does not grow with it.
    """
    tests = benchmark.select(F.col(item).cast("string").alias("item"), F.col("text").alias("test")).where(
        "test is not null"
    )
    size = tests.agg(F.coalesce(F.sum(F.octet_length("test")), F.lit(0))).first()[0]
    parts = 1 + size // PART_BYTES
    kept = documents.select(*without(documents, "overlap"))
    hits, found = F.array().cast("array<int>"), []
    rows = kept
    for part in range(parts):
        rows = materialize(rows) if part else rows
        own = tests.where(F.pmod(F.xxhash64("item", "test"), F.lit(parts)) == part)
        lookup = _lookup([(row["item"], row["test"]) for row in own.toLocalIterator()], window)
        name = f"overlap part {part}"
        rows = rows.withColumn(name, lookup(F.col(text), hits))
        hits = F.col(f"`{name}`.hits")
        found.append(name)
    last = F.col(f"`{found[-1]}`")
    matches = F.concat(*[F.col(f"`{name}`.matches") for name in found])
    return rows.select(
        *without(kept),
        F.struct(last["words"].alias("words"), last["n_hit"].alias("n_hit"), last["hits"].alias("hits"), matches.alias("matches")).alias(
            "overlap"
        ),
    )

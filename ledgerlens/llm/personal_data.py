"""Personal data in text, tagged by a linear-chain conditional random field over word shapes.

Each word is reduced to its shape (``+1 (555)`` to ``+9 (999)``), and the field weighs
shapes, the two words before and the order of tags: ``555-010-0123`` is a phone number after "call" and none after
"part". It is trained from a small labelled table, made of the sentences and forms below. What matches one of the
exact patterns, with its checks, is fixed before decoding: such spans are always kept, and the field adds the data
that is written in other ways, such as phone numbers without a country code, IPv6 addresses and cards of 13 to 15 digits.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from ipaddress import AddressValueError, IPv6Address
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import without

KINDS = ("email", "ip", "card", "phone")
TAGS = ("", *KINDS)

# Made-up sentences for the labelled table. A kind in braces stands for one of its forms, which are personal data except
# after {other}: there the same digits mean something else.
SENTENCES = """
Write to {email} before Monday.
My address is {email} and hers is {email} too.
Reports go to {email}, not to me.
Contact: {email}
The server {ip} did not answer.
Requests came from {ip} and {ip} at night.
Ping {ip} again. Then wait.
The host address is {ip} now.
She paid with {card} on Friday.
Card number {card} was declined.
Use the card {card} for the test.
Charge {card} again, he said.
Visa: {card}
Call {phone} after nine.
Ring me at {phone} or {phone} today.
Her number is {phone} now.
Fax {phone} is out of order.
Phone: {phone}, please.
Reach us on {phone} any time.
Tel. {phone}
Dial {phone} for the front desk.
Telephone {phone} or fax {phone} on weekdays.
The phone at the office is {phone} until May.
You can call me on {phone} or write to {email} at once.
Mobile {phone} (evenings only).
Part {other} is out of stock.
Product no. {other} is new.
The number of the order is {other} this time.
Order {other} was sent on Monday.
Invoice {other} has 12 lines and 3 pages.
ISBN {other} is a new edition.
See item {other} in the list.
Version {other} replaced 3.9 last week.
The serial number {other} is on the back.
Case {other} was closed in {year}.
Reference: {other}
Ticket {other} is still open, model {other} too.
The meeting is on 12 March {year} at 10:30 in room 4.
It cost 1,250.00 in {year} and 999 the year before.
See pages 100-120 of volume 7 ({year}).
On {year}-03-12 we sold 45 units of A4 paper.
They won 3-1 and 2-0 (again) at 20:15:00 sharp.
The key b7db7aa4a5fcc78305 has expired.
In {year} we sold {count} items to 12 shops.
There were {count} {count} {count} votes, he said.
Nothing here is private, as far as I know.
The old house by the river was sold to a painter.
Und das ist nicht der Anfang, sondern das Ende.
La maison est grande et le jardin aussi!
Who said so? I did, and she heard it.
""".strip().split("\n")
# 9 stands for any digit, x for a hexadecimal one, a for a letter.
FORMS = {
    "email": ("aaa.aaa@example.org", "a_aaaaa99@mail.example.com", "aaa+aaaa@example.co.uk", "aaaa@localhost", "aaaaa@aaaaaa"),
    "ip": ("192.0.2.99", "10.9.9.99", "2001:db8::x", "2001:db8:xx:x::xxxx", "fe80::xxxx:xxxx:xxxx:xxxx", "2001:db8:9:9:9:9:9:99"),
    "card": ("9999 9999 9999 9999", "9999-9999-9999-9999", "9999999999999999", "9999 999999 99999", "999999999999999", "9999.9999.9999.9999"),
    "phone": (
        "+9 (999) 999-9999", "+99 99 9999 9999", "+99999999999", "(999) 999-9999", "999-999-9999", "999.999.9999", "(999) 9999 999",
        "099 9999 9999", "0999 999999", "09 99 99 99 99", "099/99999999", "9999999999",
    ),
    "other": ("999-999-9999", "999.999.9999", "999 9999 9999", "9999999999", "999-9-99-999999-9", "9999 9999 9999 9999", "999/99999999", "99.9.9", "999999"),
    "year": ("1999", "2099"),
    "count": ("99", "999", "999999"),
}
# How often each sentence is in the labelled table, with other forms and digits.
REPEATS = 12


def labelled_lines(sentences: Iterable[str] = SENTENCES, seed: int = 0) -> list[str]:
    """The labelled table: lines in which personal data stands in brackets after its kind."""
    draw = random.Random(seed)
    kinds = {"9": "0123456789", "x": "0123456789abcdef", "a": "abcdefghijklmnopqrstuvwxyz"}

    def fill(match: re.Match) -> str:
        form = draw.choice(FORMS[match[1]])
        letters = match[1] == "email" and form.partition("@")[0]
        made = "".join(draw.choice(kinds[c]) if c in "9x" or c == "a" and letters and i < len(letters) else c for i, c in enumerate(form))
        return f"[{match[1]}:{made}]" if match[1] in KINDS else made

    return [re.sub(r"\{(\w+)\}", fill, sentence) for sentence in sentences for _ in range(REPEATS)]


MARKED = re.compile(r"\[(\w+):([^\]]*)\]")
SHAPES = bytes.maketrans(
    bytes(range(256)),
    bytes(
        ord("9") if 48 <= c <= 57 else ord("A") if 65 <= c <= 90 else ord("a") if 97 <= c <= 122 or c >= 128 else c
        for c in range(256)
    ),
)
RUNS = re.compile(rb"(.)\1+")

STEPS = 150
RATE = 0.1
PENALTY = 1e-3
FIXED = 1e6
# Text that is decoded at once.
CHUNK_BYTES = 2 << 20
REMEMBERED = 200_000

EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

FOUND = "array<struct<kind:string,start:int,end:int,exact:boolean>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def valid(kind: str, found: str) -> bool:
    """The checks that a match must pass beyond its form."""
    if kind == "ip":
        parts = [part.lstrip("0") for part in re.findall("[0-9]+", found)]
        return len(parts) == 4 and all(len(part) < 4 and int(part or 0) <= 255 for part in parts)
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15 if kind == "phone" else "@" in found.strip("@")


def plausible(kind: str, found: str) -> bool:
    """The checks for what the field adds: wider than those of the exact patterns."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "ip" and ":" in found:
        try:
            return bool(IPv6Address(found))
        except AddressValueError:
            return False
    return valid(kind, found)


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of the exact patterns that pass their checks, by kind and start."""
    spans, last = [], 0
    for match in EMAIL_HOST.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in EMAIL_NAME:
            start -= 1
        if start < match.start():
            spans.append(("email", start, match.end()))
            last = match.end()
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        spans += [(kind, *match.span()) for match in pattern.finditer(text) if valid(kind, match[0])]
    return spans


def shape_features(shape: bytes) -> list[bytes]:
    """What the field knows of a word: its shape in full and in short, its marks and how many digits it has."""
    core = shape.strip(b".,;:!?\"'()[]<>")
    digits = shape.count(b"9")
    marks = [b"has " + mark for mark in (b"@", b"+", b"(", b"-", b".", b":", b"/") if mark in core or mark in b"+(" and mark in shape[:1]]
    length = b"digits %d" % min(digits, 20)
    return [b"all", b"shape " + core[:24], b"short " + RUNS.sub(rb"\1", core)[:24], length, *marks]


def plain_word(word: bytes) -> bytes:
    """A word as the field knows it from the two after it: lower case, without marks at its ends."""
    return word.lower().strip(b".,;:!?\"'()[]<>")


class Field(NamedTuple):
    """Weights of features for each tag, and of one tag after another."""

    features: dict[bytes, int]
    weights: np.ndarray
    moves: np.ndarray

    def emission(self, names: Iterable[bytes]) -> np.ndarray:
        """What features add to each tag; unknown ones add nothing."""
        return self.weights[[self.features[name] for name in names if name in self.features]].sum(axis=0)


def labelled_words(line: str) -> tuple[list[list[bytes]], list[int]]:
    """Features and tags of the words of a training line."""
    tags, plain, last = [], "", 0
    for match in MARKED.finditer(line):
        plain += line[last : match.start()]
        tags.append((len(plain), len(plain) + len(match[2]), TAGS.index(match[1])))
        plain += match[2]
        last = match.end()
    plain += line[last:]
    words = [(m.start(), m[0]) for m in re.finditer(r"\S+", plain)]
    own = [next((tag for start, end, tag in tags if start < at + len(word) and at < end), 0) for at, word in words]
    known = [plain_word(word.encode()) for _, word in words]
    # Only words of letters are remembered, not the numbers of the table.
    after = [[b"after%d " % back + known[i - back] for back in (1, 2) if i >= back and known[i - back].isalpha()] for i in range(len(words))]
    return [shape_features(word.encode().translate(SHAPES)) + more for (_, word), more in zip(words, after)], own


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(values - most).sum(axis=axis))


def train(examples: Iterable[str] | None = None) -> Field:
    """Maximum likelihood by gradient steps; all lines go through the forward and backward pass side by side."""
    lines = [labelled_words(line) for line in (labelled_lines() if examples is None else examples)]
    features: dict[bytes, int] = {}
    for words, _ in lines:
        for names in words:
            for name in names:
                features.setdefault(name, len(features))
    count, longest, tags = len(lines), max(len(words) for words, _ in lines), len(TAGS)
    inputs = np.zeros((count, longest, len(features)))
    truth = np.zeros((count, longest, tags))
    for i, (words, own) in enumerate(lines):
        for t, (names, tag) in enumerate(zip(words, own, strict=True)):
            inputs[i, t, [features[name] for name in names]] = 1
            truth[i, t, tag] = 1
    present = truth.any(axis=2)
    steps = truth[:, :-1, :, None] * truth[:, 1:, None, :]
    weights, moves = np.zeros((len(features), tags)), np.zeros((tags, tags))
    speed, pace = [np.zeros_like(weights), np.zeros_like(moves)], [np.zeros_like(weights), np.zeros_like(moves)]
    for step in range(1, STEPS + 1):
        scores = inputs @ weights
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            onward = _log_sum(forward[:, t - 1, :, None] + moves, 1) + scores[:, t]
            forward[:, t] = np.where(present[:, t, None], onward, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            onward = _log_sum(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(present[:, t + 1, None], onward, 0)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        single = np.exp(forward + backward - total) * present[..., None]
        double = np.exp(
            forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[..., None]
        ) * present[:, 1:, None, None]
        slopes = (
            inputs.reshape(-1, len(features)).T @ (truth - single).reshape(-1, tags) - PENALTY * count * weights,
            (steps - double).sum(axis=(0, 1)) - PENALTY * count * moves,
        )
        for i, slope in enumerate(slopes):
            speed[i], pace[i] = 0.9 * speed[i] + 0.1 * slope, 0.99 * pace[i] + 0.01 * slope**2
        change = [RATE * (s / (1 - 0.9**step)) / (np.sqrt(p / (1 - 0.99**step)) + 1e-8) for s, p in zip(speed, pace)]
        weights, moves = weights + change[0], moves + change[1]
    return Field(features, weights, moves)


def viterbi(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best tags of many sequences at once; ``starts`` are their first rows in ``scores``."""
    lengths = np.diff(np.append(starts, len(scores)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right") if len(lengths) else []
    best = scores.copy()
    came = np.zeros(scores.shape, np.int8)
    for t in range(1, len(active)):
        rows = starts[: active[t]] + t
        paths = best[rows - 1][:, :, None] + moves
        came[rows] = paths.argmax(axis=1)
        best[rows] += paths.max(axis=1)
    tags = np.zeros(len(scores), np.int8)
    ends = starts + lengths - 1
    tags[ends] = best[ends].argmax(axis=1)
    for t in range(len(active) - 1, 0, -1):
        rows = starts[: active[t]] + t
        tags[rows - 1] = came[rows, tags[rows]]
    return tags


class Tagger:
    """Tags texts with a trained field, remembering what each word shape adds."""

    def __init__(self, field: Field):
        self.field = field
        self.numbers: dict[bytes, int] = {}
        self.rows: list[np.ndarray] = []
        # What a word adds to the next one and the one after; row 0 is for words that the field does not know.
        words = sorted({name.split(b" ", 1)[1] for name in field.features if name.startswith(b"after")})
        self.words = {word + end: i for i, word in enumerate(words, 1) for end in (b"", b":", b".", b",")}
        self.after = [np.array([np.zeros(len(TAGS)), *(field.emission([b"after%d " % back + word]) for word in words)]) for back in (1, 2)]

    @staticmethod
    def _stops(shape: bytes) -> bool:
        """Whether a word ends a sentence; after a short one, such as "no." or "tel.", it may go on."""
        return shape[-1:] in b"!?" or shape[-5:] == b"aaaa."

    def _number(self, shape: bytes) -> int:
        number = self.numbers.get(shape)
        if number is None:
            number = self.numbers[shape] = len(self.rows)
            self.rows.append(np.append(self.field.emission(shape_features(shape)), self._stops(shape)))
        return number

    def tag(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Spans of each text by kind and start, in code points, and whether an exact pattern found them."""
        if len(self.rows) > REMEMBERED:
            self.numbers, self.rows = {}, []
        shapes = [text.encode().translate(SHAPES).split() for text in texts]
        bounds = np.cumsum([0, *map(len, shapes)])
        known = np.fromiter((self._number(shape) for own in shapes for shape in own), np.int64, bounds[-1])
        exact = [exact_spans(text) for text in texts]
        if not len(known):
            return [[] for _ in texts]
        table = np.array(self.rows)[known]
        scores, stops = table[:, :-1], table[:, -1] > 0
        said = np.fromiter((number for text in texts for number in map(self.words.get, text.encode().lower().split(), repeat(0))), np.int64, len(known))
        place = np.arange(len(known)) - np.repeat(bounds[:-1], np.diff(bounds))
        for back, added in enumerate(self.after, 1):
            later = np.flatnonzero(place >= back)
            scores[later] += added[said[later - back]]
        places: dict[int, list[tuple[int, int]]] = {}
        for i, spans in enumerate(exact):
            if spans:
                places[i] = word_places(texts[i])
                begins, ends = np.array(places[i]).T
                for kind, start, end in spans:
                    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(begins, end)
                    scores[bounds[i] + first : bounds[i] + last, TAGS.index(kind)] += FIXED
        first = np.zeros(len(known), bool)
        first[bounds[:-1][bounds[:-1] < len(known)]] = True
        first[1:] |= stops[:-1]
        tags = viterbi(scores, np.flatnonzero(first), self.field.moves)
        results = []
        for i, text in enumerate(texts):
            own = tags[bounds[i] : bounds[i + 1]]
            spans = [(*span, True) for span in exact[i]]
            if own.any():
                spans += self._more(text, own, exact[i], places.get(i) or word_places(text))
            results.append(sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1])))
        return results

    def _more(self, text: str, tags: np.ndarray, exact: list, places: list) -> list[tuple[str, int, int, bool]]:
        """Runs of tagged words apart from the exact spans, if they pass the checks of their kind."""
        taken = sorted((start, end) for _, start, end in exact)
        free = np.array([start for start, _ in taken]), np.array([end for _, end in taken])
        edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
        found = []
        for begin, end in zip(edges, edges[1:]):
            if not tags[begin]:
                continue
            kind, start, stop = TAGS[tags[begin]], places[begin][0], places[end - 1][1]
            part = text[start:stop]
            start += len(part) - len(part.lstrip(".,;:!?\"'<>[]"))
            part = text[start:stop].rstrip(".,;:!?\"'<>[]")
            clear = np.searchsorted(free[1], start, "right") == np.searchsorted(free[0], start + len(part), "left")
            if clear and plausible(kind, part):
                found.append((kind, start, start + len(part), False))
        return found


def word_places(text: str) -> list[tuple[int, int]]:
    """Where the words lie that are separated by ASCII white space."""
    return [match.span() for match in re.finditer(r"[^ \t\n\r\x0b\x0c]+", text)]


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``personal``: spans of e-mail and IP addresses, card and phone numbers.

    Each has ``kind``, ``start``, ``end`` (code points) and ``exact``, whether a pattern fixed it or the field added
    it. Whole texts are read; null and empty ones have no spans. An existing column ``personal`` is replaced.
    """
    field = train()

    @F.pandas_udf(FOUND)
    def tag(texts: pd.Series) -> pd.Series:
        tagger, found, chunk, size = Tagger(field), [], [], 0
        for text in texts:
            chunk.append(text or "")
            size += len(chunk[-1])
            if size >= CHUNK_BYTES:
                found += tagger.tag(chunk)
                chunk, size = [], 0
        found += tagger.tag(chunk)
        return pd.Series([[dict(zip(("kind", "start", "end", "exact"), span)) for span in spans] for spans in found])

    return documents.select(*without(documents, "personal"), tag(F.col(text)).alias("personal"))

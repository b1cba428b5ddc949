"""Find credentials in text by regular expressions, with a trigram index that spares most texts the search.

Every rule is turned into a Boolean query over lower-case trigrams that each of
its matches must contain. An inverted index maps those trigrams to documents,
the postings are intersected by document, and only the candidates are searched.
A rule without such trigrams, like a bare run of hexadecimal digits, searches
every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import without
from ledgerlens.session import materialize


class Rule(NamedTuple):
    """A kind of secret: its pattern, and how many characters the pattern's ``group`` needs for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_RULES = (
    Rule("assign", ASSIGNED, group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Tokens that carry the mark of their issuer.
ISSUED_RULES = (
    Rule("github", r"ghp_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
)
RULES = BASE_RULES + ISSUED_RULES

SPANS = "array<struct<start:bigint,order:int,end:bigint,kind:string>>"

GAP = "\0"
MOST_SHAPES = 64
# Matches that are placed together. Every step copies the spans before it, so many short lists are cheaper than one.
PLACED = 256


def _shapes(tree) -> set[str]:
    """What matches look like: literal characters where they are fixed, ``GAP`` where anything may stand."""
    shapes = {""}
    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL":
            parts = {chr(value).lower()}
        elif name == "SUBPATTERN":
            parts = _shapes(value[3])
        elif name == "BRANCH":
            parts = set().union(*map(_shapes, value[1]))
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] == 1:
            parts = {shape + GAP for shape in _shapes(value[2])}
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[:2] == (0, 1):
            parts = {""} | _shapes(value[2])
        else:
            parts = {GAP}
        shapes = {left + right for left in shapes for right in parts}
        if len(shapes) > MOST_SHAPES:
            shapes = {GAP}
    return shapes


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives, each a set of trigrams that must all occur; None if some match needs no trigram."""
    found = set()
    for shape in _shapes(_parser.parse(pattern)):
        found.add(frozenset(shape[i : i + 3] for i in range(len(shape) - 2) if GAP not in shape[i : i + 3]))
    if frozenset() in found:
        return None
    return sorted((one for one in found if not any(other < one for other in found)), key=sorted)


def trigram_postings(documents: DataFrame, key: str, text: str, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: a row (``trigram``, ``id``) for each of ``trigrams`` that a document's text contains."""
    lowered = documents.select(F.col(key).alias("id"), F.lower(text).alias("lowered"))
    present = F.array_compact(
        F.array(*[F.when(F.contains("lowered", F.lit(trigram)), F.lit(trigram)) for trigram in trigrams])
    )
    return lowered.select(F.explode(present).alias("trigram"), "id")


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Documents whose postings satisfy at least one rule's query, with the ``kinds`` of those rules."""

    def holds(query: list[frozenset[str]]) -> Column:
        return reduce(
            or_, [reduce(and_, [F.bool_or(F.col("trigram") == gram) for gram in sorted(one)]) for one in query]
        )

    kinds = F.array_compact(F.array(*[F.when(holds(query), F.lit(kind)) for kind, query in queries.items()]))
    return postings.groupBy("id").agg(kinds.alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches that do not overlap, as an array of (start, order, end, kind) in code points.

    The text between the matches gives their places, since SQL functions return matches without them.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("checked"),
    )
    empty = F.array().cast(SPANS)

    def place(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        counts = F.coalesce(F.length(piece["checked"]) >= rule.least, F.lit(False))
        return F.struct(
            end.alias("at"),
            F.when(counts, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    def place_part(state: Column, part: Column) -> Column:
        start = F.struct(state["at"].alias("at"), empty.alias("spans"))
        placed = F.aggregate(part, start, place)
        return F.struct(
            placed["at"].alias("at"), F.concat(state["parts"], F.array(placed["spans"])).alias("parts")
        )

    def cut(own: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(own) - 1) / PLACED).cast("int"))
        return F.transform(numbers, lambda part: F.slice(own, part * PLACED + 1, PLACED))

    # As the item of an array, the pieces are found once for all parts.
    parts = F.get(F.transform(F.array(pieces), cut), F.lit(0))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
    spans = F.aggregate(parts, start, place_part, lambda state: F.flatten(state["parts"]))
    return F.when(F.rlike(text, pattern), spans).otherwise(F.array().cast(SPANS))


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``documents`` with ``secrets``: all spans by start, then by the order of ``rules``.

    Null and empty texts have no spans. Rows that repeat a key, or have none, share their postings, and each
    row's own text decides. An existing column ``secrets`` is replaced.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern)) is not None}
    kept = documents.select(*without(documents, "secrets"))
    rows = kept.select(F.struct("*").alias("row"))
    body = F.coalesce(F.col("row")[text], F.lit(""))
    trigrams = sorted({gram for query in queries.values() for one in query for gram in one})
    if trigrams:
        found = materialize(candidates(trigram_postings(kept, key, text, trigrams), queries))
        matched = rows.join(
            found.select(F.struct("id", "kinds").alias("indexed")),
            F.col("row")[key].eqNullSafe(F.col("indexed.id")),
            "left",
        )
        kinds = F.coalesce(F.col("indexed.kinds"), F.array().cast("array<string>"))
    else:
        matched, kinds = rows, F.array().cast("array<string>")
    spans = []
    for order, rule in enumerate(rules):
        own = rule_spans(body, rule, order)
        if rule.kind in queries:
            own = F.when(F.array_contains(kinds, rule.kind), own).otherwise(F.array().cast(SPANS))
        spans.append(own)
    # Found before the row is unfolded: its columns may have the names of those above.
    return matched.select("row", F.sort_array(F.concat(*spans)).alias("secrets")).select("row.*", "secrets")

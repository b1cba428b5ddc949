"""The trie of conversation prefixes: which turns conversations share from their start, and what sharing them saves.

Every turn gets the digest of all turns up to it, so equal digests mean equal prefixes, and a
conversation sorts by its digests next to those it shares most with. The sorted conversations are cut into shards. A
shard writes its trie as balanced parentheses, one pair for each node in depth-first order. The
matching parenthesis delimits a node's subtree, the rank of ``()`` counts the leaves in it, and running sums
give its members and savings. A min-max tree over blocks of the excess finds matching parentheses.

Neighbouring shards share nodes only along the paths of their first and last conversations. These spines
are handed on with what hangs from them and merged like conversations, until one shard is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

# Turns of a shard, and the least number of conversations, so that each round has fewer than the one before.
SHARD_TURNS = 1 << 16
SHARD_ROWS = 8
DIGEST_BYTES = 16
BLOCK = 64
# Ids that one row lists on the way to the checksum of a group of equal conversations.
LISTED_IDS = 50_000

HUNG = "struct<depth:int,members:long,first:long,children:long,leaves:long,saved:long,ends:string>"
# Conversations and spines: digests and text lengths of their turns, and what hangs from the nodes of the path.
PATH = f"path binary, sizes array<int>, hung array<{HUNG}>"
NODE = (
    "node binary, parent binary, depth long, first_member long, parent_first_member long, members long, children long, "
    "leaves long, saved long, ends_sha256 string"
)
ENDS_OF_NONE = hashlib.sha256().hexdigest()


class Parentheses:
    """A balanced sequence of parentheses (1 opens, 0 closes) with a min-max tree over blocks of its excess."""

    def __init__(self, bits: np.ndarray):
        self.excess = np.cumsum(2 * bits.astype(np.int64) - 1)
        blocks = -(-len(bits) // BLOCK)
        self.leaves = 1 << max(0, blocks - 1).bit_length()
        padded = np.full(self.leaves * BLOCK, np.iinfo(np.int64).max)
        padded[: len(bits)] = self.excess
        self.least = np.zeros(2 * self.leaves, np.int64)
        self.least[self.leaves :] = padded.reshape(-1, BLOCK).min(axis=1)
        level = self.leaves
        while level > 1:
            self.least[level // 2 : level] = self.least[level : 2 * level].reshape(-1, 2).min(axis=1)
            level //= 2

    def _scan(self, at: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Move ``at`` right to where the excess is ``wanted``, at most to the end of the block."""
        at, going = at.copy(), np.arange(len(at))
        while len(going := going[at[going] < len(self.excess)]):
            going = going[self.excess[at[going]] != wanted[going]]
            at[going] += 1
            going = going[at[going] % BLOCK != 0]
        return at

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at ``opens`` are closed."""
        wanted = self.excess[opens] - 1
        at = self._scan(opens, wanted)
        far = np.flatnonzero((at >= len(self.excess)) | (self.excess[np.minimum(at, len(self.excess) - 1)] != wanted))
        block, target = self.leaves + at[far] // BLOCK, wanted[far]
        climbing = np.flatnonzero(self.least[block] > target)
        while len(climbing):
            block[climbing] += 1
            block[climbing] //= block[climbing] & -block[climbing]
            climbing = climbing[self.least[block[climbing]] > target[climbing]]
        falling = np.flatnonzero(block < self.leaves)
        while len(falling):
            block[falling] = 2 * block[falling] + (self.least[2 * block[falling]] > target[falling])
            falling = falling[block[falling] < self.leaves]
        at[far] = self._scan((block - self.leaves) * BLOCK, target)
        return at


def range_minima(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Smallest value of each range, from minima over powers of two."""
    table = [values]
    while 1 << len(table) <= len(values):
        half = 1 << len(table) - 1
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    result, power = np.empty(len(starts), values.dtype), np.frexp((ends - starts).astype(float))[1] - 1
    for level, minima in enumerate(table):
        own = np.flatnonzero(power == level)
        result[own] = np.minimum(minima[starts[own]], minima[ends[own] - (1 << level)])
    return result


class Paths(NamedTuple):
    """Sorted paths laid end to end, and what hangs from them: amounts, the path each belongs to and its depth."""

    lengths: np.ndarray
    digests: np.ndarray
    sizes: np.ndarray
    owner: np.ndarray
    hung: dict[str, np.ndarray]

    @classmethod
    def read(cls, rows: pa.Table) -> Paths:
        """Flatten Arrow rows."""
        path, sizes, hung = (rows.column(name).combine_chunks() for name in ("path", "sizes", "hung"))
        digests = np.frombuffer(b"".join(path.to_pylist()), f"V{DIGEST_BYTES}")
        parts = hung.flatten()
        return cls(
            pc.binary_length(path).to_numpy().astype(np.int64) // DIGEST_BYTES,
            digests,
            sizes.flatten().to_numpy().astype(np.int64),
            np.repeat(np.arange(len(hung)), pc.list_value_length(hung).to_numpy()),
            {field.name: parts.field(i).to_numpy(zero_copy_only=False) for i, field in enumerate(parts.type)},
        )


def solve(paths: Paths, whole: bool) -> tuple[pa.Table, list[dict]]:
    """The nodes of the shard's trie, and its spines: the paths that neighbouring shards may share.

    Nodes on a spine are left to the next round. A ``whole`` trie has no neighbours and no spines.
    """
    lengths, hung = paths.lengths, paths.hung
    ends, before = np.cumsum(lengths), np.append(0, lengths[:-1])
    row = np.repeat(np.arange(len(lengths)), lengths)
    step = np.arange(len(row)) - (ends - lengths)[row]
    words = paths.digests.view("<u8").reshape(-1, 2)
    above = np.maximum((ends - lengths - before)[row] + step, 0)
    new = np.flatnonzero((step >= before[row]) | (row == 0) | (words != words[above]).any(axis=1))

    # Node 0 is the root. The others follow in depth-first order, each named by the turn that it first stands for.
    turn, depth = np.append(-1, new), np.append(0, step[new] + 1)
    count, width = len(turn), len(row) + 1
    order = np.lexsort((turn, depth))
    keys = depth[order] * width + turn[order] + 1

    def node_at(depths: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The node at a depth of the path that ends with a turn: the last one there so far."""
        return order[np.searchsorted(keys, depths * width + turns + 1, "right") - 1]

    parent = node_at(np.maximum(depth - 1, 0), turn)
    closed = np.cumsum(before - lengths + np.bincount(row[new], minlength=len(lengths)))
    opens = np.arange(count) + np.append(0, closed[row[new]]).astype(np.int64)
    bits = np.zeros(2 * count, np.int8)
    bits[opens] = 1
    after = np.arange(count) + (Parentheses(bits).find_close(opens) - opens + 1) // 2

    shared, spines = np.zeros(count, bool), []
    for path in () if whole else sorted({0, len(lengths) - 1}):
        depths = np.arange(lengths[path] + 1)
        nodes = node_at(depths, np.full(len(depths), ends[path] - 1))
        spines.append((path, depths[~shared[nodes]], nodes[~shared[nodes]]))
        shared[nodes] = True
    inner = ~shared & (np.arange(count) > 0)

    place = node_at(hung["depth"].astype(np.int64), ends[paths.owner] - 1)

    def hanging(name: str) -> np.ndarray:
        sums = np.zeros(count, np.int64)
        np.add.at(sums, place, hung[name])
        return sums

    def subtree(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[after] - sums[:count]

    first = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(first, place, hung["first"])
    ended = np.full(count, None, object)
    known = np.flatnonzero(hung["ends"] != np.array(None))
    ended[place[known]] = hung["ends"][known]
    members = subtree(hanging("members"))
    children = hanging("children") + np.bincount(parent[inner], minlength=count)
    bare = (np.append(bits, 0)[opens + 1] == 0) & (children == 0) & ~shared
    leaves = subtree(hanging("leaves") + bare)
    saved = subtree(hanging("saved") + np.where(shared, 0, (members - 1) * np.append(0, paths.sizes[new])))
    smallest = range_minima(first, np.arange(count), after)

    # What hangs from a shared node is its subtree less those of shared nodes below.
    own = [values.copy() for values in (members, leaves, saved)]
    below = np.flatnonzero(shared[1:]) + 1
    for values, all_values in zip(own, (members, leaves, saved)):
        np.subtract.at(values, parent[below], all_values[below])
    np.minimum.at(first, parent[inner], smallest[inner])
    edges = []
    for path, depths, nodes in spines:
        turns = slice(ends[path] - lengths[path], ends[path])
        rows = zip(depths, own[0][nodes], first[nodes], children[nodes], own[1][nodes], own[2][nodes], ended[nodes])
        names = ("depth", "members", "first", "children", "leaves", "saved", "ends")
        parts = [dict(zip(names, (*map(int, one[:-1]), one[-1]))) for one in rows if one[1]]
        edges.append({"path": paths.digests[turns].tobytes(), "sizes": paths.sizes[turns].tolist(), "hung": parts})

    names = [b"", *(paths.digests[new].tobytes()[i : i + DIGEST_BYTES] for i in range(0, DIGEST_BYTES * len(new), DIGEST_BYTES))]
    final = np.flatnonzero(~shared)
    open_ended = shared[parent[final]] | (final == 0)
    return pa.table({
        "node": pa.array([names[i] for i in final], pa.binary()),
        "parent": pa.array([names[parent[i]] if i else None for i in final], pa.binary()),
        "depth": depth[final],
        "first_member": smallest[final],
        "parent_first_member": pa.array(smallest[parent[final]], mask=open_ended),
        "members": members[final],
        "children": children[final],
        "leaves": leaves[final],
        "saved": saved[final],
        "ends_sha256": pa.array([ended[i] or ENDS_OF_NONE for i in final], pa.string()),
    }), edges


def _shards(whole: bool):
    """Solves the sorted paths of a partition, a shard at a time."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, rows = [], 0, 0
        schema = None

        def finish() -> Iterator[pa.RecordBatch]:
            nodes, edges = solve(Paths.read(pa.Table.from_batches(held)), whole)
            width = len(nodes)
            blank = [pa.nulls(width, field.type) for field in held[0].schema]
            yield from pa.table([*nodes.columns, *blank], names=[*nodes.column_names, *schema.names]).to_batches()
            if edges:
                blank = [pa.nulls(len(edges), field.type) for field in nodes.schema]
                own = [pa.array([edge[field.name] for edge in edges], field.type) for field in schema]
                yield pa.RecordBatch.from_arrays([*blank, *own], names=[*nodes.column_names, *schema.names])

        for batch in batches:
            schema = batch.schema
            at = 0
            sizes = pc.list_value_length(batch.column("sizes")).to_numpy()
            while at < len(batch):
                room = np.searchsorted(np.cumsum(sizes[at:] + 1), SHARD_TURNS - turns) + 1
                part = batch.slice(at, max(int(room), SHARD_ROWS - rows))
                held.append(part)
                turns, rows, at = turns + int(sizes[at : at + len(part)].sum()) + len(part), rows + len(part), at + len(part)
                if not whole and turns >= SHARD_TURNS and rows >= SHARD_ROWS:
                    yield from finish()
                    held, turns, rows = [], 0, 0
        if held:
            yield from finish()

    return run


def _chain(turns: pd.Series) -> pd.Series:
    """For turn digests in hexadecimal, end to end, the digests of all turns up to each."""

    def chained(text: str) -> bytes:
        data, last, found = bytes.fromhex(text), b"", []
        for at in range(0, len(data), DIGEST_BYTES):
            last = hashlib.blake2b(last + data[at : at + DIGEST_BYTES], digest_size=DIGEST_BYTES).digest()
            found.append(last)
        return b"".join(found)

    return turns.map(chained)


def _list_ids(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows (``whole``, ``id``) as lists: a row for each stretch of equal ``whole``, up to ``LISTED_IDS`` ids."""
    for batch in batches:
        change = np.flatnonzero((batch["whole"] != batch["whole"].shift()).to_numpy())
        starts = np.unique(np.concatenate([change, np.arange(0, len(batch), LISTED_IDS)]))
        ids = batch["id"].to_numpy()
        yield pd.DataFrame({
            "whole": batch["whole"].to_numpy()[starts],
            "first": ids[starts],
            "members": np.diff(np.append(starts, len(batch))),
            "listed": [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(batch) else [],
        })


def _checksums(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted lists of ids as one row for each ``whole``: smallest id, number of ids, SHA-256 of the joined lists."""
    columns = ["whole", "first", "members", "ends"]
    whole, first, members, state = None, 0, 0, None
    for batch in batches:
        found = []
        for own, start, count, listed in batch.itertuples(index=False, name=None):
            if state is not None and own == whole:
                state.update(b"," + listed.encode())
                members += count
                continue
            if state is not None:
                found.append((whole, first, members, state.hexdigest()))
            whole, first, members, state = own, start, count, hashlib.sha256(listed.encode())
        yield pd.DataFrame(found, columns=columns)
    if state is not None:
        yield pd.DataFrame([(whole, first, members, state.hexdigest())], columns=columns)


def conversation_paths(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Each distinct conversation once, as a path with the number of its copies, their smallest id and a checksum of all.

    Only digests and lengths of turns are shuffled, not texts.
    """
    said = F.concat(F.length(F.coalesce(role, F.lit(""))), F.lit(":"), F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))
    present = F.col(turn).isNotNull() | F.col(role).isNotNull() | F.col(text).isNotNull()
    one = F.struct(
        F.col(turn).alias("turn"),
        F.substring(F.sha2(said, 256), 1, 2 * DIGEST_BYTES).alias("digest"),
        F.length(F.coalesce(text, F.lit(""))).alias("size"),
    )
    turns = F.sort_array(F.collect_list(F.when(present, one)))
    chain = F.pandas_udf(_chain, "binary")
    found = (
        conversations.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("long").alias("id"))
        .agg(turns.alias("turns"))
        .select("id", chain(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))
    )
    # The digest of its last turn stands for the whole conversation.
    whole = F.when(F.length("path") > 0, F.expr(f"right(path, {DIGEST_BYTES})")).otherwise(F.lit(b"")).alias("whole")
    found = materialize(found.select("*", whole))
    listed = (
        found.select("whole", "id")
        .repartitionByRange("whole", "id")
        .sortWithinPartitions("whole", "id")
        .mapInPandas(_list_ids, "whole binary, first long, members long, listed string")
    )
    groups = (
        listed.repartition("whole")
        .sortWithinPartitions("whole", "first")
        .mapInPandas(_checksums, "whole binary, first long, members long, ends string")
    )
    zero = F.lit(0).cast("long")
    hung = F.struct(
        F.size("sizes").alias("depth"), "members", "first", zero.alias("children"), zero.alias("leaves"), zero.alias("saved"), "ends"
    )
    return (
        found.groupBy("whole")
        .agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"))
        .join(groups, "whole")
        .select("path", "sizes", F.array(hung).alias("hung"))
    )


def prefix_trie(
    conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """A row for each distinct beginning of conversations, from the empty one on.

    ``conversations`` has a row for each turn; ``key`` is a whole number. Turns are ordered by ``turn`` (null first), ties
    by a digest of their content, and compare by role and text, null being empty. A row with nothing but a key stands
    for a conversation without turns and adds none; rows without a key take no part. Rows that occur twice are two turns.
    Other columns are not read. Without conversations there is no row.

    Returns ``node`` (a digest), ``parent`` (null for the root), ``depth`` (turns), ``members`` (conversations
    that begin so), ``first_member`` and ``parent_first_member`` (smallest keys), ``children``, ``leaves``
    (childless nodes in the subtree), ``saved`` (characters of the subtree's turns that members repeat: what storing or
    computing each node once saves) and ``ends_sha256`` (of the sorted keys of conversations that end here, joined by commas).
    A task holds a shard's digests, and at least one whole conversation's: 20 bytes for each turn, no text.
    """
    rows = materialize(conversation_paths(conversations, key, turn, role, text))
    names = [part.split()[0] for part in NODE.split(", ")]
    rounds, before = [], None
    while True:
        count, turns = rows.agg(F.count("*"), F.coalesce(F.sum(F.size("sizes") + 1), F.lit(0))).first()
        whole = turns <= SHARD_TURNS or count <= SHARD_ROWS or count == before
        parts = 1 if whole else int(min(1 + turns // SHARD_TURNS, 1 + count // SHARD_ROWS))
        dealt = rows.coalesce(1) if whole else rows.repartitionByRange(parts, "path")
        solved = materialize(dealt.sortWithinPartitions("path").mapInArrow(_shards(whole), f"{NODE}, {PATH}"))
        rounds.append(solved.where("depth is not null").select(*names))
        if whole:
            break
        rows, before = solved.where("path is not null").select("path", "sizes", "hung"), count
    return _with_parents(rounds)


def _with_parents(rounds: list[DataFrame]) -> DataFrame:
    """All nodes; those below a spine learn their parent's smallest member from the rounds that settled it."""
    found = reduce(DataFrame.unionByName, rounds)
    if len(rounds) == 1:
        return found
    spines = reduce(DataFrame.unionByName, rounds[1:]).select(F.col("node").alias("over"), F.col("first_member").alias("first"))
    lacking: Column = F.col("parent_first_member").isNull() & F.col("parent").isNotNull()
    settled = found.where(lacking).join(spines, F.col("parent") == F.col("over"))
    return found.where(~lacking).unionByName(settled.withColumn("parent_first_member", F.col("first")).select(*found.columns))

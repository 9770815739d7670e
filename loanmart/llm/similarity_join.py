"""Exact join of documents whose sets of word shingles are similar.

Two sets are linked when the Jaccard similarity of their shingles reaches a
threshold. Small (light) sets enumerate their subsets of the size that a linked
partner must share, so partners meet at an equal subset. Large (heavy) sets are
found through inverted lists. Their entries are not single shingles, whose lists
would be long, but blocks: the shingles are dealt into more blocks than linked
sets can have differences, so linked sets agree in a whole block. The boundary
between light and heavy is where scanning lists becomes cheaper than enumerating.

Links that join nothing new needn't be found: what counts is which documents are
connected. Members of a list are first compared with one hub, the member that
shares the most with others. Those that this leaves apart are then compared with
the hub's other members in blocks, which yields links but never a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import ceil, comb, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.operators.components import connected_components
from loanmart.llm.tables import stored
from loanmart.llm.words import mixed, shingle_hashes, text_bytes, text_slices, word_hashes

#: Reading an entry of an inverted list and comparing what it leads to costs as
#: much as so many enumerated subsets.
LIST_COST = 8
#: Largest size in a class of heavy sets, in relation to the smallest.
CLASS_RATIO = 2
#: Share of spare blocks, which lets each set leave out its emptiest ones.
SPARE = 0.15
#: Members of a hub that one task compares with as many others.
BLOCK = 256
#: Shingles whose occurrences are counted at a time.
COLUMNS = 4096
EPSILON = 1e-9


@cache
def subset_sizes(n: int, threshold: float) -> dict[int, int]:
    """For each possible partner size: how many shingles a set of n must share with it."""
    return {m: ceil(threshold / (1 + threshold) * (n + m) - EPSILON)
            for m in range(ceil(threshold * n - EPSILON), floor(n / threshold + EPSILON) + 1)}


def most_differences(n: int, largest: int, threshold: float) -> int:
    """Shingles in only one of two linked sets at most: one of ``n``, its partner of up to ``largest``."""
    partner = min(largest, floor(n / threshold + EPSILON))
    return floor((1 - threshold) / (1 + threshold) * (n + partner) + EPSILON)


@cache
def light_boundary(threshold: float) -> int:
    """The smallest size for which inverted lists cost less than subsets."""
    n = 1
    while sum(comb(n, c) for c in set(subset_sizes(n, threshold).values()) if c <= n) \
            <= LIST_COST * (most_differences(n, n, threshold) + 1):
        n += 1
    return n


@cache
def size_classes(threshold: float, largest: int) -> list[int]:
    """Smallest sizes of the heavy classes, up to the one that holds ``largest``, and one more."""
    bounds = [light_boundary(threshold)]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, ceil(bounds[-1] * CLASS_RATIO)))
    return [*bounds, ceil(bounds[-1] * CLASS_RATIO) + 1]


def _subset_entries(shingles: np.ndarray, threshold: float) -> list[np.ndarray]:
    n, total = len(shingles), shingles.sum(dtype=np.uint64)
    out = []
    for c in {c for m, c in subset_sizes(n, threshold).items() if min(m, n) < light_boundary(threshold) and c <= n}:
        left_out = np.array(list(combinations(range(n), n - c)), np.int64).reshape(comb(n, c), n - c)
        out.append(mixed(total - shingles[left_out].sum(axis=1, dtype=np.uint64) + np.uint64(c)))
    return out


def _block_entries(shingles: np.ndarray, smallest: int, largest: int, threshold: float) -> np.ndarray:
    """The fullest blocks of a set: one more than it and a linked set of the class can differ in.

    Both rank the blocks they agree in alike, and fewer others can stand before the first of these.
    """
    needed = most_differences(len(shingles), largest, threshold) + 1
    blocks = ceil((1 + SPARE) * (most_differences(largest, largest, threshold) + 1))
    block = (shingles >> np.uint64(20)) % np.uint64(blocks)
    order = np.argsort(block, kind="stable")
    filled, first, count = np.unique(block[order], return_index=True, return_counts=True)
    sums, counts = np.zeros(blocks, np.uint64), np.zeros(blocks, np.uint64)
    sums[filled.astype(np.int64)] = np.add.reduceat(shingles[order], first)
    counts[filled.astype(np.int64)] = count
    entries = mixed(sums + mixed(np.arange(blocks, dtype=np.uint64) * np.uint64(1 << 20) + np.uint64(smallest)))
    rank = (np.minimum(counts, 4095) << np.uint64(52)) | (entries >> np.uint64(12))
    return entries[np.argpartition(rank, blocks - needed)[blocks - needed:]]


def entries_of(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """Hashes of which linked sets share at least one. ``shingles``: distinct and not empty."""
    n = len(shingles)
    out = _subset_entries(shingles, threshold) if threshold * n - EPSILON < light_boundary(threshold) else []
    bounds = size_classes(threshold, 1 << (n * 2).bit_length())
    for low, high in zip(bounds, bounds[1:]):
        if n < high and low <= n / threshold + EPSILON and n >= bounds[0]:
            out.append(_block_entries(shingles, low, high - 1, threshold))
    return np.concatenate(out)


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text."""
    words, counts = word_hashes(*text_bytes(texts), fold=True)
    shingles, runs = shingle_hashes(words, counts, width)
    return [np.unique(x) for x in np.split(shingles, np.cumsum(runs)[:-1])]


def _shingle_sets(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """doc, n_shingles, set (a hash, the same for equal sets; null for empty ones), entries."""
    schema = pa.schema([("doc", pa.int64()), ("n_shingles", pa.int64()), ("set", pa.int64()),
                        ("entries", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                sets = _sets(batch.column("text"), width)
                names = [int(mixed(x.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(x))).view(np.int64)[0])
                         if len(x) else None for x in sets]
                entries = [entries_of(x, threshold).view(np.int64) if len(x) else np.zeros(0, np.int64) for x in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc"), pa.array([len(x) for x in sets], pa.int64()), pa.array(names, pa.int64()),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, entries)], dtype=np.int32),
                                             np.concatenate(entries))], schema=schema)

    return docs.mapInArrow(run, "doc long, n_shingles long, set long, entries array<long>")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by entry: those whose entry has several, and the partition's first and last entry."""
    held, first = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        entry = held.column("entry").to_numpy()
        last = int(np.searchsorted(entry == entry[-1], True))  # the last entry may go on in the next batch
        if last:
            done = held.slice(0, last)
            starts = np.flatnonzero(np.append(True, entry[1:last] != entry[:last - 1]))
            several = np.diff(np.append(starts, last)) > 1
            several[0] |= first
            first = False
            yield from done.filter(pa.array(np.repeat(several, np.diff(np.append(starts, last))))).to_batches()
            held = held.slice(last)
        elif held.num_rows > 1 << 20:  # one entry fills batch after batch
            yield from held.slice(0, held.num_rows - 1).to_batches()
            held, first = held.slice(held.num_rows - 1), True
    if held is not None:
        yield from held.to_batches()


def _linked_pairs(pairs: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs (a, b) of sets that are linked, by their whole texts."""

    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for first in range(0, len(a), 256):
            for x, y in zip(_sets(a.slice(first, 256), width), _sets(b.slice(first, 256), width)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                out.append(common >= threshold * (len(x) + len(y) - common) - EPSILON)
        return pa.array(out, pa.bool_())

    linked.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    return (
        pairs.join(texts.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b")
        .where(F.arrow_udf(linked, "boolean")("text_a", "text_b")).select("a", "b"))


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    column, member = np.unique(np.concatenate([*left, *right]), return_inverse=True)[1], \
        np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    shared = np.bincount(column) > 1
    keep = shared[column]
    column, member = (np.cumsum(shared) - 1)[column[keep]], member[keep]
    order = np.argsort(column, kind="stable")
    column, member = column[order], member[order]
    counts = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        holds = np.zeros((len(left) + len(right), COLUMNS), np.float32)
        holds[member[part], column[part] - first] = 1
        counts += holds[:len(left)] @ holds[len(left):].T
    return counts


def _links_of_apart(stars: DataFrame, groups: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links (a, b) between members of a hub, for members outside the hub's own group.

    Members are dealt into blocks, so a hub of any size is spread over many tasks.
    """
    group_of = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    members = (
        stars.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
        .select("a", "b", F.coalesce("a_group", "a").alias("group"), F.coalesce("b_group", "b").alias("hub_group")))
    apart = F.col("group") != F.col("hub_group")
    sizes = members.groupBy("b").agg(F.count("*").alias("all"), F.count_if(apart).alias("apart")).where(
        "apart > 0 and all > 1").select("b", F.ceil(F.col("apart") / BLOCK).alias("lefts"), F.ceil(F.col("all") / BLOCK).alias("rights"))
    members = stored(members.join(sizes, "b"), "apart")
    own = lambda count: F.pmod(F.xxhash64("a"), F.col(count))
    others = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    blocks = (
        members.where(apart).select("b", "a", "group", own("lefts").alias("i"), others("rights").alias("j"), F.lit(True).alias("left"))
        .union(members.select("b", "a", "group", others("lefts").alias("i"), own("rights").alias("j"), F.lit(False)))
        .join(texts.withColumnRenamed("set", "a"), "a"))

    def compare(block: pa.Table) -> pa.Table:
        sides = [block.filter(side) for side in (block.column("left"), pc.invert(block.column("left")))]
        found = []
        if all(side.num_rows for side in sides):
            sets = [_sets(side.column("text").combine_chunks(), width) for side in sides]
            common = common_counts(*sets)
            size = [np.array([len(x) for x in side], np.float64) for side in sets]
            linked = common >= threshold * (size[0][:, None] + size[1][None, :] - common) - EPSILON
            name, group = ([side.column(c).to_numpy() for side in sides] for c in ("a", "group"))
            linked &= group[0][:, None] != group[1][None, :]
            for x in np.flatnonzero(linked.any(axis=1)):
                partners = np.flatnonzero(linked[x])
                for y in partners[np.unique(group[1][partners], return_index=True)[1]]:  # one link to a group is enough
                    found.append((int(name[0][x]), int(name[1][y])))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    compare.__annotations__ = {"block": pa.Table, "return": pa.Table}
    return blocks.groupBy("b", "i", "j").applyInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` for every document.

    Words are runs without white space, A-Z as a-z; a set holds the distinct
    shingles of ``width`` words, or a shorter text's whole sequence. Documents
    whose sets reach the ``threshold`` are linked; ``component_id`` is the
    smallest key reachable over links. Null texts and texts without words have
    no shingles and no links. Keys must be unique integers.
    """
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sets = stored(_shingle_sets(source, width, threshold), "shingle-sets")
    firsts = stored(sets.where("set is not null").groupBy("set").agg(F.min("doc").alias("doc")), "distinct-sets")
    lists = (
        sets.select("doc", "entries").join(firsts, "doc").select(F.explode("entries").alias("entry"), "set")
        .repartitionByRange("entry", "set").sortWithinPartitions("entry", "set"))
    shared = stored(lists.mapInArrow(_shared, "entry long, set long"), "shared-entries")

    lengths = shared.groupBy("entry").agg(F.count("*").alias("members")).where("members > 1")
    weights = shared.join(lengths, "entry").groupBy("set").agg(F.sum("members").alias("weight"))
    weighted = shared.join(weights, "set")
    hubs = weighted.groupBy("entry").agg(F.max(F.struct("weight", "set"))["set"].alias("b"))
    stars = stored(weighted.join(hubs, "entry").where("set != b").select(F.col("set").alias("a"), "b").distinct(), "stars")
    members = stars.select(F.col("a").alias("set")).union(stars.select("b")).distinct()
    texts = stored(source.join(firsts.join(members, "set"), "doc").select("set", "text"), "similar-texts")
    links = stored(_linked_pairs(stars, texts, width, threshold), "links")
    late = stored(_links_of_apart(stars, connected_components(links), texts, width, threshold), "late-links")
    links = links.union(late)

    groups = connected_components(links)
    named = sets.select("doc", "n_shingles", "set").join(groups, F.col("set") == F.col("node"), "left").select(
        "doc", "n_shingles", F.coalesce("component", "set").alias("group"))
    smallest = named.where("group is not null").groupBy("group").agg(F.min("doc").alias("component_id"))
    return named.join(smallest, "group", "left").select(
        F.col("doc").alias(key), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"))

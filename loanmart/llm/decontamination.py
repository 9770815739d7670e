"""Search for test items inside training documents.

Rare words or word pairs of the test items point to the passages that may hold a
copy; a Smith-Waterman alignment of item and passage then scores it, so copies with
replaced, added or missing words are found too. An edit breaks only a few words and
pairs. How many a copy keeps at least follows from the score it has to reach, so
an item needs only its rarest ones as seeds, and the passages looked at include every
such copy. Each item takes the kind of seed that is rarer in the documents: a
question is found by its own words, not by the "is the" that it shares with others.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loanmart.llm.tables import stored
from loanmart.llm.words import mixed, text_bytes, text_slices, word_hashes

#: Items of fewer words only count where they stand unedited.
EDITED_WORDS = 4
#: Passages are told apart by their first word, in steps of so many words.
STEP = 16
#: Passages that are looked at together, which bounds memory.
PASSAGES_AT_ONCE = 1 << 21
#: Words of test items that one pass over the documents looks for; more items take more passes.
WORDS_A_PASS = 2_000_000
MATCH, MISMATCH, GAP = 2, -1, -1


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the item's full score."""
    if not len(item) or not len(passage):
        return 0.0
    slope = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        fresh = np.maximum(row + GAP, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(fresh + slope) - slope  # gaps along the row
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


class _Search(NamedTuple):
    """How to find all copies of an item that reach a score."""

    least: float  # the score
    apart: int    # 1: look for pairs of neighbouring words, 0: for single words
    seeds: int    # of any so many pairs or words, each copy keeps one
    kept: int     # pairs or words that each copy keeps
    added: int    # words that a copy can have besides the item's


def _searches(n: int, least: float) -> list[_Search]:
    """The ways to find all copies of an item of ``n`` words: by pairs, if each copy keeps one, and by words.

    Against a full score, an edited word inside costs 3 and breaks two pairs; a
    word missing at an end costs 2 and two words added between neighbours cost 2,
    and both break one. So at most two pairs break for each 3 that are lost.
    """
    least = least if n >= EDITED_WORDS else 1.0
    lost = 2 * n * (1 - least) + 1e-9
    broken = int(lost * 2 / 3)
    kept = max(1, math.ceil(n * least - 1e-9))
    by_word = _Search(least, 0, n - kept + 1, kept, int(lost))
    return [_Search(least, 1, broken + 1, n - 1 - broken, int(lost)), by_word] if broken < n - 1 else [by_word]


def _pairs(words: np.ndarray, apart: int) -> np.ndarray:
    """Hash of each word with the one ``apart`` places on."""
    return mixed(words[:max(0, len(words) - apart)] * np.uint64(3) + words[apart:])


class _Pairs:
    """Finds known pairs among many words: a bit table rules out most, a sorted list decides.

    Two words count as neighbours also with another one between them.
    """

    def __init__(self, pairs: np.ndarray, apart: set[int]):
        self.pairs, self.distances = pairs, [d for d in (0, 1, 2) if min(d, 1) in apart]
        self.bits = np.zeros(1 << 22, bool)
        self.bits[pairs >> np.uint64(42)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known pairs in order, and which pair stands there."""
        places, found = [], []
        for apart in self.distances:
            hashes = _pairs(words, apart)
            maybe = np.flatnonzero(self.bits[hashes >> np.uint64(42)])
            at = np.minimum(np.searchsorted(self.pairs, hashes[maybe]), len(self.pairs) - 1)
            known = self.pairs[at] == hashes[maybe]
            places.append(maybe[known])
            found.append(at[known])
        order = np.argsort(np.concatenate(places), kind="stable")
        return np.concatenate(places)[order], np.concatenate(found)[order]


def _words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(*text_bytes(texts), fold=True)


def _count_pairs(docs: DataFrame, known: np.ndarray, apart: set[int]) -> np.ndarray:
    """How often each pair of the test items occurs in the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = _Pairs(known, apart), np.zeros(len(known), np.int64)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                total += np.bincount(table.find(_words_of(batch.column("text"))[0])[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    frequency = np.zeros(len(known), np.int64)
    for pair, n in docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        frequency[pair] = n
    return frequency


def _items_in(docs: DataFrame, items: list[Row], least: float) -> DataFrame:
    words, counts = _words_of(pa.array([r.text for r in items], pa.string()))
    ids, item_words = [r.item for r in items], np.split(words, np.cumsum(counts)[:-1])
    ways = [[(search, _pairs(own, search.apart)) for search in _searches(len(own), least)] for own in item_words]
    known = np.unique(np.concatenate([hashes for way in ways for _, hashes in way]))
    frequency = _count_pairs(docs, known, {search.apart for way in ways for search, _ in way})
    searches, item_hashes, places = [], [], []
    for way in ways:
        # Any choice of seeds finds all copies; the rarest lead to the fewest other passages.
        rarest = []
        for search, hashes in way:
            often = frequency[np.searchsorted(known, hashes)]
            at = np.argsort(often, kind="stable")[:search.seeds]
            rarest.append((int(often[at].sum()), search, hashes, at))
        _, search, hashes, at = min(rarest, key=lambda found: found[0])
        searches.append(search)
        item_hashes.append(hashes)
        places.append(at)
    known, apart = np.unique(np.concatenate(item_hashes)), {search.apart for search in searches}
    item_pairs = [np.searchsorted(known, own) for own in item_hashes]
    seed_pair = np.concatenate([own[at] for own, at in zip(item_pairs, places)])
    order = np.argsort(seed_pair, kind="stable")
    seed_item = np.repeat(np.arange(len(items)), [len(at) for at in places])[order]
    seed_place = np.concatenate(places)[order]
    first_seed = np.searchsorted(seed_pair[order], np.arange(len(known) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, near, seeds_of = _Pairs(known, apart), np.zeros(len(known), bool), np.diff(first_seed)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                words, counts = _words_of(batch.column("text"))
                ends = np.cumsum(counts)
                at, pair = table.find(words)
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                seeding = np.flatnonzero(seeds_of[pair])
                portion = np.cumsum(seeds_of[pair[seeding]]) // PASSAGES_AT_ONCE
                for own in np.split(seeding, np.flatnonzero(np.diff(portion)) + 1):
                    n = seeds_of[pair[own]]
                    seed = np.arange(int(n.sum())) + np.repeat(first_seed[pair[own]] - np.cumsum(n) + n, n)
                    doc = np.searchsorted(ends, np.repeat(at[own], n), "right")
                    start = np.repeat(at[own], n) - (ends - counts)[doc] - seed_place[seed]
                    passages, hits = np.unique(np.stack([doc, seed_item[seed], start // STEP], axis=1), axis=0, return_counts=True)
                    for (doc, k, step), n in zip(passages.tolist(), hits.tolist()):
                        item, search, begin = item_words[k], searches[k], int(ends[doc] - counts[doc])
                        low = begin + max(0, STEP * step - search.added)
                        high = min(int(ends[doc]), begin + STEP * (step + 1) + len(item) + search.added)
                        inside = pair[slice(*np.searchsorted(at, (low, high)))]
                        near[inside] = True
                        kept = np.count_nonzero(near[item_pairs[k]])
                        near[inside] = False
                        if kept >= search.kept and (score := alignment_score(item, words[low:high])) >= search.least:
                            best[doc, k] = max(best.get((doc, k), (0.0, 0, 0)), (score, n, -step))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array([doc for doc, _ in best], pa.int64())),
                     pa.array([ids[k] for _, k in best], pa.int64()),
                     pa.array([score for score, _, _ in best.values()], pa.float64()),
                     pa.array([max(0, -STEP * step) for _, _, step in best.values()], pa.int64())],
                    ["doc", "item", "score", "near_word"])

    return docs.mapInArrow(run, "doc long, item long, score double, near_word long")


def _portions(rows: Iterable[Row]) -> Iterator[list[Row]]:
    """Test items in lists of about WORDS_A_PASS words; only one list is held at a time."""
    portion, room = [], WORDS_A_PASS
    for row in rows:
        room -= len(row.text) // 2 + 1
        if room < 0 and portion:
            yield portion
            portion, room = [], WORDS_A_PASS - len(row.text) // 2 - 1
        portion.append(row)
    if portion:
        yield portion


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", least: float = 0.5) -> DataFrame:
    """``key``, ``item``, ``score``, ``near_word``: documents that hold a test item.

    ``score`` is the alignment's share of a perfect copy's and reaches ``least``;
    ``near_word`` is about the word where the copy starts. Words are runs without
    white space, A-Z as a-z. Items of fewer than EDITED_WORDS words are only found
    unedited. Null or empty texts and items match nothing. Test items are read in
    portions of WORDS_A_PASS words, so any number is fine.
    """
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    rows = benchmark.where(F.col(text).rlike("[^\\x20\\x09-\\x0D]")).select(
        F.col(item).cast("long").alias("item"), F.col(text).alias("text")).distinct().orderBy("item", "text")
    found = None
    for portion in _portions(rows.toLocalIterator()):
        part = stored(_items_in(source, portion, least), "contaminated")
        found = part if found is None else found.union(part)
    if found is None:
        found = source.where("false").selectExpr("doc", "doc as item", "0.0D as score", "doc as near_word")
    return found.select(F.col("doc").alias(key), F.col("item").alias(item), "score", "near_word")

"""Benchmark items that leaked into documents, found by greedy string tiling.

Runs of words that an item shares with a document are the seeds. Seeds on one diagonal join
into maximal matches, by comparing Karp-Rabin hashes of word runs. The longest match is
marked as a tile, again and again, until no unmarked match of the least length is left. The
share of an item's words under tiles finds passages even if their parts changed places.

The benchmark is the query set: it is read in blocks of bounded size, and every block is
held against all documents, which are never shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.llm.words import Words, sequences, slices, words_of

MATCH_WORDS = 5
COVERED_PERCENT = 80
#: Characters of benchmark text that are sent to the executors at a time.
BLOCK_CHARS = 16_000_000


def tiles(item_at: np.ndarray, text_at: np.ndarray, run: int, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from seeds, which are pairs of places where ``run`` words agree.

    Returns ``(start in the item, start in the text, words)``, the longest first; of equally
    long ones the first in the item, then in the text.
    """
    order = np.lexsort((item_at, text_at - item_at))
    item_at, text_at = item_at[order], text_at[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(item_at) != 1) | (np.diff(text_at) != 1)
    firsts = np.flatnonzero(new)
    lengths = np.diff(np.append(firsts, len(order))) + run - 1
    heap = [(-n, i, t) for n, i, t in zip(lengths.tolist(), item_at[firsts].tolist(), text_at[firsts].tolist())]
    heapq.heapify(heap)
    marked_item, marked_text, found = set(), set(), []
    while heap:
        length, i, t = heapq.heappop(heap)
        free = [i + k not in marked_item and t + k not in marked_text for k in range(-length)]
        if all(free):
            found.append((i, t, -length))
            marked_item.update(range(i, i - length))
            marked_text.update(range(t, t - length))
            continue
        start = None
        for k, is_free in enumerate([*free, False]):  # what is left of it competes again
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= least:
                    heapq.heappush(heap, (start - k, i + start, t + start))
                start = None
    return found


class _Items:
    """Seeds of some benchmark items, sorted for lookup: all runs of ``match_words`` words."""

    def __init__(self, ids: list, words: Words, match_words: int):
        self.ids, self.sizes, self.run = ids, np.diff(words.bounds), match_words
        runs = sequences(words, match_words)
        items = np.repeat(np.arange(len(ids)), np.diff(runs.bounds))
        order = np.argsort(runs.hashes, kind="stable")
        self.hashes, self.items = runs.hashes[order], items[order]
        self.places = (np.arange(len(items)) - runs.bounds[items])[order]

    def leaks(self, words: Words, percent: int) -> Iterator[tuple[int, int, int, list]]:
        """``(text, item, covered words, tiles)`` of every item that a text covers well enough."""
        runs = sequences(words, self.run)
        if not len(self.hashes) or not len(runs.hashes):
            return
        starts = np.searchsorted(self.hashes, runs.hashes)
        hit = np.flatnonzero(self.hashes[np.minimum(starts, len(self.hashes) - 1)] == runs.hashes)
        starts, ends = starts[hit], np.searchsorted(self.hashes, runs.hashes[hit], "right")
        counts = ends - starts
        seeds = np.repeat(starts, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(hit, counts)
        texts = np.searchsorted(runs.bounds, at, "right") - 1
        order = np.lexsort((self.items[seeds], texts))
        seeds, at, texts = seeds[order], at[order], texts[order]
        pairs = np.flatnonzero(np.r_[True, (np.diff(texts) != 0) | (np.diff(self.items[seeds]) != 0)]) if len(at) else []
        for start, end in zip(pairs, [*pairs[1:], len(at)]):
            text, item = int(texts[start]), int(self.items[seeds[start]])
            places = self.places[seeds[start:end]]
            if (places.max() - places.min() + self.run) * 100 < self.sizes[item] * percent:
                continue
            found = tiles(places, at[start:end] - runs.bounds[text], self.run, self.run)
            covered = sum(n for _, _, n in found)
            if covered * 100 >= self.sizes[item] * percent:
                yield text, item, covered, found


def _blocks(benchmark: DataFrame, match_words: int) -> Iterator[_Items]:
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield _Items(part["item_id"].to_pylist(), words_of(part["text"].combine_chunks(), lower=True), match_words)


def leaked_items(docs: DataFrame, benchmark: DataFrame, match_words: int = MATCH_WORDS,
                 percent: int = COVERED_PERCENT) -> DataFrame:
    """Pairs of a document and a benchmark item at least ``percent`` per cent covered by it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Words are
    compared with A-Z in lower case; tiles have ``match_words`` words or more. Returns
    ``doc_id``, ``item_id``, ``item_words``, ``covered_words`` and ``tiles``. Null or blank
    texts and items match nothing, nor do items shorter than a tile: a few common words are no
    sign of a leak. Repeated rows give repeated results. Other columns are ignored.
    """
    schema = ("doc_id long, item_id long, item_words long, covered_words long, "
              "tiles array<struct<item_start:int,text_start:int,words:int>>")
    tile = pa.struct([("item_start", pa.int32()), ("text_start", pa.int32()), ("words", pa.int32())])

    def search(items: _Items):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = list(items.leaks(words_of(batch.column("text"), lower=True), percent))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()).take(pa.array([f[0] for f in found], pa.int64())),
                     pa.array([items.ids[f[1]] for f in found], pa.int64()),
                     pa.array([int(items.sizes[f[1]]) for f in found], pa.int64()),
                     pa.array([f[2] for f in found], pa.int64()),
                     pa.array([[dict(zip(("item_start", "text_start", "words"), t)) for t in f[3]] for f in found],
                              pa.list_(tile))],
                    names=["doc_id", "item_id", "item_words", "covered_words", "tiles"])
        return find

    docs = docs.select("doc_id", "text")
    result = None
    for items in _blocks(benchmark, match_words):
        found = docs.mapInArrow(search(items), schema)
        result = found if result is None else result.unionByName(found)
    return docs.sparkSession.createDataFrame([], schema) if result is None else result


def without_leaks(docs: DataFrame, benchmark: DataFrame, match_words: int = MATCH_WORDS,
                  percent: int = COVERED_PERCENT) -> DataFrame:
    """``docs``, with all its columns, less the documents that cover a benchmark item."""
    def search(items: _Items):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                clean = np.ones(batch.num_rows, dtype=bool)
                for text, *_ in items.leaks(words_of(batch.column("text"), lower=True), percent):
                    clean[text] = False
                yield batch.filter(pa.array(clean))
        return keep

    for items in _blocks(benchmark, match_words):
        docs = docs.mapInArrow(search(items), docs.schema)
    return docs


def documents_with_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that covers at least 80 % of a benchmark item, with that item."""
    return leaked_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))

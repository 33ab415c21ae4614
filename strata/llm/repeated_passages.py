"""Removal of passages that repeat across or within documents, on a sparse de Bruijn graph.

A window of ``window`` consecutive words is an edge of the graph, from its first words to
its last. An edge found more than once belongs to a repeated passage, and consecutive such
edges of a document compact into one path, the repeated span. Every occurrence but the
earliest, by ``doc_id`` and start, is removed.

Storing every edge would take several times the size of the corpus. So the graph is first
built over minimizers: the least hash of the short runs of words within a window, which is
the same wherever the window stands and shared by neighbouring windows. Only edges whose
minimizer occurs at two or more places can repeat; only those are then compared, whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored
from strata.llm.words import Words, as_long, sequences, slices, words_of

MINIMIZER_WORDS = 5


def minimizers(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of each text: its minimizer's hash and place; and the windows' bounds.

    Of equal least hashes the leftmost counts, so equal windows at different starts have
    their minimizers at different places.
    """
    short = min(MINIMIZER_WORDS, window)
    runs = sequences(words, short)
    span = window - short + 1
    bounds = np.concatenate([[0], np.cumsum(np.maximum(np.diff(words.bounds) - window + 1, 0))])
    least, place = runs.hashes, np.arange(len(runs.hashes))
    reach = 1
    while reach < span and len(least):
        step = min(reach, span - reach)
        smaller = least[step:] < least[:-step]
        least = np.where(smaller, least[step:], least[:-step])
        place = np.where(smaller, place[step:], place[:-step])
        reach += step
    counts = np.diff(bounds)
    starts = np.repeat(runs.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    return least[starts] if len(starts) else least[:0], place[starts] if len(starts) else place[:0], bounds


def _minimizers_of(docs: DataFrame, window: int) -> DataFrame:
    """One row per document and minimizer, with the number of its ``places`` there."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            least, place, bounds = minimizers(words_of(batch.column("text")), window)
            new = np.ones(len(place), dtype=bool)
            new[1:] = place[1:] != place[:-1]
            rows, least = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[new], least[new]
            order = np.lexsort((least, rows))
            rows, least = rows[order], least[order]
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (rows[1:] != rows[:-1]) | (least[1:] != least[:-1])
            places = np.diff(np.append(np.flatnonzero(new), len(rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(pa.array(rows[new])), as_long(least[new]),
                 pa.array(places, pa.int32())], names=["doc_id", "minimizer", "places"])

    return docs.mapInArrow(find, "doc_id long, minimizer long, places int")


def _shared_edges(marked: DataFrame, window: int) -> DataFrame:
    """Whole hash and place of every window whose minimizer occurs elsewhere too."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            at, starts, _ = _open_windows(words, batch.column("shared"), window)
            edges = sequences(words, window).hashes[at]
            rows = np.repeat(np.arange(batch.num_rows), np.diff(starts.bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(pa.array(rows)),
                 pa.array(starts.hashes.astype(np.int32)), as_long(edges)],
                names=["doc_id", "start", "edge"])

    return marked.where("shared is not null").mapInArrow(find, "doc_id long, start int, edge long")


def _open_windows(words: Words, shared: pa.Array, window: int) -> tuple[np.ndarray, Words, np.ndarray]:
    """Indexes of the windows with a shared minimizer; their starts by text; all windows' bounds."""
    least, _, bounds = minimizers(words, window)
    keep = np.zeros(len(least), dtype=bool)
    for i in np.flatnonzero(np.diff(bounds)):
        if shared[i].is_valid:
            keep[bounds[i]:bounds[i + 1]] = np.isin(least[bounds[i]:bounds[i + 1]],
                                                    shared[i].values.to_numpy().view(np.uint64))
    at = np.flatnonzero(keep)
    per_text = np.searchsorted(at, bounds)
    starts = at - np.repeat(bounds[:-1], np.diff(per_text))
    return at, Words(starts, per_text), bounds


def _without_repeats(marked: DataFrame, window: int) -> DataFrame:
    """Compact each document's repeated edges into spans and leave out the words they cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, firsts, shared = (batch.column(c) for c in ("text", "firsts", "shared"))
            some = np.flatnonzero(shared.is_valid().to_numpy(zero_copy_only=False))
            words = words_of(texts.take(pa.array(some)))
            _, starts, _ = _open_windows(words, shared.take(pa.array(some)), window)
            spans = {}
            for k, i in enumerate(some.tolist()):
                own = starts.hashes[starts.bounds[k]:starts.bounds[k + 1]]
                if firsts[i].is_valid:
                    own = np.setdiff1d(own, firsts[i].values.to_numpy(), assume_unique=True)
                if len(own):
                    breaks = np.flatnonzero(np.diff(own) > window) + 1
                    spans[i] = np.stack([own[np.r_[0, breaks]], own[np.r_[breaks - 1, len(own) - 1]] + window], 1)
            kept, counts, removed, found = [], [], [], []
            for i, text in enumerate(texts):
                tokens = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                counts.append(len(tokens))
                rest, at = [], 0
                for start, end in spans.get(i, ()):
                    rest += tokens[at:start]
                    at = end
                rest += tokens[at:]
                removed.append(len(tokens) - len(rest))
                kept.append(b" ".join(rest))
                found.append([{"start": int(s), "end": int(e)} for s, e in spans.get(i, ())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["doc_id", "n_words", "n_removed", "kept_text", "spans"])

    return marked.select("doc_id", "text", "shared", "firsts").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string, spans array<struct<start:int,end:int>>")


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Drop the words of every passage of ``window`` or more words that stood earlier already.

    ``docs`` has ``doc_id`` and ``text``. A word goes if some window over it has a word
    sequence that also starts earlier: in a smaller ``doc_id``, or before in the same
    document. Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (words left,
    joined by one space) and the removed ``spans`` of words (end exclusive).

    A null or blank text has no words. Rows without ``doc_id`` have no place in the order:
    they are returned whole. Rows that repeat a ``doc_id`` count as copies at the same
    place, so neither is removed for the other's sake. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(_minimizers_of(docs.where("doc_id is not null"), window), "minimizers")
    repeated = found.groupBy("minimizer").agg(F.sum("places").alias("places")).where("places > 1").select("minimizer")
    shared = stored(found.join(repeated, "minimizer").groupBy("doc_id")
                    .agg(F.collect_set("minimizer").alias("shared")), "shared_minimizers")
    marked = docs.join(shared, "doc_id", "left")
    firsts = (_shared_edges(marked, window).groupBy("edge")
              .agg(F.min(F.struct("doc_id", "start")).alias("first"))
              .groupBy("first.doc_id").agg(F.collect_list("first.start").alias("firsts")))
    return _without_repeats(marked.join(stored(firsts, "first_places"), "doc_id", "left"), window)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts and a digest of every document once repeated 20-word passages are gone."""
    cleaned = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

"""Which tokens of two tokenizers stand for the same bytes of a corpus.

Both tokenizers cut the same text, and the places where tokens of both end cut it into groups.
Most groups hold one token of each, and both tokens have the same bytes. For those, the second id
follows from the first by a table made beforehand, so they are counted in one vector with a
number for each id of the vocabulary. Only the remaining pairs of ids are shuffled.

A text is tokenized once. What its tokens link to is stored in a compact form, from which the
counts are made and to which they are joined back.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.likelihood import WORD_START, read_pieces
from strata.llm.lookups import with_values
from strata.llm.packing import read_ranks, text_encoder
from strata.llm.tables import read_table, stored
from strata.llm.words import lists_of, slices

#: Between single words both tokenizers always end a token, so each distinct word of a batch is
#: aligned once. Spaces next to other white space may join it in one token.
PART_ENDS = re.compile(r"(?<=\S) (?=\S)")
#: A pair of ids is held as one number: the first one times this, plus the second. Ids stay below it.
SECOND_IDS = 1 << 20


class Vocabularies(NamedTuple):
    """Bytes of every token of both tokenizers, by id."""

    first: list[bytes]
    second: list[bytes]

    def same_bytes(self) -> np.ndarray:
        """For each first id, the second id of the same bytes, or -1; a whole piece comes before a byte."""
        ids = {text: i for i, text in reversed(list(enumerate(self.second)))}
        ids |= {text: i for i, text in enumerate(self.second) if len(text) > 1}
        return np.array([ids.get(text, -1) for text in self.first], dtype=np.int64)


@lru_cache(maxsize=2)
def vocabularies(ranks: bytes, pieces: bytes) -> Vocabularies:
    """Token bytes from a byte-pair rank file and a piece vocabulary, given as their contents."""
    import sentencepiece

    table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    names = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    second = [bytes([int(piece[3:5], 16)]) if names.is_byte(i) else piece.replace(WORD_START, " ").encode()
              for i, piece in enumerate(map(names.id_to_piece, range(names.vocab_size())))]
    return Vocabularies([table.get(i, b"") for i in range(max(table) + 1)], second)


class Links(NamedTuple):
    """How the tokens of some stretches of text correspond; ``bounds`` separate the stretches."""

    groups: np.ndarray        # number of groups in each stretch
    pairs: np.ndarray         # linked ids, as one number each
    pair_bounds: np.ndarray
    texts: bytes              # groups as ``a1,a2|b1;``, with decimal ids
    text_bounds: np.ndarray


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some lists, and the number of the list that each comes from."""
    return (np.fromiter(chain.from_iterable(lists), np.int64),
            np.repeat(np.arange(len(lists)), np.fromiter(map(len, lists), np.int64)))


def _bounds(owners: np.ndarray, owned: int, sizes: np.ndarray | None = None) -> np.ndarray:
    """Where the things of each owner start, in an array ordered by owner."""
    return np.concatenate([[0], np.cumsum(np.bincount(owners, sizes, owned))]).astype(np.int64)


def _written_ids(size: int) -> np.ndarray:
    """Decimal ids below ``size`` with the sign that follows: first with ``,``, then ``|``, then ``;``."""
    return np.array([f"{i}{sign}" for sign in ",|;" for i in range(size)], dtype=bytes)


def align(first: list[list[int]], second: list[list[int]], sizes: list[np.ndarray], written: np.ndarray) -> Links:
    """Align two ways to cut the same stretches of bytes; ``sizes`` are the bytes of each id.

    Tokens are linked if their bytes overlap. From one end of a token, of either side, to the
    next one lie bytes of one pair of tokens, and no other such stretch has that pair.
    """
    (a, of_a), (b, of_b) = _flat(first), _flat(second)
    ends_a, ends_b = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
    ends = np.zeros(1 + (int(ends_a[-1]) if len(a) else 0), dtype=np.uint8)
    ends[ends_a] = 1
    ends[ends_b] += 2
    both = np.cumsum(ends == 3)  # groups that end up to each byte
    group = np.concatenate([both[ends_a - 1], both[ends_b - 1]])
    ends = ends[np.flatnonzero(ends)]
    at_a, at_b = np.cumsum(ends & 1) - (ends & 1), np.cumsum(ends >> 1) - (ends >> 1)
    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.argsort(group * 2 + side, kind="stable")
    group, side = group[order], side[order]
    sign = np.full(len(order), 2)
    sign[:-1] = np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1])
    texts = written[np.concatenate([a, b])[order] + sign * (len(written) // 3)]
    letters = texts.view(np.uint8).reshape(len(texts), written.itemsize)
    owners = of_a[at_a]
    return Links(np.bincount(owners, ends == 3, len(first)).astype(np.int64), a[at_a] * SECOND_IDS + b[at_b],
                 _bounds(owners, len(first)), letters[letters > 0].tobytes(),
                 _bounds(np.concatenate([of_a, of_b])[order], len(first), (letters > 0).sum(axis=1)))


def aligned_tokens(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` with both vocabularies and align the tokens of each text.

    ``ranks`` is the content of a byte-pair rank file, ``pieces`` that of a piece vocabulary. A
    space goes before each text, as the second puts one there itself. Returns one row per row of
    ``docs``: ``row`` (its number), ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``, the links between ids of the
    same bytes (``same``, first ids only) and all others (``pair``), each with the times that
    they occur in the text. A null or empty text, or one that a tokenizer can't restore,
    has no tokens and an empty digest. Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        encode, known = text_encoder(ranks), vocabularies(ranks, pieces)
        processor = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        same, sizes = known.same_bytes(), [np.array(list(map(len, side))) for side in known]
        written = _written_ids(max(map(len, known)))
        row = TaskContext.get().partitionId() << 36
        for batch in slices(batches, "text"):
            texts = [PART_ENDS.split(text) if text else [] for text in batch.column("text").to_pylist()]
            numbers = {part: i for i, part in enumerate(set(chain.from_iterable(texts)))}
            second = processor.encode(list(numbers), num_threads=1)
            lost = {part for part, ids in zip(numbers, second)
                    if b"".join(map(known.second.__getitem__, ids)) != b" " + part.encode()}
            first = [[] if part in lost else encode(" " + part) for part in numbers]
            second = [ids if other else [] for ids, other in zip(second, first)]
            links = align(first, second, sizes, written)
            if lost:
                texts = [text if lost.isdisjoint(text) else [] for text in texts]

            digests = []
            cuts = links.text_bounds.tolist()
            groups = dict(zip(numbers, (links.texts[start:end] for start, end in zip(cuts, cuts[1:]))))
            for text in texts:
                digests.append(hashlib.sha256(b"".join(map(groups.__getitem__, text))[:-1]).hexdigest() if text else "")
            parts, owners = _flat([list(map(numbers.__getitem__, text)) for text in texts])

            def total(of_part: np.ndarray) -> pa.Array:
                return pa.array(np.bincount(owners, of_part[parts], len(texts)).astype(np.int64))

            columns = {"row": pa.array(np.arange(row, row + len(texts))), "doc_id": batch.column("doc_id").cast(pa.int64()),
                       "n_a": total(np.fromiter(map(len, first), np.int64)), "n_b": total(np.fromiter(map(len, second), np.int64)),
                       "n_groups": total(links.groups), "n_links": total(np.diff(links.pair_bounds)),
                       "groups_sha256": pa.array(digests)}
            # Each text's distinct pairs, with their times: first those of its distinct parts, then their sums.
            own, often = np.unique(owners * len(numbers) + parts, return_counts=True)
            owners, parts = np.divmod(own, max(len(numbers), 1))
            lengths = np.diff(links.pair_bounds)[parts]
            at = np.arange(lengths.sum()) + np.repeat(links.pair_bounds[parts] - np.cumsum(lengths) + lengths, lengths)
            pairs, places = np.unique(np.repeat(owners, lengths) * SECOND_IDS ** 2 + links.pairs[at], return_inverse=True)
            times = np.bincount(places, np.repeat(often, lengths), len(pairs)).astype(np.int32)
            owners, pairs = np.divmod(pairs, SECOND_IDS ** 2)
            ids = pairs // SECOND_IDS
            direct = same[ids] == pairs % SECOND_IDS
            for name, chosen, values in (("same", direct, ids.astype(np.int32)), ("pair", ~direct, pairs)):
                bounds = _bounds(owners[chosen], len(texts))
                columns |= {name: lists_of(pa.array(values[chosen]), bounds),
                            f"{name}_times": lists_of(pa.array(times[chosen]), bounds)}
            yield pa.RecordBatch.from_pydict(columns)
            row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "same array<int>, same_times array<int>, pair array<long>, pair_times array<int>")


def _counts_of_same(aligned: DataFrame, size: int) -> np.ndarray:
    """In how many texts each first id is linked with the second id of the same bytes.

    Every task counts in one vector; no more than ``size`` numbers come to the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            texts += np.bincount(batch.column("same").flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(texts)
        yield pa.RecordBatch.from_pydict({"a": pa.array(used), "texts": pa.array(texts[used])})

    counts = np.zeros(size, dtype=np.int64)
    for a, texts in (aligned.select("same").mapInArrow(count, "a long, texts long")
                     .groupBy("a").agg(F.sum("texts")).collect()):
        counts[a] = texts
    return counts


class PairCounts(NamedTuple):
    """Number of texts in which ids are linked."""

    same: np.ndarray    # for each first id, with the second id of the same bytes
    others: DataFrame   # ``pair`` and ``texts`` for all other pairs
    best: np.ndarray    # for each first id, the greatest number with any second id


def pair_counts(aligned: DataFrame, size: int) -> PairCounts:
    """Count the links of stored :func:`aligned_tokens` over all texts; ``size`` is that of the first vocabulary."""
    same = _counts_of_same(aligned, size)
    others = stored(aligned.select(F.explode("pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("texts")),
                    "token_pairs")
    best = same.copy()
    for a, texts in others.groupBy(F.expr(f"pair div {SECOND_IDS}").alias("a")).agg(F.max("texts")).collect():
        best[a] = max(best[a], texts)
    return PairCounts(same, others, best)


def id_map(counts: PairCounts, same_bytes: np.ndarray, spark: SparkSession) -> DataFrame:
    """The second ids that each first id is linked with: ``a``, ``b``, ``texts`` and whether it is ``best``."""
    used = np.flatnonzero(counts.same)
    direct = spark.createDataFrame(pa.table({"a": used, "b": same_bytes[used], "texts": counts.same[used]}))
    pairs = direct.unionByName(counts.others.select(F.expr(f"pair div {SECOND_IDS}").alias("a"),
                                                    (F.col("pair") % SECOND_IDS).alias("b"), "texts"))
    used = np.flatnonzero(counts.best)
    best = spark.createDataFrame(pa.table({"a": used, "most": counts.best[used]}))
    return pairs.join(F.broadcast(best), "a").select("a", "b", "texts", (F.col("texts") == F.col("most")).alias("best"))


def link_sums(aligned: DataFrame, counts: PairCounts) -> DataFrame:
    """Per ``row`` of stored :func:`aligned_tokens`: ``n_best`` and ``count_sum`` over its links.

    ``count_sum`` adds up in how many texts each linked pair stands, ``n_best`` counts the links of
    a first id with a second one that no other surpasses.
    """
    same, best = counts.same, counts.best

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = batch.column("same"), batch.column("same_times").flatten().to_numpy()
            rows = np.repeat(np.arange(batch.num_rows), ids.value_lengths().to_numpy())
            ids = ids.flatten().to_numpy()
            sums = np.zeros((2, batch.num_rows), dtype=np.int64)
            np.add.at(sums[0], rows, times * (same[ids] == best[ids]))
            np.add.at(sums[1], rows, times * same[ids])
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])})

    direct = aligned.select("row", "same", "same_times").mapInArrow(add, "row long, n_best long, count_sum long")
    links = stored(aligned.select("row", F.explode(F.arrays_zip("pair", "pair_times")).alias("link"))
                   .select("row", F.col("link.pair").alias("pair"), F.col("link.pair_times").alias("times")), "token_links")
    used = np.flatnonzero(best)
    most = aligned.sparkSession.createDataFrame(pa.table({"a": used, "most": best[used]}))
    values = stored(counts.others.withColumn("a", F.expr(f"pair div {SECOND_IDS}")).join(F.broadcast(most), "a")
                    .select("pair", "texts", (F.col("texts") == F.col("most")).alias("best")), "token_pairs")
    others = with_values(links, values, ["pair"], "texts").select(
        "row", F.when(F.col("best"), F.col("times")).otherwise(0).cast("long").alias("n_best"),
        (F.col("times") * F.col("texts")).alias("count_sum"))
    return direct.unionByName(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned tokens of every document, and how common its links are in the corpus."""
    ranks, pieces = read_ranks(), read_pieces()
    aligned = stored(aligned_tokens(read_table(spark, source_dir, "documents"), ranks, pieces), "aligned_tokens")
    counts = pair_counts(aligned, len(vocabularies(ranks, pieces).first))
    return aligned.join(link_sums(aligned, counts), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

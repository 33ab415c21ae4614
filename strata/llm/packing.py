"""Token sequences of a fixed size, packed with as few gaps as possible.

Documents become token pieces no longer than a sequence. Pieces are packed best-fit, longest
first, within bounded blocks of their partition. Full sequences are done; underfull ones
move on as single items, and are packed again over ever fewer, merged blocks.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import as_rows, columns_of, read_table, stored
from strata.llm.words import slices

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Marks the end of a text in the tokenizer's own training data; a text that holds it gets its id.
SPECIAL = "<|endoftext|>"
#: Puts ids of 0 to 65,535 in the range of 16-bit numbers.
NARROW_SHIFT = 2 ** 15
#: Items packed together in one task; more are packed in several blocks.
BLOCK_ITEMS = 200_000

_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
#: The last of several spaces belongs to the next word. Where no two meet, the plain pattern
#: splits alike and runs faster, as it needs no look-ahead.
SPLIT = _PARTS + r"|\s+(?!\S)|\s+"
SPLIT_SINGLE_SPACES = _PARTS + r"|\s+"
_TWO_SPACES = re.compile(r"\s\s")


@lru_cache(maxsize=2)
def _encoders(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return [tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens={}).encode_ordinary
            for name, pattern in (("general", SPLIT), ("single spaces", SPLIT_SINGLE_SPACES))]


def text_encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """Ids of a text without special tokens; ``ranks`` is the content of a byte-pair rank file."""
    general, single = _encoders(ranks)
    return lambda text: (general if _TWO_SPACES.search(text) else single)(text)


def token_pieces(docs: DataFrame, ranks: bytes, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT,
                 keep_ids: bool = True, narrow: bool = False) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and cut only what is longer than ``size``.

    ``ranks`` is the content of a byte-pair rank file; the id after its last one stands for
    ``SPECIAL``. Each document ends with ``end_id``; a
    null or empty text consists of it alone. Returns per piece: ``doc_id``, ``piece`` (from
    0), ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers) and, with ``keep_ids``, the ``ids``. All pieces of a cut
    document but the first are full. Other columns are ignored. With ``narrow``, ids are 16-bit
    numbers, less by ``NARROW_SHIFT``; they must be below 65,536.
    """
    shift, kind, sql_type = (NARROW_SHIFT, np.int16, "smallint") if narrow else (0, np.int32, "int")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = text_encoder(ranks)
        special_id = len(ranks.splitlines())

        def encode(text: str) -> list[int]:
            ids = plain(text[:end] if (end := text.find(SPECIAL)) >= 0 else text)
            while end >= 0:
                start = end + len(SPECIAL)
                end = text.find(SPECIAL, start)
                ids += [special_id, *plain(text[start:end] if end >= 0 else text[start:])]
            return ids

        for batch in slices(batches, "text"):
            rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                tokens = encode(text or "")
                tokens.append(end_id)
                tokens = np.array(tokens, dtype="<u4")
                first = len(tokens) % size or size
                for piece, end in enumerate(range(first, len(tokens) + 1, size)):
                    start = max(0, end - size) if piece else 0
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(tokens[start:end].tobytes()))
                    ids.append((tokens[start:end].astype(np.int32) - shift).astype(kind))
            columns = {"doc_id": batch.column("doc_id").cast(pa.int64()).take(pa.array(rows, pa.int64())),
                       "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                       "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + f", ids array<{sql_type}>" * keep_ids)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Put each length, longest first, where it leaves the least room: its bin and offset there."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r more
    used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_, used = size, used, used + 1
        bins[item], offsets[item] = bin_, size - room
        left = room - length
        if left:
            with_room[left].append(bin_)
            rooms |= 1 << left
    return bins, offsets, used


def _packed(items: DataFrame, size: int) -> DataFrame:
    """``items`` with the ``bin`` and ``offset`` that best fit gives each ``length``, by blocks."""
    schema = items.schema.simpleString()[len("struct<"):-1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        held: list[pa.RecordBatch] = []

        def flush():
            nonlocal first
            lengths = np.concatenate([b.column("length").to_numpy(zero_copy_only=False) for b in held])
            bins, offsets, used = best_fit(lengths, size)
            at = 0
            for batch in held:
                end = at + batch.num_rows
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bins[at:end] + first), pa.array(offsets[at:end])],
                                                 names=[*batch.schema.names, "bin", "offset"])
                at = end
            first += used
            held.clear()

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ITEMS:
                yield from flush()
        if held:
            yield from flush()

    return items.mapInArrow(pack, f"{schema}, bin long, offset long")


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and an ``offset``, by its ``length``.

    Lengths lie between 1 and ``size``. The rows of a sequence follow each other without
    gaps from offset 0. All other columns pass through; a ``sequence_id`` or ``offset`` that was
    there is replaced. Only numbers and lengths of the rows are packed, and the places found are
    joined to the rows at the end.
    """
    rows = stored(as_rows(pieces).withColumn("item", F.monotonically_increasing_id()), "pieces")
    placed = stored(_packed(rows.select("item", F.col("doc.length").alias("length")), size), "packed_pieces")
    fills = placed.groupBy("bin").agg(F.sum("length").alias("length"))
    open_bins = stored(fills.where(F.col("length") < size).withColumnRenamed("bin", "item"), "underfull")
    moved, left, turn = None, open_bins.count(), 0
    while left > 1:
        blocks = -(-left // BLOCK_ITEMS)
        turn += 1
        mixed = open_bins.repartition(blocks, F.xxhash64(F.lit(turn), "item"))
        merged = stored(_packed(mixed, size), "merged")
        # A merged sequence takes the id of one of those that it is made of.
        names = merged.groupBy("bin").agg(F.min("item").alias("into"), F.sum("length").alias("length"))
        steps = merged.join(names.select("bin", "into"), "bin").select("item", "into", F.col("offset").alias("shift"))
        moved = steps if moved is None else (
            moved.join(steps.select(F.col("item").alias("into"), F.col("into").alias("next"), F.col("shift").alias("more")),
                       "into", "left")
            .select("item", F.coalesce("next", "into").alias("into"),
                    (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")))
        moved = stored(moved, "moved")
        open_bins = stored(names.where(F.col("length") < size).select(F.col("into").alias("item"), "length"), "underfull")
        before, left = left, open_bins.count()
        # A block is far larger than the number of different lengths, so once mixed blocks hardly
        # close any sequence, larger ones would not either.
        if blocks == 1 or left > 0.99 * before:
            break
    places = placed.select("item", F.col("bin").alias("sequence_id"), "offset")
    if moved is not None:
        places = (places.join(moved.withColumnRenamed("item", "sequence_id"), "sequence_id", "left")
                  .select("item", F.coalesce("into", "sequence_id").alias("sequence_id"),
                          (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")))
    return rows.join(stored(places, "places"), "item").select(
        *columns_of(pieces, "sequence_id", "offset"), "sequence_id", "offset")


def pack_with_ids(docs: DataFrame, ranks: bytes) -> DataFrame:
    """All columns of :func:`token_pieces` and :func:`pack_pieces` for ``docs``.

    The ids are most of the data that is stored and shuffled on the way, so those of a small enough
    vocabulary travel as 16-bit numbers.
    """
    narrow = len(ranks.splitlines()) < 2 ** 16
    packed = pack_pieces(token_pieces(docs, ranks, narrow=narrow))
    return packed.withColumn("ids", F.transform("ids", lambda i: i.cast("int") + NARROW_SHIFT)) if narrow else packed


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every token piece of all documents in sequences of 1024 tokens."""
    pieces = token_pieces(read_table(spark, source_dir, "documents"), read_ranks(), keep_ids=False)
    return pack_pieces(pieces)

"""Probability of whole texts under a unigram model of words and of the pieces that spell them.

A word may be one of those seen in training, or be spelled with the pieces of an existing
subword vocabulary, in any way that gives its letters. All these ways are arcs of a lattice. A
forward pass in log space adds them up, so the result is the probability of the word itself
and not only that of its best segmentation.

Both kinds of scores come from counts over all training texts. As many words as occur in them
were new at some point, which tells how much to expect of further new ones: ``seen`` of ``n``
training tokens with ``v`` distinct ones give a word the probability
``(seen + (v + 1) * spelled) / (n + v + 1)``.

Texts are counted word by word once. Each distinct word is then scored once, and the results
are joined back to the texts.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.lookups import with_values
from strata.llm.tables import read_table, stored
from strata.llm.words import slices

PIECES_FILE = "piece_bpe_32k.model"
#: Marks the start of a word in a piece.
WORD_START = "▁"
#: Stands for the end of a text among its words, none of which is empty.
END = ""


class Pieces(NamedTuple):
    """log10 probabilities of the pieces that begin a word and of those that go on with one."""

    beginning: dict[bytes, float]
    further: dict[bytes, float]


def _log_sum(logs: list[float]) -> float:
    most = max(logs)
    return most + math.log10(sum(10.0 ** (x - most) for x in logs))


def spelled(word: bytes, pieces: Pieces, longest: int) -> float:
    """log10 of the summed probability of all ways to spell ``word`` with ``pieces``.

    Any single byte is a piece, so there is always a way.
    """
    beginning, further = pieces
    reached = [beginning[b""]]
    for end in range(1, len(word) + 1):
        ways = [reached[at] + further[part] for at in range(max(0, end - longest), end)
                if (part := word[at:end]) in further]
        if end <= longest and word[:end] in beginning:
            ways.append(beginning[word[:end]])
        reached.append(ways[0] if len(ways) == 1 else _log_sum(ways))
    return reached[-1]


def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def word_counts(docs: DataFrame) -> DataFrame:
    """The distinct words of each row of ``docs(doc_id, text, held_out)``, and its end, with their counts.

    ``row`` numbers the rows of ``docs``, so that repeated ones stay apart.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for batch in slices(batches, "text"):
            words, counts, sizes = [], [], []
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                # Bytes are split and lower-cased by ASCII rules, as words are defined here.
                found = Counter((text or b"").lower().split())
                words.append(END.encode())
                words.extend(found)
                counts.append(1)
                counts.extend(found.values())
                sizes.append(len(found) + 1)
            rows = np.repeat(np.arange(batch.num_rows), sizes)
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(rows + first), "doc_id": batch.column("doc_id").cast(pa.int64()).take(pa.array(rows)),
                "held_out": batch.column("held_out").take(pa.array(rows)),
                "word": pa.array(words, pa.binary()).view(pa.string()), "n": pa.array(counts, pa.int64())})
            first += batch.num_rows

    return docs.mapInArrow(count, "row long, doc_id long, held_out boolean, word string, n long")


def piece_scores(words: DataFrame, model: bytes) -> Pieces:
    """Scores of the vocabulary's pieces, from how often they occur in the ``seen`` training words.

    Only one number for each piece comes to the driver. Every piece counts once more than it
    was found.
    """
    names = _processor(model)
    size = names.vocab_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        totals = np.zeros(size, dtype=np.int64)
        for batch in batches:
            ids = processor.encode(batch.column("word").to_pylist(), num_threads=1)
            if ids:
                seen = np.repeat(batch.column("seen").to_numpy(zero_copy_only=False), [len(x) for x in ids])
                totals += np.bincount(np.concatenate(ids).astype(np.int64), seen, size).astype(np.int64)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(used), "n": pa.array(totals[used])})

    counts = np.ones(size + 1, dtype=np.int64)
    for piece, n in (words.where((F.col("seen") > 0) & (F.col("word") != END)).select("word", "seen")
                     .mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect()):
        counts[piece] += n
    scores = np.log10(counts / counts.sum()).tolist()
    beginning: dict[bytes, float] = {}
    further: dict[bytes, float] = {}
    for i in range(size):
        piece, table = names.id_to_piece(i), further
        if names.is_control(i) or names.is_unknown(i):
            continue
        if names.is_byte(i):
            text = bytes([int(piece[3:5], 16)])
        else:
            if piece.startswith(WORD_START):
                piece, table = piece[1:], beginning
            if WORD_START in piece:
                continue
            text = piece.encode()
        table[text] = _log_sum([table[text], scores[i]]) if text in table else scores[i]
    return Pieces(beginning, further)


def word_scores(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``words`` with ``spelled``, the log10 probability of their letters."""
    longest = max(map(len, [*pieces.beginning, *pieces.further]))
    schema = words.schema.simpleString()[len("struct<"):-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [spelled(word, pieces, longest) for word in batch.column("word").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.float64())],
                                             names=[*batch.schema.names, "spelled"])

    return words.mapInArrow(score, f"{schema}, spelled double")


def score_texts(docs: DataFrame, model: bytes, held_out: Column) -> DataFrame:
    """log10 probability of every text of ``docs(doc_id, text)``, one row per row of ``docs``.

    ``model`` is the content of a subword vocabulary with a piece for every byte. The counts come
    from the rows for which ``held_out`` is false or null. Words are compared with A-Z in lower
    case; the white space between them does not matter. Every text has an end, which counts as
    a token, so a null, empty or blank one has one token. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (those that training texts have), ``train_tokens`` (all of those),
    ``base_score`` (of words alone, each counted once more than found) and ``score``. Repeated
    rows count as often as they occur. Other columns are ignored.
    """
    tokens = stored(word_counts(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))),
                    "word_counts")
    words = stored(tokens.groupBy("word").agg(F.sum(F.when(F.col("held_out"), 0).otherwise(F.col("n"))).alias("seen"),
                                              F.count(F.lit(1)).alias("rows")), "words")
    n, v = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0)).first()
    spelling = word_scores(words, piece_scores(words, model))
    among = F.lit(math.log10(n + v + 1))
    new = F.lit(math.log10(v + 1)) + F.col("spelled")
    values = stored(spelling.select(
        "word", "rows", (F.col("seen") > 0).alias("known"), (F.log10(F.col("seen") + 1) - among).alias("base"),
        (F.when(F.col("seen") > 0, F.log10(F.col("seen") + F.pow(F.lit(10.0), new))).otherwise(new) - among)
        .alias("log")), "word_scores")
    # Only the end of a text carries its columns on; its other words travel light.
    scored = with_values(tokens.select("row", "word", "n"), values, ["word"], "rows").groupBy("row").agg(
        F.sum("n").alias("n_tokens"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), F.sum(F.col("n") * F.col("base")).alias("base_score"),
        F.sum(F.col("n") * F.col("log")).alias("score"))
    return (tokens.where(F.col("word") == END).select("row", "doc_id", "held_out").join(scored, "row")
            .drop("row"))


def read_pieces(folder: str | None = None) -> bytes:
    """The subword vocabulary of a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        return file.read()


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score of every document, learned from about six in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, source_dir, "documents"), read_pieces(), held_out)

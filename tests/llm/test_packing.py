import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from rows import documents
from strata.llm.packing import best_fit, pack_pieces, pack_with_ids, read_ranks, token_pieces

TEXTS = [(1, None), (2, ""), (3, "a  b   c\n\n\n d"), (4, "x" * 20_000), (5, " " * 5_000), (6, "<|endoftext|> it's<|endoftext|><|endoftext|>"),
         (7, "é\u3000b 😀  \n"), (8, "one two " * 3_000), (9, "w " * 1023), (None, "w"), (9, "w")]


def test_pieces_restore_the_ids_and_fill_sequences(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_pieces(token_pieces(documents(spark, TEXTS), read_ranks())).collect()
    for doc_id, text in TEXTS[:8]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == ids
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and len(ends) == -(-sum(r.length for r in rows) // 1024)


def test_ids_travel_as_short_numbers_and_come_back_whole(spark):
    docs = documents(spark, TEXTS)
    assert token_pieces(docs, read_ranks(), narrow=True).schema["ids"].dataType.elementType.simpleString() == "smallint"
    whole, packed = token_pieces(docs, read_ranks()), pack_with_ids(docs, read_ranks())
    assert packed.select(whole.columns).schema == whole.schema
    assert sorted(map(repr, packed.select(whole.columns).collect())) == sorted(map(repr, whole.collect()))
    assert max(max(r.ids) for r in packed.collect()) >= 2 ** 15


def test_best_fit_leaves_the_least_room():
    bins, offsets, used = best_fit(np.array([4, 6, 7, 3]), 10)
    assert used == 2 and bins[0] == bins[1] and bins[2] == bins[3]
    assert sorted(zip(bins, offsets)) == [(0, 0), (0, 7), (1, 0), (1, 6)]


def test_empty_table(spark):
    assert pack_pieces(token_pieces(documents(spark, []), read_ranks())).count() == 0

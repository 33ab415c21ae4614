import math
from collections import Counter

from rows import LOWER, documents, words
from pyspark.sql import functions as F
from strata.llm.likelihood import Pieces, read_pieces, score_texts, spelled

TEXTS = [(1, None), (2, ""), (3, "The cat\n the  DOG"), (4, "the the catalogue"), (5, "É ▁x 　y <s> |"), (6, "the cat sat"),
         (7, "x" * 3000), (8, "unseen zebra"), (9, " \t"), (3, "cat"), (3, "cat"), (None, "dog")]


def test_all_ways_to_spell_a_word_count():
    pieces = Pieces({b"": 0.1, b"a": 0.2, b"ab": 0.05}, {b"a": 0.1, b"b": 0.15, b"ab": 0.2, b"bab": 0.2})

    def total(rest, table=pieces.further):
        return sum(p * total(rest[len(part):]) for part, p in table.items() if rest.startswith(part)) if rest else 1.0

    logs = Pieces(*({part: math.log10(p) for part, p in table.items()} for table in pieces))
    for word in (b"a", b"ab", b"abab", b"aabbabab"):
        assert math.isclose(10 ** spelled(word, logs, 3), total(word, pieces.beginning))


def test_counts_and_base_score(spark):
    rows = score_texts(documents(spark, TEXTS), read_pieces(), F.col("doc_id") >= 8).collect()
    tokens = [(doc_id, [*words((text or "").translate(LOWER)), None]) for doc_id, text in TEXTS]
    seen = Counter(w for doc_id, found in tokens if (doc_id or 0) < 8 for w in found)
    n, v = sum(seen.values()), len(seen)
    expected = Counter((doc_id, (doc_id or 0) >= 8, len(found), sum(w in seen for w in found), n,
                        round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in found), 6)) for doc_id, found in tokens)
    assert Counter((*tuple(r)[:5], round(r.base_score, 6)) for r in rows) == expected
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)


def test_nothing_to_learn_from(spark):
    assert score_texts(documents(spark, []), read_pieces(), F.lit(False)).count() == 0
    rows = score_texts(documents(spark, TEXTS), read_pieces(), F.lit(True)).collect()
    assert len(rows) == len(TEXTS) and all(math.isfinite(r.score) and r.n_known == 0 for r in rows)


def test_likely_spelling_helps_on_unseen_words(spark):
    """Words made of frequent parts are likelier than equally long ones made of rare parts."""
    train = [(i, f"walking talking working {i}") for i in range(50)]
    rows = {r.doc_id: r for r in score_texts(documents(spark, train + [(100, "stalking"), (101, "qzxvjwkp")]), read_pieces(),
                                             F.col("doc_id") >= 100).collect()}
    assert rows[100].score > rows[101].score and rows[100].base_score == rows[101].base_score

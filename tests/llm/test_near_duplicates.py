import random

import pytest

from rows import LOWER, documents, words
from strata.llm.near_duplicates import keep_one_of_each, near_duplicates


def shingles(text, n):
    found = words((text or "").translate(LOWER))
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def expected(texts, n):
    """Components by comparing all pairs."""
    sets = {doc_id: shingles(text, n) for doc_id, text in texts}
    label = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {doc_id: low if own == high else own for doc_id, own in label.items()}
    return {doc_id: (len(sets[doc_id]), label[doc_id], label[doc_id] == doc_id) for doc_id in sets}


def corpus():
    """A group whose members resemble each other around the threshold, copies and odd texts."""
    draw = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "x " * 9000), (8, "X " * 50)]
    for doc_id in range(10, 70):
        changed = list(base)
        for place in draw.sample(range(120), draw.choice([0, 1, 3, 6, 9, 12])):
            changed[place] = f"v{draw.random()}"
        texts.append((doc_id, " ".join(changed)))
    return texts


@pytest.mark.parametrize("n", [2, 5])
def test_same_groups_as_all_pairs(spark, n):
    texts = corpus()
    rows = near_duplicates(documents(spark, texts), words_per_shingle=n).collect()
    assert {row.doc_id: tuple(row)[1:] for row in rows} == expected(texts, n)


def test_rows_without_id_and_repeated_rows(spark):
    docs = documents(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (3, None)])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["1", "3", "None"]


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    assert keep_one_of_each(documents(spark, [])).count() == 0

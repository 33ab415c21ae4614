from collections import Counter
from itertools import permutations

from rows import words
from strata.llm.filter_audit import audit_filters, failed_filters, with_labels

LONG = " ".join(f"w{i}" for i in range(250))
#: (doc_id, text, source)
DOCS = [(1, None, "a"), (2, "", "a"), (3, LONG, "a"), (4, LONG, "b"), (5, "x " * 300, "b"), (6, LONG + " #", None),
        (7, LONG + " " + "ABC " * 20, ""), (8, "x " * 300, "a"), (9, "É" * 100 + "AB", "a"), (9, LONG, "b"), (None, LONG, "b"),
        (10, LONG + " z", "b"), (10, LONG + " z", "b"), (None, "alone", "c"), (11, "a b\tB b " * 60, "c")]
#: (doc_id, quality, toxic)
LABELS = [(1, 1, 0), (3, 1, None), (4, 0, 1), (5, None, 1), (5, 1, 0), (10, 1, 1), (77, 1, 1)]


def failures(doc_id, text):
    found, text = words(text), text or ""
    ids = [i for i, other, _ in DOCS if (other or "") == text and i is not None]
    return {name for name, fails in {
        "A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
        "E": bool(ids) and doc_id != min(ids)}.items() if fails}


def expected():
    """Every order applied step by step to every part."""
    rows, shares = {}, Counter()
    good = {i for i, quality, _ in LABELS if quality == 1}
    toxic = {i for i, _, toxic in LABELS if toxic == 1}
    for part in {source or "" for _, _, source in DOCS}:
        docs = [(doc_id, failures(doc_id, text)) for doc_id, text, source in DOCS if (source or "") == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, start=1):
                removed = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                shares[part, name] += len(removed)
                rows[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in f for _, f in docs) - len(removed), sum(f == {name} for _, f in docs),
                    sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed)]
    return {key: (*counts, shares[key[0], key[1][key[2] - 1]]) for key, counts in rows.items()}


def tables(spark, docs):
    extra = [(*doc, "x", 1, 2, True) for doc in docs]
    docs = spark.createDataFrame(extra, "doc_id long, text string, source string, part string, failed int, own int, good boolean")
    return docs, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def test_audit_equals_filters_applied_one_by_one(spark):
    docs, labels = tables(spark, DOCS)
    rows = audit_filters(with_labels(failed_filters(docs), labels)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == expected()
    assert len(rows) == 4 * 120 * 5


def test_no_documents(spark):
    docs, labels = tables(spark, [])
    assert audit_filters(with_labels(failed_filters(docs), labels)).count() == 0

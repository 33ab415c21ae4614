import pytest

from rows import documents, words
from strata.llm.repeated_passages import remove_repeated_passages


def expected(texts, window):
    first, result = {}, {}
    for doc_id, text in sorted(texts):
        found = words(text)
        gone = set()
        for i in range(len(found) - window + 1):
            if first.setdefault(tuple(found[i:i + window]), (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + window))
        result[doc_id] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    return result


TEXTS = [(1, "a b c d e " * 10), (2, "x " * 24), (3, None), (4, " \n"), (5, "a b c d e " * 10), (6, " ".join(map(str, range(30)))),
         (7, "z " + " ".join(map(str, range(5, 26))) + " z"), (8, "y " * 3000 + " ".join(map(str, range(30)))), (9, "short")]


@pytest.mark.parametrize("window", [3, 20])
def test_same_as_comparing_all_windows(spark, window):
    rows = remove_repeated_passages(documents(spark, TEXTS), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected(TEXTS, window)
    assert all(sum(span.end - span.start for span in r.spans) == r.n_removed for r in rows)


def test_rows_without_id_stay_whole_and_empty_table(spark):
    text = " ".join(map(str, range(40)))
    rows = remove_repeated_passages(documents(spark, [(None, text), (1, text), (None, text)])).collect()
    assert [r.n_removed for r in rows] == [0, 0, 0]
    assert remove_repeated_passages(documents(spark, [])).count() == 0

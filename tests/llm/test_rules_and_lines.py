from collections import Counter

from rows import LOWER, documents, words
from strata.llm import quality
from strata.llm.line_duplicates import drop_frequent_lines
from strata.llm.quality import judge_quality, keep_good_documents

TEXTS = [(1, None), (2, ""), (3, "a b a b a b"), (4, "x x x x"), (5, "a b c a b c"), (6, "a\n\n a \nA\n" + "b\n" * 200 + " c \t"),
         (7, "#$ é& <b>\n\n<b>\n<b>"), (8, " ".join(map(str, range(20_000))))]
TEXTS += [(10 + i, f"one\n A\nz{i}\n" * (i + 1)) for i in range(10)]


def counts(text):
    found = words(text)
    runs = Counter(zip(found, found[1:], found[2:]))
    repeated = {k for i, run in enumerate(zip(found, found[1:], found[2:])) if runs[run] > 1 for k in (i, i + 1, i + 2)}
    full = [line for line in (text or "").split("\n") if words(line)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(full) - len(set(full)),
            len(repeated), len(found) < 50 or 100 * len(repeated) > 50 * len(found))


def test_counts_of_the_quality_rules(spark):
    rows = judge_quality(documents(spark, TEXTS)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {doc_id: counts(text) for doc_id, text in TEXTS}


def test_documents_of_furniture_go_but_copies_stay(spark):
    menu = "\n".join(" ".join(f"menu{i}{j}" for j in range(12)) for i in range(6))
    own = [(i, f"{menu}\n" + " ".join(f"w{i}x{j}" for j in range(4))) for i in range(40)]
    copies = [(100 + i, " ".join(f"c{j}" for j in range(80))) for i in range(60)]
    rich = [(200 + i, f"{menu}\n" + " ".join(f"v{i}x{j}" for j in range(200))) for i in range(5)]
    docs = documents(spark, own + copies + rich)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    # The first page of a host keeps the menu that it shares with later ones.
    assert {r.doc_id for r in kept.collect()} == {0} | {doc_id for doc_id, _ in copies + rich}


def test_only_documents_of_furniture_are_looked_up_in_a_list(spark, monkeypatch):
    menu = "\n".join(" ".join(f"menu{i}{j}" for j in range(12)) for i in range(6))
    docs = documents(spark, [(i, f"{menu}\nw{i}") for i in range(25)] + [(100 + i, f"short {i}") for i in range(30)])
    lists, stored_alone = [], quality.stored_alone
    monkeypatch.setattr(quality, "stored_alone", lambda *to: lists.append(stored_alone(*to)) or lists[-1])
    assert [r.doc_id for r in keep_good_documents(docs).collect()] == [0]
    assert [rejected.count() for rejected in lists] == [24]


def test_furniture_of_a_part_of_a_large_host(spark):
    menu = "\n".join(" ".join(f"menu{i}{j}" for j in range(12)) for i in range(6))
    own = [(i, f"{menu}\nw{i}") for i in range(25)]
    others = [(100 + i, " ".join(f"v{i}x{j}" for j in range(60))) for i in range(300)]
    assert {r.doc_id for r in keep_good_documents(documents(spark, own + others)).collect()} == {0} | {i for i, _ in others}


def expected_lines(texts, keep_first):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    found, first = Counter(), {}
    for doc_id, text in texts:
        split = [key(line) for line in (text or "").split("\n")]
        found.update(set(split) - {""})
        for i, line in enumerate(split):
            first.setdefault(line, (doc_id, i))
    result = {}
    for doc_id, text in texts:
        split = (text or "").split("\n")
        kept = [line for i, line in enumerate(split)
                if found[key(line)] < 10 or keep_first and first[key(line)] == (doc_id, i)]
        result[doc_id] = (len(split), len(split) - len(kept), "\n".join(kept))
    return result


def test_frequent_lines_go(spark):
    docs = documents(spark, TEXTS)
    for keep_first in (False, True):
        cleaned = drop_frequent_lines(docs, keep_first=keep_first)
        assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in cleaned.collect()} == expected_lines(TEXTS, keep_first)


def test_rows_without_id_and_empty_tables(spark):
    rows = drop_frequent_lines(documents(spark, [(None, f"same\n{i}") for i in range(12)])).collect()
    assert sorted(r.text for r in rows) == sorted(map(str, range(12)))
    none = documents(spark, [])
    assert drop_frequent_lines(none).count() == judge_quality(none).count() == keep_good_documents(none).count() == 0

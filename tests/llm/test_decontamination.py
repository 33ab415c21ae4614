from rows import documents
from strata.llm import decontamination
from strata.llm.decontamination import leaked_items, without_leaks

ITEM = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(1, ITEM), (2, None), (3, " "), (4, "tiny item"), (5, "r " * 30)]
TEXTS = [(1, f"x {ITEM.upper()} y"), (2, "seven eight nine ten eleven twelve and one two three four five six"),
         (3, "one two three four nine ten eleven"), (4, "one two three four five six"), (5, None), (6, ""),
         (7, "a tiny item here"), (8, "r " * 2_000), (None, ITEM), (9, "q " * 20_000)]


def benchmark(spark, items=ITEMS):
    return spark.createDataFrame([(*item, 0) for item in items], "item_id long, text string, doc_id int")


def test_finds_whole_and_reordered_items_only(spark):
    rows = leaked_items(documents(spark, TEXTS), benchmark(spark)).collect()
    assert {(r.doc_id, r.item_id, r.covered_words) for r in rows} == {
        (1, 1, 12), (2, 1, 12), (None, 1, 12), (8, 5, 30)}
    assert [tuple(t) for t in next(r for r in rows if r.doc_id == 2).tiles] == [(0, 7, 6), (6, 0, 6)]


def test_blocks_of_the_benchmark_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 40)
    docs = documents(spark, TEXTS)
    clean = without_leaks(docs, benchmark(spark))
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6, 7, 9]


def test_empty_tables(spark):
    assert leaked_items(documents(spark, []), benchmark(spark)).count() == 0
    assert leaked_items(documents(spark, TEXTS), benchmark(spark, [])).count() == 0
    assert without_leaks(documents(spark, TEXTS), benchmark(spark, [])).count() == len(TEXTS)

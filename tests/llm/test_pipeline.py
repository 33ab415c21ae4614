import random

import corpus_pipeline
from strata.llm.tables import read_table


def test_stages_keep_clean_documents_and_columns(spark, scratch_dir):
    draw = random.Random(1)
    item = " ".join(f"q{i}" for i in range(30))
    clean = [" ".join(f"w{draw.randint(0, 5000)}" for _ in range(100)) for _ in range(20)]
    texts = [*clean, clean[0], clean[1] + " end", "too short", None, " ".join(f"b{i}" for i in range(60)) + " " + item]
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{scratch_dir}/documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = read_table(spark, scratch_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, scratch_dir)
        assert result.schema.simpleString() == docs.schema.simpleString()
        docs = result
    assert sorted(r.doc_id for r in docs.collect()) == list(range(20))
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.collect()} == set(range(20))


def test_one_of_many_near_copies_is_left_and_no_stub(spark, scratch_dir):
    """Made-up articles: one with 25 near copies, one with 12 exact ones, and two that share an id."""
    def article(name, n=8):
        return [" ".join(f"{name}{i}x{j}" for j in range(12)) for i in range(n)]

    near = [(i, "\n".join([*article("a", 20), f"note {i}"])) for i in range(25)]
    exact = [(100 + i, "\n".join(article("b"))) for i in range(12)]
    shared = [(200, "\n".join(article("c"))), (200, "\n".join(article("d"))), (201, "\n".join([*article("c"), "end"]))]
    rows = [(i, text, "en", "s", len(text)) for i, text in near + exact + shared]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{scratch_dir}/documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = read_table(spark, scratch_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
    left = [(r.doc_id, r.text[0]) for r in docs.collect()]
    assert sorted(name for _, name in left) == ["a", "b", "c", "d"] and (200, "d") in left
    assert all(len(r.text.split()) >= 50 for r in docs.collect())

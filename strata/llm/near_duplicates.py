"""Near-duplicate documents by min-max hashing of word shingles, confirmed on whole sets.

Every document keeps both the least and the greatest value of its shingles under each
random permutation, so one evaluation gives two signature values. Bands of values put
documents that probably resemble each other into common buckets. Links are then confirmed
on the full shingle sets, and documents are grouped by the links.

Buckets may hold thousands of copies, so pairs within a bucket are never listed. Each
document is first compared with one leader of its buckets, a few times with other leaders,
which joins nearly every group. What is left are documents whose bucket still holds several
groups. For them an exact filter follows: sets of similarity t share at least one of their
rarest ``n - ceil(t * n) + 1`` shingles, and those from different groups that do are
compared in blocks. No bucket is capped and no member is skipped.

Two documents at the threshold of 0.8 miss each other in all 44 bands of 6 values with a
chance of (1 - 0.8**6)**44, about 2 in a million; more similar ones, far less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import as_rows, columns_of, read_table, stored, stored_alone
from strata.llm.words import Words, as_long, lists_of, mixed, sequences, slices, words_of

BANDS = 44
BAND_VALUES = 6
LEADER_PASSES = 2
LEADERS_EACH = 4
#: Sets compared with as many others in one task.
BLOCK_SETS = 1000


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Words:
    """Distinct shingle hashes of each text, ascending, of lower-cased (A-Z) words.

    A text with fewer words than a shingle has its whole word sequence as its only
    shingle; one without words has none.
    """
    words = words_of(texts, lower=True)
    runs = sequences(words, words_per_shingle)
    sizes = np.diff(words.bounds)
    short = {i: words.hashes[words.bounds[i]:words.bounds[i + 1]]
             for i in np.flatnonzero((sizes > 0) & (sizes < words_per_shingle))}
    sets = []
    for i in range(len(sizes)):
        if i in short:
            sets.append(sequences(Words(short[i], np.array([0, sizes[i]])), int(sizes[i])).hashes)
        else:
            sets.append(np.unique(runs.hashes[runs.bounds[i]:runs.bounds[i + 1]]))
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64)
    return Words(np.concatenate(sets) if sets else np.zeros(0, np.uint64), bounds)


def min_max_bands(sets: Words) -> np.ndarray:
    """``BANDS`` bucket keys for each non-empty set, one row per set."""
    draws = np.random.default_rng(7)
    permutations = BANDS * BAND_VALUES // 2
    factors = draws.integers(0, 1 << 31, permutations, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draws.integers(0, 1 << 32, permutations, dtype=np.uint32)
    starts = sets.bounds[:-1][np.diff(sets.bounds) > 0]
    keys = np.zeros((BANDS, len(starts)), dtype=np.uint64)
    if not len(starts):
        return keys.T
    values = (sets.hashes >> np.uint64(32)).astype(np.uint32)
    placed = np.empty_like(values)
    signature = np.empty((2 * permutations, len(starts)), dtype=np.uint64)
    for i in range(permutations):
        np.multiply(values, factors[i], out=placed)
        placed += shifts[i]
        signature[i] = np.minimum.reduceat(placed, starts)
        signature[permutations + i] = np.maximum.reduceat(placed, starts)
    for band in range(BANDS):
        key = np.full(len(starts), band + 1, dtype=np.uint64)
        for value in signature[band * BAND_VALUES:(band + 1) * BAND_VALUES]:
            key = mixed(key + value)
        keys[band] = key
    return keys.T


def _signatures(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words_per_shingle)
            sizes = np.diff(sets.bounds)
            sums = np.zeros((2, len(sizes) + 1), dtype=np.uint64)
            for k, values in enumerate((sets.hashes, mixed(sets.hashes + np.uint64(1)))):
                total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
                sums[k, :-1] = total[sets.bounds[1:]] - total[sets.bounds[:-1]]
            bands = min_max_bands(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes.astype(np.int64)),
                 as_long(sums[0, :-1].copy()), as_long(sums[1, :-1].copy()),
                 lists_of(as_long(np.ascontiguousarray(bands).reshape(-1)),
                          np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _sets_of(docs: DataFrame, wanted: DataFrame, words_per_shingle: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words_per_shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), lists_of(as_long(sets.hashes), sets.bounds)],
                names=["node", "shingles"])

    texts = docs.select("doc_id", "text").join(wanted.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
    return texts.mapInArrow(collect, "node long, shingles array<long>").where(F.size("shingles") > 0)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sets have the wanted share of their union in common."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
            .withColumn("common", F.size(F.array_intersect("of_a", "of_b"))))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return both.where(F.col("common") * 100 >= union * percent).select("a", "b")


def _could_link(n: str, m: str, percent: int):
    """Sets whose sizes differ by more than the threshold can't reach it."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _labelled(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    if groups is None:
        return members.withColumn("label", F.col("node"))
    return (members.join(groups, "node", "left")
            .withColumn("label", F.coalesce("component", "node")).drop("component"))


def _pairs_with_leaders(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """For each node the leaders, of other groups, that lead the most of its buckets.

    Whoever comes first in an order of all nodes leads a bucket, so similar documents meet
    the same leader in many of their buckets. Each turn has another order.
    """
    order = F.xxhash64(F.lit(turn), "node")
    leaders = (members.groupBy("bucket")
               .agg(F.min(F.struct(order.alias("at"), "node", "label", "size")).alias("leader"),
                    F.min("label").alias("low"), F.max("label").alias("high"))
               .where("low < high").select("bucket", "leader"))
    met = (members.join(leaders, "bucket")
           .where((F.col("label") != F.col("leader.label")) & _could_link("size", "leader.size", percent))
           .groupBy(F.col("node").alias("a"), F.col("leader.node").alias("b")).agg(F.count(F.lit(1)).alias("times")))
    most = F.sort_array(F.collect_list(F.struct("times", "b")), asc=False)
    return (met.groupBy("a").agg(F.slice(most, 1, LEADERS_EACH).alias("met"))
            .select("a", F.explode("met.b").alias("b")))


def _links_left(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups whose sets share one of their rarest shingles, as every link must."""
    mixed_buckets = (members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                     .where("low < high").select("bucket"))
    open_nodes = members.join(mixed_buckets, "bucket", "left_semi").select("node", "label", "size").distinct()
    members_of = open_nodes.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    shingles = (sets.join(open_nodes.select("node"), "node", "left_semi")
                .select("node", F.explode("shingles").alias("shingle")))
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("found")).where("found > 1")
    # Shingles of one document only come first in the order; they take places of the prefix
    # but pair with nothing, so only their number matters.
    ranked = (shingles.join(shared, "shingle").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("found", "shingle"))).alias("ranked")))
    prefix = (F.col("size") - F.ceil(F.col("size") * percent / 100.0 - 1e-9) + 1
              - (F.col("size") - F.size("ranked"))).cast("int")
    keys = (ranked.join(open_nodes, "node").join(members_of, "label").where(prefix > 0)
            .select("node", "label", "size", "group_size",
                    F.explode(F.slice("ranked", F.lit(1), prefix)).alias("key"))
            .withColumn("key", F.col("key.shingle")))
    keys = stored(keys, "rare_shingles")
    # Whoever shares a rare shingle meets under the name of that shingle's largest group. The
    # members of that group need no comparison with each other, only those of other groups.
    families = (keys.groupBy("key").agg(F.max(F.struct("group_size", "label")).alias("most"),
                                        F.min("label").alias("low"), F.max("label").alias("high"))
                .where("low < high").select("key", F.col("most.label").alias("family")))
    met = keys.join(families, "key").select("family", "node", "label").distinct()
    sizes = met.groupBy("family").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"),
        F.ceil(F.count_if(F.col("label") != F.col("family")) / BLOCK_SETS).cast("int").alias("other_blocks"))
    met = stored(met.join(sizes, "family").join(sets, "node"), "families")

    def block(blocks: str):
        return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")

    def every(blocks: str):
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    others = (met.where("label != family")
              .withColumn("other", block("other_blocks")).withColumn("all", every("blocks")))
    everyone = met.withColumn("all", block("blocks")).withColumn("other", every("other_blocks"))
    columns = ["family", "other", "all", "node", "label", "shingles"]
    return (others.select(*columns).groupBy("family", "other", "all")
            .cogroup(everyone.select(*columns).groupBy("family", "other", "all"))
            .applyInArrow(lambda few, all_: _links_between(few, all_, percent), "a long, b long"))


def _links_between(few: pa.Table, everyone: pa.Table, percent: int) -> pa.Table:
    """Links of ``few`` sets to sets of other groups, one for each set and group."""
    found = []
    if few.num_rows and everyone.num_rows:
        nodes, labels = few["node"].to_numpy(), few["label"].to_numpy()
        lists = few["shingles"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy()
        order = np.argsort(values, kind="stable")
        values, owners = values[order], np.repeat(np.arange(len(nodes)), sizes)[order]
        done = set()
        for node, label, shingles in zip(everyone["node"].to_pylist(), everyone["label"].to_pylist(),
                                         everyone["shingles"]):
            own = shingles.values.to_numpy()
            starts, ends = np.searchsorted(values, own), np.searchsorted(values, own, "right")
            counts = ends - starts
            steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            common = np.bincount(owners[np.repeat(starts, counts) + steps], minlength=len(nodes))
            linked = (common * 100 >= (sizes + len(own) - common) * percent) & (labels != label)
            for i in np.flatnonzero(linked):
                if (i, label) not in done:
                    done.add((i, label))
                    found.append((int(nodes[i]), node))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                     "b": pa.array([b for _, b in found], pa.int64())})


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs(doc_id, text)`` by resemblance of their whole texts.

    Two documents are linked if their distinct shingles have at least ``percent`` per cent
    of their union in common. Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the least ``doc_id`` reachable over links) and ``kept``
    (``doc_id = component_id``). A null, empty or blank text has no shingles and is linked
    with nothing. A row without ``doc_id`` is kept, with a null component. Rows that repeat
    a ``doc_id`` are judged each by its text. Other columns are ignored.
    """
    signed = stored(_signatures(docs, words_per_shingle), "signatures")
    named = signed.where("doc_id is not null and n_shingles > 0")
    # Equal sets count once from here on, however many copies there are.
    distinct_sets = (named.groupBy("set_a", "set_b")
                     .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"),
                          F.first("bands").alias("bands")))
    buckets = distinct_sets.select("node", "size", F.explode("bands").alias("bucket"))
    crowded = (buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
               .where("low < high").select("bucket"))
    members = stored(buckets.join(crowded, "bucket"), "buckets")
    # Stored first, so that Spark knows the size of this list, and a short one needs no shuffle of texts.
    wanted = stored(members.select("node").distinct(), "bucket_nodes")
    sets = stored(_sets_of(docs, wanted, words_per_shingle), "shingle_sets")

    links, groups = None, None
    for turn in range(LEADER_PASSES + 1):
        labelled = _labelled(members, groups)
        found = (_confirmed(_pairs_with_leaders(labelled, turn, percent), sets, percent)
                 if turn < LEADER_PASSES else _links_left(stored(labelled, "labelled"), sets, percent))
        links = found if links is None else found.unionByName(
            groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = connected_components(links)

    same_set = (named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
                .join(groups, "node", "left")
                .select("set_a", "set_b", F.coalesce("component", "node").alias("found_id")))
    component = F.when(F.col("n_shingles") > 0, F.col("found_id")).otherwise(F.col("doc_id"))
    return (signed.drop("bands").join(same_set, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """``doc`` and ``node``: the ``doc_id``, or a number of its own for a text whose ``doc_id`` another has.

    Of several texts with one ``doc_id``, the one with the least hash keeps it.
    """
    rows = as_rows(docs).withColumn("text_key", F.xxhash64(F.coalesce("doc.text", F.lit(""))))
    shared = (rows.groupBy(F.col("doc.doc_id").alias("shared_id")).agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
              .where("shared_id is not null and low < high").select("shared_id", "low"))
    own = F.xxhash64("doc.doc_id", "text_key").bitwiseAND((1 << 62) - 1) + (1 << 62)
    return (rows.join(stored(shared, "shared_ids"), F.col("doc.doc_id") == F.col("shared_id"), "left")
            .select("doc", F.when(F.col("text_key") != F.col("low"), own).otherwise(F.col("doc.doc_id")).alias("node")))


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, with all its columns, less all but the first document of each group.

    The first is the one with the least ``doc_id``. Different texts may share a ``doc_id``; they
    are judged each for itself, and come last. Rows equal in ``doc_id`` and text are copies too,
    and one of them stays; rows without ``doc_id`` or without words all stay.
    """
    rows = _with_own_ids(docs)
    texts = rows.select(F.col("node").alias("doc_id"), F.col("doc.text").alias("text"))
    judged = stored_alone(lambda: near_duplicates(texts, words_per_shingle, percent)
                          .where("doc_id is not null and n_shingles > 0"), "judged")
    gone = stored(judged.where(~F.col("kept")).select(F.col("doc_id").alias("node")).distinct(), "duplicates")
    left = rows.join(gone, "node", "left_anti")
    repeated = stored(judged.where("kept").groupBy(F.col("doc_id").alias("again")).agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("again"), "repeated_rows")
    if repeated.isEmpty():
        return left.select(columns_of(docs))
    marked = left.join(repeated, F.col("node") == F.col("again"), "left")
    once = marked.where("again is not null").dropDuplicates(["node"])
    return marked.where("again is null").unionByName(once).select(columns_of(docs))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of two words."""
    return near_duplicates(read_table(spark, source_dir, "documents"), words_per_shingle=2)

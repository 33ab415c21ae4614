"""Personal data in texts: strict formats, and looser candidates that boosted trees accept.

Strict patterns and their checks give the base spans. Looser patterns propose further spans:
numbers without the usual marks, and disguised mail addresses. Gradient-boosted trees score
those by format and context. They learn from the corpus: base spans, disguised or without
their mark, are the positive examples. Negative ones fail a check of format, belong to another
kind, or look like no base span. Candidates that look like base spans but lack the mark are no
examples of either, as they may be real. For each kind, a threshold set on held-out examples
decides how high a score must be. All of it runs as DataFrame functions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored

KINDS = ("email", "ip", "card", "phone")
#: Where a run of characters starts at most once, longer texts cost no more per character. The
#: possessive quantifiers (++) find the same matches, as what follows can't start within.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])(?=(?:[0-9][\x20-]?){12})[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text without this has no match of the kind.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

CANDIDATES = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?:\x20?@\x20?|\x20?[(\[]at[)\]]\x20?)[a-z0-9-]++"
             r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[a-z0-9-]++)++",
    "phone": r"(?<![0-9])(?:\([0-9]{1,5}\)[\x20.-]?)?[0-9]++(?:[\x20().-]{1,2}[0-9]++)*+",
}
CANDIDATE_DIGITS = 9
MAX_PHONE_DIGITS = 15
#: What disguised addresses have for "@" and for ".".
DISGUISES = ((" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", "."), (" (at) ", "."))
#: How a disguised address ends.
DOMAIN_END = r"[^A-Za-z0-9-][A-Za-z]{2,}$"
#: A number looks like a phone number if so many of its shape, with or without a cue, are marked as such.
MARKED_SHARE = 0.2
CONTEXT_CHARS = 24
CUES = r"(?i)tel|phone|call|fax|mobile|mail|contact|card|visa|account"

MIN_EXAMPLES = 50
PRECISION = 0.95
FEATURES = ("chars", "digits", "groups", "longest_group", "brackets", "dots", "letters", "cue", "after_letter")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_valid(kind: str) -> Callable[[Column], Column]:
    """The check that a match of a kind must pass."""
    def digits(span: Column) -> Column:
        return _digits(span["found"])

    return {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["found"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        "card": lambda span: F.length(digits(span)).between(12, 19) & F.call_function("luhn_check", digits(span)),
        "phone": lambda span: F.length(digits(span)).between(9, MAX_PHONE_DIGITS),
    }[kind]


def _spans(text: Column, kind: str, pattern: str, needs: str | None) -> Column:
    """All matches with their places: what lies between the matches tells where they start."""
    some = F.contains(text, F.lit(needs)) if needs else F.lit(True)
    matches = F.when(some, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    parts = F.when(F.size(matches) > 0, F.arrays_zip(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)).alias("gap"), matches.alias("found")))
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.length(part["found"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        part["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.coalesce(F.aggregate(parts, start, add, lambda done: done["spans"]), start["spans"])


def _scanned(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, the base spans and the candidates, with some text before each."""
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[F.filter(_spans(text, kind, PATTERNS[kind], NEEDS.get(kind)), _is_valid(kind)) for kind in KINDS])
    loose = F.concat(
        F.when(F.contains(text, F.lit("@")) | text.rlike(r"(?i)[(\[]at[)\]]"),
               _spans(text, "email", CANDIDATES["email"], None)).otherwise(F.array()),
        F.filter(_spans(text, "phone", CANDIDATES["phone"], None),
                 lambda s: F.length(_digits(s["found"])) >= CANDIDATE_DIGITS))
    before = F.transform(loose, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["found"].alias("found"),
        F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                    F.least(s["start"], F.lit(CONTEXT_CHARS))).alias("before")))
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.transform(F.array_sort(base), lambda s: s.dropFields("found")).alias("base"),
                       before.alias("candidates"))


def _disguised(address: Column) -> Column:
    """A mail address in one of the usual disguises, chosen by its hash."""
    forms = [F.replace(F.replace(address, F.lit("."), F.lit(dot)), F.lit("@"), F.lit(at)) for at, dot in DISGUISES]
    return F.get(F.array(*forms), F.pmod(F.xxhash64(address), F.lit(len(forms))).cast("int"))


def _with_features(scanned: DataFrame) -> DataFrame:
    """One row per candidate; ``free`` if it touches no base span.

    ``label`` is 1 for a base span, 0 for what can't be one of the kind, and else null.
    """
    rows = scanned.select("row", "base", F.explode("candidates").alias("c")).select("row", "base", "c.*")
    groups = F.regexp_extract_all("found", F.lit("[0-9]+"), F.lit(0))
    touches = F.exists("base", lambda b: (b["start"] < F.col("end")) & (F.col("start") < b["end"]))
    # The mark before a number is no part of a candidate, as it would give the label away.
    same = F.exists("base", lambda b: (F.col("start") - b["start"]).between(0, 1) & (b["end"] == F.col("end")))
    is_email = F.col("kind") == KINDS.index("email")
    rows = rows.withColumn("same", same).withColumn("free", ~touches)
    rows = rows.withColumn("found", F.when(F.col("same") & is_email, _disguised(F.col("found"))).otherwise(F.col("found")))
    fails = F.when(is_email, F.col("free") & ~F.col("found").rlike(DOMAIN_END)).otherwise(
        ~F.col("free") | (F.length(_digits(F.col("found"))) > MAX_PHONE_DIGITS))
    label = F.when(F.col("same"), 1.0).when(fails, 0.0)
    shape = F.when(~is_email, F.xxhash64(F.translate("found", "0123456789", "9" * 10)))
    values = {
        "chars": F.length("found"), "digits": F.length(_digits(F.col("found"))), "groups": F.size(groups),
        "longest_group": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "brackets": F.regexp_count("found", F.lit(r"[()\[\]]")), "dots": F.regexp_count("found", F.lit(r"\.")),
        "letters": F.regexp_count("found", F.lit("[A-Za-z]")), "cue": F.col("before").rlike(CUES),
        "after_letter": F.col("before").rlike(r"\p{L}$"),
    }
    return rows.select("row", "kind", "start", "end", label.alias("label"), "free", shape.alias("shape"),
                       *[value.cast("double").alias(name) for name, value in values.items()])


def _accepted(candidates: DataFrame) -> DataFrame | None:
    """Candidates apart from all base spans that score above the calibrated threshold.

    All candidates of the corpus count for what is common, for the trees and for the thresholds.
    """
    shapes = candidates.where("shape is not null").groupBy("shape", "cue").agg(
        (F.count(F.when(F.col("label") == 1, 1)) < MARKED_SHARE * F.count(F.lit(1))).alias("unlike"))
    known = stored(candidates.join(shapes, ["shape", "cue"], "left")
                   .withColumn("label", F.coalesce("label", F.when(F.col("unlike"), 0.0))).where("label is not null"), "examples")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < MIN_EXAMPLES:
        return None  # too little to learn from: the base spans stand alone
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    held_out = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(4)) == 0
    model = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, seed=7).fit(assembler.transform(known.where(~held_out)))

    def scored(rows: DataFrame) -> DataFrame:
        return (model.transform(assembler.transform(rows))
                .withColumn("score", F.round(vector_to_array("probability")[1], 2)))

    # At most 101 scores a kind: the lowest one from which on enough of the held-out examples are right.
    steps = scored(known.where(held_out)).groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    thresholds, right, total = {}, Counter(), Counter()
    for step in sorted(steps.collect(), key=lambda s: -s["score"]):
        kind = step["kind"]
        right[kind] += step["right"]
        total[kind] += step["all"]
        if right[kind] >= PRECISION * total[kind]:
            thresholds[kind] = step["score"]
    if not thresholds:
        return None
    enough = F.lit(False)
    for kind, threshold in thresholds.items():
        enough = enough | (F.col("kind") == kind) & (F.col("score") >= threshold)
    return scored(candidates.where("free and label is null")).where(enough).select("row", "kind", "start", "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and all ``spans`` of personal data in each of ``docs(doc_id, text)``.

    Spans are ``(start, kind, end)`` in characters, the end exclusive, by start and kind; ``kind``
    counts in :data:`KINDS`. Base spans always stay. A null or empty text has none. Repeated
    rows are judged each on its own, and other columns are ignored.
    """
    scanned = stored(_scanned(docs), "scanned_texts")
    accepted = _accepted(stored(_with_features(scanned), "candidates"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    if accepted is None:
        return scanned.select("doc_id", "base", F.col("base").alias("spans"))
    more = accepted.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    return (scanned.drop("candidates").join(stored(more, "accepted"), "row", "left")
            .select("doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", none))).alias("spans")))


def _as_text(spans: str) -> Column:
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and places of the personal data in every document; ``n_spans`` counts all kinds and added spans."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_as_text("base"), 256).alias("base_sha256"),
                        _as_text("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))

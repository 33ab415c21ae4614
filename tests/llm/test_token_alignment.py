import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from rows import documents
from strata.llm.likelihood import read_pieces
from strata.llm.packing import read_ranks
from strata.llm.token_alignment import aligned_tokens, id_map, link_sums, pair_counts, vocabularies
from strata.llm.tables import stored

TEXTS = [(1, None), (2, ""), (3, "The cat sat on the mat."), (4, "the catalogue  of\n\n things\t"), (5, "É ▁x 　y <s> |"),
         (6, "été 😀 naïve façade"), (7, "x" * 3000), (8, "<|endoftext|> </s> <0x41>"), (9, " \t"), (3, "aaaa aaa aaaaa"),
         (3, "aaaa aaa aaaaa"), (None, "the cat's cat"), (10, "word " * 5000), (11, " the cat")]


def tokens(text):
    """Ids and byte ranges of both tokenizers, by their own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    known, found = vocabularies(read_ranks(), read_pieces()), []
    for side, ids in zip(known, (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text))):
        at, spans = 0, []
        for i in ids:
            spans.append((i, at, at + len(side[i])))
            at += len(side[i])
        found.append(spans)
        if b"".join(side[i] for i in ids) != b" " + text.encode():
            return [], []
    return found


def expected():
    aligned = [(doc_id, *(tokens(text) if text else ([], []))) for doc_id, text in TEXTS]
    links = [Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e) if len(a) < 4000 else
             Counter((i, j) for (i, s, e), (j, t, f) in zip(a, b) if s < f and t < e) for _, a, b in aligned]
    texts = Counter(pair for found in links for pair in found)
    best = {}
    for (a, _), n in texts.items():
        best[a] = max(n, best.get(a, 0))
    rows = Counter()
    for (doc_id, a, b), found in zip(aligned, links):
        groups, ends = [], sorted({e for _, _, e in a} & {e for _, _, e in b})
        for start, end in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
                          if len(a) < 4000 else None)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups and groups[0] else ""
        rows[doc_id, len(a), len(b), len(ends), sum(found.values()), sum(n for p, n in found.items() if texts[p] == best[p[0]]),
             sum(n * texts[p] for p, n in found.items()), digest if len(a) < 4000 else "long"] += 1
    return rows, {(a, b, n, n == best[a]) for (a, b), n in texts.items()}


def test_alignment_equals_overlaps_of_all_tokens(spark):
    ranks, pieces = read_ranks(), read_pieces()
    aligned = stored(aligned_tokens(documents(spark, TEXTS), ranks, pieces), "test")
    counts = pair_counts(aligned, len(vocabularies(ranks, pieces).first))
    rows, pairs = expected()
    found = aligned.join(link_sums(aligned, counts), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert Counter((*tuple(r)[:7], r.groups_sha256 if r.n_a < 4000 else "long") for r in found) == rows
    assert {tuple(r) for r in id_map(counts, vocabularies(ranks, pieces).same_bytes(), spark).collect()} == pairs


def test_no_documents(spark):
    ranks, pieces = read_ranks(), read_pieces()
    aligned = stored(aligned_tokens(documents(spark, []), ranks, pieces), "test")
    counts = pair_counts(aligned, len(vocabularies(ranks, pieces).first))
    assert link_sums(aligned, counts).count() == 0

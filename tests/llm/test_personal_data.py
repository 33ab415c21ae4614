import random
import re

from rows import documents
from strata.llm.personal_data import KINDS, find_personal_data

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
#: Personal data made up for the test.
TEXTS = [None, "", "a@b.c@d.e a@b-c.d_x@y.z. q@w", "😀é a@b.cc 1.2.3.4.5.6.7.8 256.1.1.1 007.0.0.0",
         "4111 1111 1111 1111 4111-1111-1111-1111", "+1 (243) 555-5526 +1 2 +123456789.", "1" * 9_000 + " " + "a" * 9_000 + "@",
         "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1 x 41111111 11111111", "..@@a..b@c..d", "1-" * 5_000, "+" * 500 + "1 " * 4_000]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def expected(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == 0 or kind == 1 and max(map(int, match[0].split("."))) <= 255
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_base_spans(spark):
    rows = find_personal_data(documents(spark, [*enumerate(TEXTS), (None, "a@b.c"), (1, "a@b.c")])).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        if row.doc_id not in (None, 1):
            assert [tuple(s) for s in row.base] == expected(TEXTS[row.doc_id]), TEXTS[row.doc_id][:50]
    assert find_personal_data(documents(spark, [])).count() == 0


def test_learns_to_accept_numbers_without_their_usual_mark(spark):
    """Phone numbers of the usual shape count even where the plus sign is missing; prices don't."""
    draw = random.Random(5)
    texts = []
    for i in range(600):
        number = f"{draw.randint(10, 99)} ({draw.randint(100, 999)}) 555-{draw.randint(1000, 9999)}"
        texts.append((i, f"call +{number} now" if i % 40 else f"call {number} now"))
        texts.append((1000 + i, f"sum {draw.randint(10**10, 10**11)} paid"))
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    assert all(r.spans[:len(r.base)] == r.base for r in rows.values())
    assert sum(len(rows[i].spans) for i in range(0, 600, 40)) >= 13
    assert sum(len(rows[1000 + i].spans) - len(rows[1000 + i].base) for i in range(600)) <= 6
    assert KINDS[rows[0].spans[0].kind] == "phone"


def test_finds_common_unmarked_numbers_and_disguised_addresses(spark):
    """Half of the phone numbers lack the plus sign, and some addresses are disguised; all are made up for the test."""
    draw = random.Random(6)
    texts = []
    for i in range(300):
        number = f"{draw.randint(10, 99)} ({draw.randint(100, 999)}) 555-{draw.randint(1000, 9999)}"
        texts.append((i, f"call +{number} now" if i % 2 else f"call {number} now"))
        texts.append((1000 + i, f"sum {draw.randint(10**10, 10**11)} paid"))
        name = "".join(draw.choices("abcdefgh", k=6))
        texts.append((2000 + i, f"write to {name}@{name}.example.org" if i % 10 else f"write to {name} (at) {name} (dot) org"))
        texts.append((3000 + i, f"bought {i} @ {i}.50 each"))
    more = {r.doc_id: len(r.spans) - len(r.base) for r in find_personal_data(documents(spark, texts)).collect()}
    assert sum(more[i] for i in range(0, 300, 2)) >= 140
    assert sum(more[2000 + i] for i in range(0, 300, 10)) >= 27
    assert sum(more[1000 + i] + more[3000 + i] for i in range(300)) <= 6


def test_rare_examples_in_a_large_corpus_count(spark):
    """60 marked phone numbers among 40,000 prices are enough to learn from; all are made up for the test."""
    draw = random.Random(7)
    phones = [f"{draw.randint(10, 99)} ({draw.randint(100, 999)}) 555-{draw.randint(1000, 9999)}" for _ in range(70)]
    texts = [(i, f"call {'+' * (i < 60)}{phone} now") for i, phone in enumerate(phones)]
    texts += [(1000 + i, " paid, ".join(str(draw.randint(10**10, 10**11 - 1)) for _ in range(100))) for i in range(400)]
    more = {r.doc_id: len(r.spans) - len(r.base) for r in find_personal_data(documents(spark, texts)).collect()}
    assert sum(more[i] for i in range(60, 70)) >= 9
    assert sum(more[1000 + i] for i in range(400)) == 0

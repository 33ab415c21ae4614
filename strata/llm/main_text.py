"""Main text of web pages, by consensus of each host's pages on where it stands.

Pages of a host share templates. Every page first votes for the container that holds its text
outside of menus, adverts and the like: the article or main element if nearly all text is
there, else the smallest container with all of it. Containers are named by their path of tags
and classes, without numbers, so the same place has the same name on all pages. The path with
most votes then tells for the whole host where to read the text.

Words like "sidebar" in a class mark surroundings, but also layouts that hold the whole text.
So pages vote on marked elements too, by how much of their text those hold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored
from strata.llm.words import slices

#: Share of a page's text that its article or main element holds.
MAIN_SHARE = 0.85
#: A marked element with less of a page's text than this is never its main text.
MARKED_SHARE = 0.25

CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
#: Elements that run on within a line; all others end a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label
    mark q s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold an article whole, and those that no word in a class can mark.
WHOLE = frozenset("article main".split())
UNMARKED = WHOLE | {"html", "body"}
NOT_TEXT = frozenset("nav footer aside menu dialog button object audio video canvas".split())
#: Words that mark what surrounds the text, if a class, id or role ends with one of them.
SURROUNDINGS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies discussion footer header hidden masthead menu nav navbar navigation newsletter
    notice popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split())
#: A name may also start with such a word if it ends with one of these, as in ``comment-list``.
GROUPINGS = frozenset("area bar block box buttons container form group inner item items links list panel section wrap wrapper".split())
#: Words that stand for the article itself, as in ``entry-header``, which holds its headline.
OWN = frozenset("article entry post story".split())

_WHOLE_ELEMENT = r"""<!--.*?(?:-->|\Z)
      | <(script|style|noscript|template|textarea|title|svg|iframe|select|math)\b.*?(?:</\1\s*>|\Z)"""
#: A tag with an unclosed quote runs to the end of the page, where its last group is empty.
_TAG = re.compile(_WHOLE_ELEMENT + r"""
      | <(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(>|\Z)
      | <[!?/][^>]*(>|\Z)""", re.S | re.I | re.X)
#: Reads the rest of a page with an unclosed quote: there, no tag runs on over the next one.
_SHORT_TAG = re.compile(_WHOLE_ELEMENT + r"""
      | <(/?)([a-z][a-z0-9:-]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>
      | <[!?/a-z][^<>]*>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LETTERS = re.compile(r"[a-z]+")


def surroundings_in(names: str, in_article: bool) -> bool:
    """Whether one of some class names, ids or roles in lower case marks what surrounds the text.

    The headers of an article and a section of discussion within it are its text.
    """
    for name in names.split():
        parts = [part for part in _LETTERS.findall(name) if len(part) > 1]
        word = parts[0] if len(parts) > 1 and parts[-1] in GROUPINGS else parts[-1] if parts else ""
        own = word == "header" and (in_article or not OWN.isdisjoint(parts)) or word == "discussion" and in_article
        if word in SURROUNDINGS and not own:
            return True
    return False


def tags(html: str) -> Iterator[re.Match]:
    """Comments, tags and whole elements without text of a page, in time that grows with its length."""
    for tag in _TAG.finditer(html):
        if tag[5] == "" or tag[6] == "":
            yield from _SHORT_TAG.finditer(html, tag.start())
            return
        yield tag


class Block(NamedTuple):
    """A block of text, its container's path, and those of the marked elements around it."""

    path: str
    text: str
    marks: tuple[str, ...]


def blocks(html: str) -> list[Block]:
    """Blocks of text in page order, without those in elements that never hold main text."""
    found: list[Block] = []
    parts: list[str] = []
    # (tag, path of the container, whether its text is left out, paths of marked elements)
    stack: list[tuple[str, str, bool, tuple[str, ...]]] = [("", "", False, ())]

    def end_block() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text and not stack[-1][2]:
                found.append(Block(stack[-1][1], text, stack[-1][3]))

    at = 0
    for tag in tags(html):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            end_block()
        if tag[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    end_block()
                    del stack[depth:]
                    break
            continue
        # A paragraph ends where the next block starts, a list item where the next one does.
        if name not in INLINE and stack[-1][0] == "p" or name == stack[-1][0] == "li":
            stack.pop()
        if name in ("ul", "ol") and stack[-1][0] == "li":  # items of an inner list don't end the outer one's
            stack.append((name, *stack[-1][1:]))
            continue
        if name in VOID or tag[4].endswith("/") and name not in CONTAINERS:
            continue
        attributes = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _NAMES.finditer(tag[4])} if tag[4] else {}
        in_article = any(s[0] in WHOLE for s in stack)
        # Inline elements are parts of sentences, whatever they are called.
        marked = name == "form" or name not in UNMARKED | INLINE and surroundings_in(" ".join(attributes.values()), in_article)
        left_out = name in NOT_TEXT or name == "header" and not in_article
        if name in CONTAINERS or left_out or marked:
            end_block()
            classes = ".".join(_LETTERS.findall(attributes.get("class", "")))
            path = f"{stack[-1][1]}/{name}.{classes}" if classes else f"{stack[-1][1]}/{name}"
            marks = (*stack[-1][3], path) if marked else stack[-1][3]
            stack.append((name, path, left_out or stack[-1][2], marks))
    parts.append(html[at:])
    end_block()
    return found


def _is_within(path: str, container: str) -> bool:
    return path == container or path.startswith(f"{container}/")


def marked_text(found: list[Block]) -> dict[str, bool]:
    """For every marked element of a page, whether it holds main text after all.

    It does if it has more text than there is beside it outside of marked elements, and a good
    part of the page's text.
    """
    sizes, beside, around = Counter(), Counter(), {}
    for _, text, marks in found:
        beside[marks[-1] if marks else ""] += len(text)
        for outer, mark in zip(("", *marks), marks):
            sizes[mark] += len(text)
            around[mark] = outer
    least = MARKED_SHARE * sum(beside.values())
    return {mark: size > beside[around[mark]] and size >= least for mark, size in sizes.items()}


def without_surroundings(found: list[Block], is_text: dict[str, bool]) -> list[Block]:
    return [block for block in found if all(is_text[mark] for mark in block.marks)]


def _holds_whole(path: str) -> bool:
    return path.rpartition("/")[2].partition(".")[0] in WHOLE


def main_container(found: list[Block]) -> str | None:
    """The outermost article or main element with nearly all text, else the deepest path with all."""
    sizes: dict[str, int] = {}
    for path, text, _ in found:
        while True:
            sizes[path] = sizes.get(path, 0) + len(text)
            if not path:
                break
            path = path.rpartition("/")[0]
    total = sizes.get("", 0)
    whole = [path for path, size in sizes.items() if size >= MAIN_SHARE * total and _holds_whole(path)]
    if whole:
        return min(whole, key=lambda path: path.count("/"))
    return max((path for path, size in sizes.items() if size == total), key=lambda path: path.count("/"), default=None)


def main_blocks(found: list[Block], path: str | None) -> list[str]:
    """Texts within the host's ``path``, or in the page's own main container if that path misses some.

    Text beside an article or main element is not missed, unless it is as much as the text within.
    """
    if path is not None:
        inside = [block.text for block in found if _is_within(block.path, path)]
        held, total = sum(map(len, inside)), sum(len(block.text) for block in found)
        if held == total or _holds_whole(path) and held * 2 > total:
            return inside
    own = main_container(found)
    return [block.text for block in found if _is_within(block.path, own)]


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, question mark or hash, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by an empty line. A page with text outside of its host's usual container is read by
    its own vote. A null, empty or text-free page gives an empty text. A null url belongs to a host
    of its own. Repeated rows are read alike. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            votes = Counter()
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                found = blocks(html or "")
                is_text = marked_text(found)
                votes.update((host, mark, yes) for mark, yes in is_text.items())
                path = main_container(without_surroundings(found, is_text))
                if path is not None:
                    votes[host, path, None] += 1
            hosts, paths, answers = zip(*votes) if votes else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(answers, pa.bool_()),
                 pa.array(votes.values(), pa.int64())], names=["host", "path", "is_text", "pages"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = []
            for html, path, disputed in zip(*(batch.column(name).to_pylist() for name in ("html", "path", "disputed"))):
                found = blocks(html or "")
                is_text = marked_text(found)
                is_text.update((d["path"], d["is_text"]) for d in disputed or ())
                texts.append("\n\n".join(main_blocks(without_surroundings(found, is_text), path)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"])

    votes = (pages.select("host", "html").mapInArrow(vote, "host string, path string, is_text boolean, pages long")
             .groupBy("host", "path", F.col("is_text").isNotNull().alias("marked"))
             .agg(F.sum("pages").alias("votes"), F.sum(F.when(F.col("is_text"), F.col("pages")).otherwise(0)).alias("yes")))
    # Where all pages agree on a marked element, each of them finds the same on its own.
    votes = votes.where("not marked or yes > 0 and yes < votes")
    chosen = votes.groupBy("host").agg(
        F.max(F.when(~F.col("marked"), F.struct("votes", "path"))).alias("most"),
        F.collect_list(F.when(F.col("marked"), F.struct("path", (F.col("yes") * 2 > F.col("votes")).alias("is_text"))))
        .alias("disputed")).select("host", "most.path", "disputed")
    # One short row per host: Spark sends it to all tasks if its files are small, and else joins by host.
    return (pages.join(stored(chosen, "host_paths"), "host", "left").select("page_id", "url", "html", "path", "disputed")
            .mapInArrow(read, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    texts = extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

import re
import time

from strata.llm.main_text import blocks, extract_main_text
from strata.llm.url_rules import RULES, judge_urls

SCHEMA = "page_id long, url string, html string, host string, path string, key string, part int, verdict string"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "h", "p", "k", 1, "v") for i, (url, html) in enumerate(rows)], SCHEMA)


def test_article_without_its_surroundings(spark):
    page = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body>"
            "<header><h2>Site</h2></header><nav><ul><li><a href='/'>Home</a></ul></nav><!-- <p>no</p> -->"
            "<div class='side-bar ad'>Buy</div><article class=post12><header><h1>Title &amp; more</h1></header>"
            "<p>First <b>bold</b>\n text<br>goes on<p>Second &lt;x&gt;<ul><li>item<li>other</ul>"
            "<section id=comments><p>Nice!</p></section></article><form>Name <input></form><footer>&copy;</footer></body>")
    plain = "<p>Only &eacute; this"
    rows = extract_main_text(pages(spark, [("http://a.b/1", page), ("http://a.b/2", page.replace("12", "7")), ("http://a.b/3", plain),
                                           (None, None), ("x", ""), ("x", "no tags"), ("x", "<a '" * 3000), ("x", "<script>x")])).collect()
    texts = {r.page_id: r.text for r in rows}
    article = "Title & more\n\nFirst bold text goes on\n\nSecond <x>\n\nitem\n\nother"
    assert [texts[i] for i in (0, 1, 2, 3, 4, 5, 7)] == [article, article, "Only é this", "", "", "no tags", ""]
    assert extract_main_text(pages(spark, [])).count() == 0


def texts_of(spark, *html):
    """Texts of pages of one host."""
    rows = extract_main_text(pages(spark, [("http://a.b/", page) for page in html])).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.page_id)]


def test_layouts_named_after_surroundings_keep_their_text(spark):
    text = "A long text of the page. " * 9
    layouts = ["<body class='single no-sidebar'><p>{}", "<body><main class='content with-sidebar'><p>{}",
               "<body><article class='post has-comments'><p>{}", "<form id=page><p>{}",
               "<body><div class='content with-sidebar'><div><p>{}</div><div class=sidebar>Side</div></div><div class=ad>Buy</div>"]
    for layout in layouts:
        assert texts_of(spark, layout.format(text)) == [text.strip()], layout
    # Long comments on one page are none of its text, as the other pages of the host tell.
    page = "<body><div class=text><p>{}</div><div class=comments><p>{}</div>"
    assert texts_of(spark, page.format(text, "Nice!"), page.format(text, "Yes"), page.format("Short", text)) == [
        text.strip(), text.strip(), "Short"]


def test_headline_and_lead_outside_of_the_longest_container_stay(spark):
    text = "A long text of the page. " * 40
    for page in ("<body><article><header class=entry-header><h1>Title</h1></header><p>Lead</p><div class=body><p>{}</div></article>",
                 "<body><div class=page><h1>Title</h1><p>Lead</p><div class=body><p>{}</div></div><div class=ad>Buy</div>"):
        assert texts_of(spark, page.format(text), page.format(text), page.format("Short")) == [
            *[f"Title\n\nLead\n\n{text.strip()}"] * 2, "Title\n\nLead\n\nShort"], page
    # What stands beside the article on every page is no part of it, on short pages neither.
    page = "<body><div>Our site</div><article><p>{}</article>"
    assert texts_of(spark, page.format(text), page.format(text), page.format("Short text")) == [text.strip()] * 2 + ["Short text"]


def test_names_that_only_resemble_surroundings(spark):
    text = "A long text of the page. " * 40
    for part, expected_part in (
            ("<p>Read <a class='related-link'>the report</a> now.", "Read the report now."),
            ("<section id=discussion><p>We found it.</section>", "We found it."), ("<p class=comment-free>Free", "Free"),
            ("<ul><li class=share><div>Tweet this</div></li><li>Item</ul>", "Item"),
            ("<ul><li class=share><ul><li>Tweet<li>Mail</ul><li>Item</ul>", "Item"),
            ("<div class=comment-list><p>Nice!</div><div class='site-footer x2'>Us</div><div class=ad-300x250>Buy</div><p>End", "End")):
        page = f"<body><article><p>{text}</p>{part}</article>"
        assert texts_of(spark, page) == [f"{text.strip()}\n\n{expected_part}"], part
    page = f"<body><div class=entry-header><h1>Title</h1></div><p>{text}</p>"
    assert texts_of(spark, page) == [f"Title\n\n{text.strip()}"]


def test_unclosed_quotes_cost_no_text_and_little_time():
    page = "<p>one</p><p title=\"x>two</p><p class='a>b'>three</p><p>four <y"
    assert [block.text for block in blocks(page)] == ["one", "two", "three", "four <y"]
    start = time.process_time()
    for part in ("<a title='x>now ", "<a '", '<a "', "<a ", "<!x ", "</", "<a \"'"):
        blocks(part * (1_000_001 // len(part) | 1))
    assert time.process_time() - start < 20  # seconds for 7 MB; rereading the rest at each tag takes hours


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), h + p, verdict) for verdict, h, p in RULES
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_longest_rule_of_host_or_parent_decides(spark):
    urls = [None, "", "x", "http://", "HTTP://Example.ORG/es/1", "a://b.example.org/en/12?x", "a://xexample.org/es/", "a://com",
            "a://com/de/?q", "a://org.:80/", "a://.org/", "a://net/a://org/x", "a\n://com/fr/\nx#", *["a://hot.com/de/1"] * 300]
    rules = spark.createDataFrame([*RULES, (None, "com", "/"), ("block", None, "/"), ("block", "com", None)],
                                  "verdict string, host string, path string")
    rows = judge_urls(pages(spark, [(url, "") for url in urls]), rules).collect()
    assert len(rows) == len(urls)
    assert {r.page_id: tuple(r)[1:] for r in rows} == {i: expected(url) for i, url in enumerate(urls)}
    assert judge_urls(pages(spark, []), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages(spark, [("a://b/", "")]), rules.limit(0), "block").collect()} == {"block"}

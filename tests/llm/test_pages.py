"""Main text and url verdicts on pages made up for the tests."""

from __future__ import annotations

import random
import time

from stellate.llm.main_text import extract_main_text, infer_wrapper, main_blocks, parse, read_wrapper, written
from stellate.llm.url_filter import judge_urls

FRAMES = [
    '<div class="cookie-notice">We use cookies <button>ok</button></div>', "<aside><p>Aside</p></aside>", '<form><label>Mail</label><input name=a></form>',
    '<ul id="menu"><li><a href="/">Home</a><li><a href="/b">B</a></ul>', '<section class="comments"><article class="comment"><p>Nice!</p></article></section>',
    "<script>if (a < b) document.write('<p>no</p>')</script>", "<!-- <p>hidden</p> -->", '<div class=\'ad-box\' data-x="a>b">Buy</div>',
]


def page(rng: random.Random, marked: bool) -> tuple[str, str]:
    """A page with random framing, and its main text."""
    blocks, body = [], []
    for i in range(rng.randrange(1, 7)):
        words = [rng.choice(["alpha", "beta", "5 &lt; 6", "caf&eacute;", "<b>bold</b>", "<a href='x'>link</a>", "x&#8212;y"]) for _ in range(6)]
        blocks.append(" ".join(words).replace("&lt;", "<").replace("&eacute;", "é").replace("&#8212;", "—"))
        for tag in ("<b>", "</b>", "<a href='x'>", "</a>"):
            blocks[-1] = blocks[-1].replace(tag, "")
        start, end = rng.choice([("<p>", "</p>"), ("<p class=x>", ""), ("<h2>", "</h2>"), ("<ul><li>", "</ul>"), ("<blockquote>", "</blockquote>")])
        body.append(start + rng.choice([" ", "\n\t "]).join(words) + end)
        if rng.random() < 0.3:
            body.append(rng.choice(FRAMES))
    inner = "".join(body)
    if marked:
        inner = f"<article>{inner}</article>"
    around = rng.sample(FRAMES, 3)
    end = rng.choice(["</body></html>", "", "</div></body>"])
    return f"<!DOCTYPE html><html><head><title>T</title></head><body><nav>N</nav>{around[0]}<div>{inner}</div>{around[1]}<footer>F</footer>{end}", "\n\n".join(blocks)


def test_known_main_text_comes_back(spark):
    rng = random.Random(4)
    rows, want = [], {}
    for i in range(120):
        html, text = page(rng, marked=i % 2 == 0)
        rows.append((i, f"http://h{i % 2}.example.com/{i}", html, "x"))
        want[i] = text
    odd = [(200, None, None), (201, "http://h0.example.com/", ""), (202, "", "just text"), (203, "http://h9.example.com", "<p"), (204, "http://h9.example.com", "<div>" * 900 + "deep")]
    rows += [(*r, "x") for r in odd] + [rows[0]]
    want |= {200: "", 201: "", 202: "just text", 203: "", 204: "deep"}
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, wrapper string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["text"] == want[r["page_id"]], r["page_id"]
    assert extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0


def test_wrapper_has_optional_and_repeated_parts():
    pages = ["<body><h1>A</h1><p>x</p><p>y</p></body>", "<body><h1>B</h1><hr><p>x</p></body>"]
    wrapper = infer_wrapper(pages)
    assert written(wrapper) == "#page(body(h1(#) hr? p(#)+))"
    assert written(read_wrapper(written(wrapper))) == written(wrapper)
    assert list(main_blocks(parse(pages[0]), wrapper)) == ["A", "x", "y"]


def test_a_marked_main_part_beside_a_plain_one_is_kept():
    for mark in ('role="main"', 'itemprop="articleBody"'):
        pages = [f"<body><div>Top {i}</div><div {mark}><p>Story {i}</p></div></body>" for i in range(3)]
        wrapper = read_wrapper(written(infer_wrapper(pages)))
        assert [list(main_blocks(parse(p), wrapper)) for p in pages] == [[f"Story {i}"] for i in range(3)]


def test_text_that_a_host_repeats_is_dropped_without_any_mark(spark):
    top = "<div><a href='/'>Home</a> <a href='/b'>Blog</a></div><div><ul><li>Shop<li>About us</ul></div>"
    adverts = ["Buy a boat", "Fly to Rome"]
    html = [f"<body>{top}<div><h1>Title {i}</h1><p>Story {i}</p></div><div><p>{adverts[i % 2]}</p></div></body>" for i in range(12)]
    # Copies of one story are no template.
    html += [html[0].replace("</body>", f"<!-- {i} --></body>") for i in range(9)]
    rows = [(i, f"http://plain.example.com/{i}", h) for i, h in enumerate(html)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {k}\n\nStory {k}" for i in range(21) for k in [i if i < 12 else 0]}


def test_template_text_in_a_marked_article_is_dropped(spark):
    advert = "<div><h4>Partner offer</h4><p>Buy a boat</p></div>"
    shared = "<p>A sentence that articles share.</p>"
    html = [
        f"<body><article><h1>Title {i}</h1><h2>Summary</h2><p>Story {i}</p>{shared if i % 3 else ''}{advert}<h2>Details</h2><p>More {i}</p></article></body>"
        for i in range(12)
    ]
    rows = [(i, f"http://marked.example.com/{i}", h) for i, h in enumerate(html)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(12):
        shared_text = ["A sentence that articles share."] if i % 3 else []
        assert got[i].split("\n\n") == [f"Title {i}", "Summary", f"Story {i}", *shared_text, "Details", f"More {i}"]


def test_a_repeated_heading_stays_with_its_text(spark):
    html = [f"<body><div><h3>About us</h3><p>We sell boats</p></div><div><h1>My site</h1></div><div><h2>Summary</h2><p>Story {i}</p></div></body>" for i in range(9)]
    rows = [(i, f"http://heads.example.com/{i}", h) for i, h in enumerate(html)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Summary\n\nStory {i}" for i in range(9)}


def test_pages_with_many_siblings_are_aligned_in_seconds():
    rng = random.Random(1)
    tags = ["h2", "p", "ul", "blockquote", "pre", "div"]
    pages = ["<body>" + "".join(f"<{t}>{i}</{t}>" for i in range(20_000) for t in [rng.choice(tags)]) + "</body>" for _ in range(2)]
    start = time.monotonic()
    wrapper = infer_wrapper(pages)
    assert len(list(main_blocks(parse(pages[0]), wrapper))) == 20_000
    assert time.monotonic() - start < 20


def test_a_rare_layout_is_in_the_wrapper(spark):
    html = [f"<body><p>Story {i}</p></body>" for i in range(200)]
    html += [f"<body><section><div>Subscribe now</div><h2>Essay {i}</h2></section></body>" for i in range(3)]
    html += [f"<body><div>Around {i}</div><article><p>Report {i}</p></article></body>" for i in range(2)]
    rows = [(f"http://mixed.example.com/{i}", h) for i, h in enumerate(html)]
    got = extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r["text"] for r in got) == sorted([f"Story {i}" for i in range(200)] + [f"Essay {i}" for i in range(3)] + [f"Report {i}" for i in range(2)])
    assert len({r["wrapper"] for r in got}) == 1 and "section" in got[0]["wrapper"] and "=article" in got[0]["wrapper"]


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_rules_and_parts_of_urls(spark):
    cases = [
        ("http://WWW.Example.com/en/1?q#f", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://a.example.com/en/1", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("ftp://net/es/", "net", "/es/", "net/es/", "block"),
        ("http://x.com?/en/", "x.com", "", None, "allow"),
        ("x://a.net/es://b.com/", "a.net", "/es://b.com/", None, "allow"),
        ("no scheme/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://É.com/Ä", "É.com", "/Ä", "com/", "allow"),
        ("http://a\nb.com/x\ny", "a\nb.com", "/x\ny", "com/", "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)] * 2, "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame([], "url string, bad int"), RULES).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        assert (r["url"], r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["page_id"]]


def test_a_bad_branch_is_rejected(spark):
    rows = [(f"http://a.org/{'spam' if i % 4 == 0 else 'news'}/{i}/x", int(i % 4 == 0 and i % 40 != 0)) for i in range(400)]
    pages = spark.createDataFrame(rows, "url string, bad int")
    got = judge_urls(pages.drop("bad"), pages.where("bad is not null").sample(0.5, 1)).collect()
    assert {(r["template"], r["verdict"]) for r in got} == {("/spam/*/*", "block"), ("/news/*/*", "allow")}
    assert judge_urls(pages.limit(0).drop("bad"), pages.limit(0)).count() == 0


def test_a_bad_branch_among_many_is_rejected(spark):
    rows = [(f"http://a.org/{'spam' if i % 80 == 0 else f'news{i % 80}'}/{i}", int(i % 80 == 0)) for i in range(8000)]
    pages = spark.createDataFrame(rows, "url string, bad int")
    got = judge_urls(pages.drop("bad"), pages).groupBy("verdict", "template").count().collect()
    assert {(r["verdict"], r["template"], r["count"]) for r in got} == {("block", "/spam/*", 100), ("allow", "/*/*", 7900)}


def test_a_bad_branch_far_down_is_rejected(spark):
    rows = [(f"http://a.org/a/b/c/d/e/f/{'spam' if i % 4 == 0 else 'news'}/{i}", int(i % 4 == 0)) for i in range(400)]
    pages = spark.createDataFrame(rows, "url string, bad int")
    got = judge_urls(pages.drop("bad"), pages).collect()
    assert {(r["template"], r["verdict"]) for r in got} == {("/*" * 6 + "/spam/*", "block"), ("/*" * 6 + "/news/*", "allow")}


def test_a_menu_hides_its_links_at_any_depth():
    for depth in (50, 119, 120, 121, 200, 5000):
        html = "<div>" * depth + "<p>One <b>bold</b> word</p><nav><ul><li>Home<li><a>Shop</a></ul> more</nav><p>Two</p>" + "</div>" * depth
        blocks = main_blocks(parse(f"<article>{html}</article>"), None)
        assert " ".join(" ".join(blocks).split()) == "One bold word Two", depth
    assert parse("<div>" * 100_000 + "</section><li>" * 100_000).children

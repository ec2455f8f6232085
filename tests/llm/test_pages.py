import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from aula.llm.pages import blocks, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div>
<article class="post"><h1>A &amp; B</h1><p>One<b> two</b>
three&nbsp;four<br>five<p>Six <script>x</script>seven</p><ul><li>a<li>b</ul><div class="ad">Buy</div><form>Name</form></article>
<section class="comments"><article>First!</article></section><aside>Side</aside><footer>&copy; x</footer></body></html>"""


def text(page):
    return "\n".join(x[0] for x in blocks(page))


def test_article_of_a_page():
    assert text(PAGE) == "A & B\nOne two three four five\nSix seven\na\nb"
    assert text("<p><b>a<br><p>b</p>c &lt; d<foot") == "a\nb\nc < d"
    assert text("") == "" and text("<nav>x") == "" and text("plain") == "plain"
    assert text("<div title='a > b'>x</div>") == "x"


def test_lines_of_a_site_go_but_its_articles_stay(spark):
    # No article element: only the other pages of the host tell the slogan from the story.
    rows = [(i, f"http://a.example/{i}", f"<div class=top>Our slogan</div><div class=body><p>Story {i}</p></div>", "x") for i in range(30)]
    rows += [(100, "http://b.example/", rows[0][2], "x"), (101, None, None, "x"), (102, "no host", "", "x")]
    rows += [(200 + i, "http://c.example/", "<article><p>Copy</p></article>", "x") for i in range(30)]
    rows += [(300 + i, "http://d.example/", "<div class=q>Copy</div>", "x") for i in range(30)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, text string").withColumn("row", F.lit(1))
    got = main_text(pages).collect()
    assert len(got) == len(rows) + 1
    want = {i: f"Story {i}" for i in range(30)} | {100: "Our slogan\nStory 0", 101: "", 102: ""} | {i: "Copy" for i in [*range(200, 230), *range(300, 330)]}
    assert {r.page_id: r.text for r in got} == want
    assert main_text(pages.limit(0)).count() == 0


def test_lists_and_notices_that_every_page_repeats_go(spark):
    links = "".join(f"<li>Link {k}" for k in range(8))
    rows = [(i, f"http://a.example/{i}", f"<ul class=links>{links}</ul><div><p>Story {i}</div>") for i in range(30)]
    rows += [(100 + i, f"http://b.example/{i}", f"<article><p>Story {i}<p>All rights reserved<p>End {i}</article>") for i in range(30)]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i}" for i in range(30)} | {100 + i: f"Story {i}\nEnd {i}" for i in range(30)}


def test_names_of_a_page_layout_do_not_remove_its_article():
    article = "<article class='post comments-open'><p>Story<div class=ad>Buy</div></article>"
    assert text(f"<body class='no-sidebar'>{article}") == "Story"
    assert text(f"<div class='page has-widget'>{article}</div>") == "Story"
    assert text(f"<div class=widget>{article}</div>") == "Story"
    assert text(f"<body class=search><main class=widget>{article}</main>") == "Story"


def test_a_story_beside_a_teaser_stays():
    story = "<div id=content><h1>Title</h1><p>" + "The story goes on. " * 20 + "</div>"
    both = text(f"<article class=teaser><p>Read more</article>{story}")
    assert both == "Read more\nTitle\n" + ("The story goes on. " * 20).strip()
    # Readers' comments are articles too on some sites.
    assert text(f"{story}<div class=comment-list><article>{'First! ' * 99}</article></div>").startswith("Title\nThe story")


def test_names_are_matched_by_their_words():
    for name in ("comment-body", "user-comments", "ad-slot", "ad_slot wide", "cookie-notice"):
        assert text(f"<div class='{name}'>Noise</div><p>Story") == "Story"
    for name in ("has-widget", "no-sidebar", "comments-open", "with-ads", "content-sidebar-wrap", "adverse", "shared"):
        assert text(f"<div class='{name}'><p>Story</div>") == "Story"


def slow_text(pages, min_pages=8):
    """A style tree with plain counters, for pages of one host that all differ."""
    contents, layouts, texts, seen = defaultdict(Counter), defaultdict(Counter), Counter(), Counter()
    parsed = {}
    for page_id, page in pages:
        children = {}
        parsed[page_id] = found = blocks(page, children)
        whole = defaultdict(list)
        for said, node in found:
            whole[node].append(said)
        for node, said in whole.items():
            seen[node] += 1
            contents[node][tuple(said)] += 1
            layouts[node][tuple(children.get(node, ()))] += 1
            texts.update((node, x) for x in set(said))

    def entropy(counts):
        n = sum(counts.values())
        return -sum(c / n * math.log(c / n) for c in counts.values()) / math.log(n)

    def stays(said, node):
        if seen[node] < min_pages:
            return True
        return max(entropy(contents[node]), entropy(layouts[node])) >= 0.1 and texts[node, said] < 0.9 * seen[node]

    return {i: "\n".join(said for said, node in found if stays(said, node)) for i, found in parsed.items()}


def test_equals_a_plain_style_tree(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(60):
        links = "".join(f"<li>Link {k}" for k in range(6))
        stars = "<b></b>" * 2 + "<hr><div class=star></div>" * rnd.randrange(5)
        parts = [f"<ul class=links>{links}</ul>", f"<div class=rating>Rated{stars}</div>", "<p class=legal>All rights reserved", f"<div class=tag>{rnd.choice(['News', 'News', 'Sport'])}</div>"]
        rows.append((i, "<div class=top>Slogan</div>" * (i % 9 > 0) + "".join(rnd.sample(parts, rnd.randrange(1, 5))) + f"<div><p>Story {i}<p>Staff</div>"))
    pages = spark.createDataFrame([(i, "http://a.example/", h) for i, h in rows], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    assert got == slow_text(rows)
    assert all(f"Story {i}" in t and "Link" not in t and "Slogan" not in t for i, t in got.items())

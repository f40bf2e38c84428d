"""Main text of made-up pages in several layouts."""

from sparkmine.llm import html_text
from sparkmine.llm.html_text import extract_main_text

SHOP = (
    '<html><head><title>t</title><script>var a="</p><p>no";</script></head><body><header><h2>Site</h2></header>'
    '<div class="menu"><a href="/">Home</a></div><div class="post x1"><h1>News {0}</h1><p>First <b>bo</b>ld &amp; long text of page {0}.'
    '<p>Second\n  part, with a <a href="x">link</a>.<div class="ad-box">Buy now</div><ul><li>one<li>two</ul></div>'
    '<div id="comments"><p>I disagree with all of this text, which is far longer than the article itself ever was.</p></div>'
    '<aside><p>Other stories</p></aside><form>Name<input></form><footer>&copy; 2020</footer></body></html>'
)
PLAIN = "<nav>Go</nav><article><header><h1>T</h1></header><p>Some words<br>here<span class='share'><span>Tweet</span> it</span></p></article><div class='cookie-notice'>OK?</div>"


def test_layouts_and_odd_pages(spark):
    rows = [(k, f"http://shop.example/{k}", SHOP.format(k), "old") for k in range(5)]
    rows += [(5, "http://shop.example/5", "<body><p>Only &lt;this&gt;</p>", "old"), (6, None, PLAIN, "old")]
    rows += [(7, "x", None, "old"), (8, "http://a.example", "", "old"), (9, "http://a.example", "<p <b>\"", "old")]
    rows += [(0, "http://shop.example/0", SHOP.format(0), "old"), (10, "http://b.example", "bare words", "old")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "html", "text"]
    texts = {r.page_id: r.text for r in found.collect()}
    for k in range(5):
        assert texts[k] == f"News {k} First bold & long text of page {k}. Second part, with a link. one two"
    assert texts[5] == "Only <this>" and texts[6] == "T Some words here"
    assert texts[7] == "" and texts[8] == "" and texts[10] == "bare words"
    assert found.count() == len(rows)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_parts_beside_the_largest_container_stay(spark):
    body = "<div class='body'>" + "<p>Many words of the story.</p>" * 100 + "</div>"
    story = " ".join(["Many words of the story."] * 100)
    menu = "<div><a href='/'>Home</a> <a href='/b'>Other</a></div>"
    rare = "<article><div class='body'><p>Note.</p></div></article><section><p>" + "A rarer layout. " * 50 + "</p></section>"
    rows = [
        (0, "http://a.example/0", f"<body>{menu}<article><h1>Head</h1><p>Standfirst.</p>{body}<div><p>End.</p></div></article></body>"),
        (1, "http://b.example/1", f"<body>{menu}<div class='post'><h1>Head</h1>{body}<p>End.</p></div></body>"),
        (2, "http://a.example/2", f"<body>{menu}{rare}</body>"),
    ]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[0] == f"Head Standfirst. {story} End." and texts[1] == f"Head {story} End."
    assert texts[2].count("A rarer layout.") == 50


def test_wrappers_named_like_menus_or_with_odd_classes(spark):
    story = "<h1>Head</h1><p>" + "Words of the story. " * 9 + "</p>"
    comments = "<div id='comments'><article class='comment-body'><p>" + "I disagree. " * 90 + "</p></article></div>"
    pages = [
        f"<div class='container with-sidebar'><article>{story}</article><div class='sidebar'><p>Other.</p></div></div>",
        f"<div class='no-sidebar'>{story}</div>", f"<div class='elementor-widget-container'>{story}</div>",
        f"<div class='widget'>{story}{comments}</div>", f"<div class='[&>p]:mt-4'>{story}</div>",
        f"<div class='search-page'><main>{story}</main></div><div class='related'><article><p>Other.</p></article></div>",
    ]
    rows = [(k, f"http://{k}.example/", f"<body>{page}</body>") for k, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r.text for r in found.collect()} == {"Head " + " ".join(["Words of the story."] * 9)}


def test_words_within_names_leave_sentences_whole(spark):
    story = (
        "<p>The <a href='page?id=search'>city council</a> met.</p><p data-id='comment-7'>It lasted long.</p>"
        "<p>A <span class='market-share'>42 per cent</span> rise, see <a class='related'>the report</a>.</p>"
        "<p class='public-notice'>Roads stay open.</p><p>One <span class='notice'>marked</span> word.</p>"
    )
    page = f"<body><nav>Go</nav><article><h1>Head</h1>{story}<p class='advert'>Buy now</p></article></body>"
    found = extract_main_text(spark.createDataFrame([(0, "http://a.example/", page)], "page_id bigint, url string, html string"))
    assert found.first().text == (
        "Head The city council met. It lasted long. A 42 per cent rise, see the report. Roads stay open. One marked word."
    )


def test_pages_of_a_hot_host(spark, monkeypatch):
    monkeypatch.setattr(html_text, "HOST_PAGES", 3)
    rows = [(k, f"http://{'hot' if k % 5 else k}.example/", SHOP.format(k)) for k in range(60)] + [(60, "http://none.example", None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(found) == 61
    assert all(r.text.startswith(f"News {r.page_id} First") for r in found if r.page_id < 60)

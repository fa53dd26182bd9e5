from rdfloom.llm import main_text
from rdfloom.llm.html_blocks import read_page

# Made-up pages of one host; the last has no article of its own kind.
FRAME = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body>
<header class="top"><p>Site name</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site, please accept all of them now.</div>
<div class="layout"><div class="post{n}">{body}</div><div id="sidebar"><p>Read also this long teaser text here</p></div></div>
<section class="comments"><p>First! {comment}</p></section><form><p>Sign up for our letters</p></form>
<footer>&copy; us</footer></body></html>"""


def page(n, body, comment=""):
    return FRAME.format(n=n, body=body, comment=comment)


def test_article_blocks_only(spark):
    body = "<h1>A &amp; B</h1>\n<p>One  two\n<b>three<br>four<p>Caf&eacute; &#8212; x&ampy</p><ul><li>i<li>j</ul>loose <i>end</i>"
    rows = [(i, f"https://Blog.example.org:80/{i}", page(i, body if i == 0 else f"<p>Words of page {i} go here.</p>")) for i in range(4)]
    rows += [(4, "https://blog.example.org/x", page(4, "<p>Short.</p>", "A reader wrote very much more than the author. " * 20)),
             (5, "https://blog.example.org/y", "<body><div><p>Other layout"), (6, None, page(0, "<p>No host, but a text.</p>")),
             (7, "u", None), (8, "https://blog.example.org/z", ""), (9, "https://other.example.org", "<p>cut <b")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'old' as text")
    out = {r.page_id: r.text for r in main_text.extract(df).collect()}
    assert out[0] == "A & B\nOne two three four\nCafé — x&y\ni\nj\nloose end"
    assert out[1] == "Words of page 1 go here." and out[4] == "Short." and out[5] == "Other layout"
    assert out[6] == "No host, but a text." and out[7] == out[8] == "" and out[9] == "cut"
    assert main_text.extract(df.limit(0)).count() == 0


def test_long_pages_and_deep_nesting_are_read():
    assert len(read_page("<p>word </p>" * 50_000).blocks) == 50_000
    assert read_page("<div>" * 3000 + "deep").blocks[0][1] == "deep"
    assert read_page("a < b and <3 c").blocks[0][1] == "a < b and <3 c"


def texts(html):
    return [text for _, text, _ in read_page(html).blocks]


def test_marked_wrappers_of_the_article_are_read():
    side = '<div class="sidebar"><p>Read also this.</p></div><form class="search"><p>Find</p></form>'
    words = "Some words of the article, and then a few more of them."
    assert texts(f'<div class="layout has-sidebar"><p>{words}</p>{side}</div>') == [words]
    assert texts(f'<form id="aspnetForm"><div><p>{words}</p></div>{side}</form>') == [words]
    assert texts(f'<div class="elementor-widget"><p>{words}</p></div>' * 9 + side) == [words] * 9
    assert texts(f'<div class="share-page"><article><p>Short.</p></article></div><p>{words}</p>{side}') == ["Short.", words]
    assert texts(f'<div class="ad">{words}</div><article><p>Short.</p></article>') == ["Short."]
    related = '<div class="related"><article><p>Teaser</p></article></div>'
    assert texts(f"<main><p>{words}</p></main>{related}") == [words]
    assert texts(f'<p>{words}</p><div class="comments">' + f"<p>{words}</p>" * 5 + "</div>") == [words]


def test_text_after_unclosed_or_empty_graphics_is_read():
    for start in ('<svg width="1" />', "<math/>", "<svg><path>", "<object data=x>", "<select><option>", "<template>"):
        assert texts(f"<p>a {start}</p><p>b</p>")[-1] == "b"
        assert texts(f"<div><p>a</p>{start}<p>b</p></div><p>c</p>")[-2:] == ["b", "c"]
    assert texts("<p>a<svg><title/><text>no</text></svg>b <select><option>no</select><object><p>no</p></object>c</p>") == ["ab c"]
    assert texts("<p>a</p><svg><path><p>b</p><svg><text>no</text></svg><p>c") == ["a", "b", "c"]
    assert texts("<p>As <math><mi>x</mi> <mo>=</mo> <mn>1</mn><annotation>x=1</annotation></math> holds") == ["As x = 1 holds"]


def test_titles_leads_and_parts_beside_the_body_are_kept(spark):
    """Made-up pages whose articles are spread over containers, below a line that all pages share."""
    rows, expected = [], {}
    for i in range(8):
        parts = [f"Title {i}", f"Lead {i} in a few words.", f"Body {i} " + "with very many more words " * 20, f"More on {i}."]
        expected[i] = "\n".join(" ".join(p.split()) for p in parts)
        html = ("<body><p>The same line stands on top of every page of this host.</p><div class=post><h1>{}</h1><div class=text>"
                "<div class=lead>{}</div><div class=body>{}</div><div class=more>{}</div></div></div>"
                "<ul><li><a href=/>Another page</a></ul></body>").format(*parts)
        rows.append((i, f"https://a.example.org/{i}", html))
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract(df).collect()} == expected
    alone = df.where("page_id = 0").selectExpr("page_id", "'x' as url", "replace(html, 'The same line', '<a>The same line</a>') as html")
    assert expected[0] in main_text.extract(alone).first().text

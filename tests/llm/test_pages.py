from aulagraph.llm.pages import Page, extract_text

# Made-up pages of two hosts; the second page of the first host has more text in its comments than in its article.
POST = ('<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><a href="/x">Menu</a></nav>'
        '<div class="ad">Buy this</div><div class="post-{n}"><h1>Head &amp; line</h1><p>One<b>two</b> &lt;3<br>four.<p>Next\n\n one</div>'
        '<div id="comments"><p>{c}</p></div><form><p>Name</p></form><footer>&copy; us</footer></body></html>')


def test_articles_without_their_surroundings(spark):
    rows = [(1, "http://a.example/1", POST.format(n=1, c="short")), (2, "http://a.example/2", POST.format(n=22, c="long " * 500)),
            (3, "https://b.example:80/", "<body><div class=teaser>Hi</div><main>All of it &euro;</main>"), (4, None, "plain  text"), (5, "x", None), (5, "x", None),
            (6, "http://a.example/3", "<article>Other form</article>"), (7, "http://a.example/4", "<div class='post-1'>cut <p>off")]
    frame = spark.createDataFrame([(*r, "old", "h") for r in rows], "page_id int, url string, html string, text string, host string")
    found = {r.page_id: r.text for r in extract_text(frame).collect()}
    article = "Head & line Onetwo <3 four. Next one"
    assert found == {1: article, 2: article, 3: "All of it €", 4: "plain text", 5: "", 6: "Other form", 7: "cut off"}
    assert extract_text(frame.limit(0)).count() == 0


def test_host_decides_between_containers(spark):
    page = "<body><div class=a>{}</div><div class=b>{}</div></body>"
    rows = [(i, "http://h.example/", page.format("main text here", "x")) for i in range(4)] + [(9, "http://h.example/", page.format("short", "much longer than the other"))]
    found = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).where("page_id = 9").first()
    assert found.text == "short"


def test_divided_articles_are_read_whole(spark):
    long = "long text " * 100
    bodies = [f"<article><h1>Head</h1><p>lead</p><section>{long}</section><div class=end>end</div></article>",
              f"<div class=teaser>Hi</div><div class=post><div class=title>Head</div><p>lead</p><div class=text>{long}</div><div>end</div></div>",
              f"<h1>Head</h1><p>lead</p><table><tr><td>{long}<td class=b>end</table>",
              f"<main><h1>Head</h1>lead<div class='[&>p]:m-1'><div>{long}</div></div><section>end</section></main>"]
    rows = [(i, f"http://{i % 4}.example/", f"<html><body><nav>Menu</nav>{bodies[i % 4]}<footer>us</footer></body></html>") for i in range(8)]
    rows.append((8, "http://8.example/", f"<h1>Head</h1>lead<div>{long}</div>end"))
    found = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.text for r in found} == {f"Head lead {long}end"} and len(found) == 9


def test_own_header_and_ordinary_blocks_of_an_article():
    article = ("<article><header><h1>Head</h1></header><div class='header wide'>lead</div><div class=related-work>work</div><section id=search-tips>tips</section>"
               "<div class=related>Others</div><div class='ad-slot top'>Buy</div><aside>Note</aside><ul class=comment-list><li>Nice</ul><div class=share>Share</div></article>")
    page = f"<body><header>Site</header><div class=search-box>Find</div>{article}<div class=related-links>More</div></body>"
    assert Page(page).read(None) == "Head lead work tips"


def test_very_long_and_broken_markup():
    assert Page("<p>a" * 20_000).read(None) == " ".join(["a"] * 20_000)
    assert Page('<div class="x>unclosed <p>text').read(None)

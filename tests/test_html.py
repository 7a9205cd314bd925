"""The page tree and page readers on small hand-written pages."""

from aulagraph.functions import html


def test_unclosed_tags_script_and_entities():
    doc = (
        '<html><head><script>var s="</p>";</script></head><body><p>a<p>b &amp; c'
        '<div class="x y"><br><td class="ioAssigDesc"> Hi <b>there</b></td></div><!-- note --></body></html>'
    )
    rows = html.select_elements(doc, "TD", "ioAssigDesc")
    assert rows == [(0, " Hi there", '<td class="ioAssigDesc"> Hi <b>there</b></td>')]
    page = html.Page(doc)
    body = page.find("body")
    assert page.text(body) == "ab & c Hi there"
    assert page.text(page.find("script")) == 'var s="</p>";'
    p = page.find("p")
    assert page.outer_html(p).endswith("</div><!-- note -->")


def test_end_tag_without_open_element_is_ignored():
    page = html.Page("<div><span>x</b></span>y</div>")
    assert page.text(page.find("div")) == "xy"
    assert page.outer_html(page.find("span")) == "<span>x</b></span>"


def test_subject_rows_repeat_in_layout_rows():
    doc = (
        '<table><tr><td class="titol_pagina">  Grau X </td></tr><tr><td><table>'
        '<tr><td class="ioAssigCodi">1</td><td class="ioAssigDesc"> A </td><td class="ioAssigCredits">4,5</td></tr>'
        '<tr><td class="ioAssigCodi">2</td><td class="ioAssigDesc">B</td></tr>'
        "</table></td></tr></table>"
    )
    has_title, title, rows = html.read_subject_list(doc)
    assert has_title and title == "Grau X"
    assert rows == [(0, "1", "A", "4,5"), (1, "1", "A", "4,5")]
    assert html.read_subject_list("<p>no title</p>")[:2] == (False, None)


def test_competence_spans():
    doc = (
        '<table class="taulaCompetencies"><tr><td><span><b>x</b></span><span>x<b>y</b></span>'
        "<span></span><span>  ws  </span><span>&#39;q&#39;</span></td></tr></table><span>outside</span>"
    )
    assert html.read_competence_texts(doc) == ["x", "  ws  ", "'q'"]


def test_schedule_blocks_and_refs():
    doc = (
        '<div class="faGrup"><p>header</p></div>'
        '<div class="faGrup"><table class="faPlanifGrup"><tr><td class="faDDGrup"> M1 </td>'
        '<td><table class="idh"><tr><td>Dl</td></tr></table></td>'
        "<td class=\"cPlanif_Prof_M1\"><a href=\"javascript:fitxaProf('7')\">A</a><a href=\"#\">B</a></td>"
        '<td class="cPlanif_Local_M1"></td></tr></table></div>'
        '<div class="faGrup"><table class="faPlanifGrup"><tr><td class="cPlanif_Prof_M1">'
        "<a href=\"x fitxaProf('8') fitxaProf('9')\">C</a></td></tr></table></div>"
    )
    blocks = html.read_schedule(doc)
    assert [b["block"] for b in blocks] == [0, 1]
    assert blocks[0]["group"] == "M1" and blocks[0]["room"] == "" and blocks[0]["language"] is None
    assert blocks[0]["schedule"] == '<table class="idh"><tr><td>Dl</td></tr></table>'
    assert blocks[0]["refs"] == ["7", None]
    assert blocks[1]["group"] is None and blocks[1]["refs"] == ["8"]


def test_profile():
    # a made-up profile page; the name and address are invented for the test
    doc = (
        '<table><tr><td class="titol_paginaPDI">, PUIG, J..</td><td class="titoltext3"> </td>'
        '<td><a href="http://x">web</a><a href="mailto:j@x.edu"> j@x.edu </a></td></tr></table>'
    )
    assert html.read_profile(doc) == (", PUIG, J..", "", "j@x.edu")
    assert html.read_profile("<p>none</p>") is None


def test_general_selector(spark):
    from aulagraph.operators import extract

    # made-up links and mail addresses
    doc = (
        '<div class="box"><a href="mailto:x@y">x@y</a><a href="http://z">z</a></div>'
        '<div><a href="mailto:q@r"><b>q</b></a></div>'
    )
    got = html.select(doc, "a", attr_prefix=("href", "mailto"))
    assert [(e["pos"], e["string"]) for e in got] == [(0, "x@y"), (1, "q")]
    inside = html.select(doc, "a", within=("div", "box"))
    assert [e["attrs"]["href"] for e in inside] == ["mailto:x@y", "http://z"]
    df = spark.createDataFrame([(1, doc)], "seq bigint, body string")
    rows = extract.select_elements_from(df, "body", ["seq"], "a", attr_prefix=("href", "mailto")).collect()
    assert [(r.seq, r.pos, r.text, r.attrs["href"]) for r in rows] == [(1, 0, "x@y", "mailto:x@y"), (1, 1, "q", "mailto:q@r")]

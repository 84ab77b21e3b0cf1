"""Page rules on small invented pages, including broken markup."""

from tidemark.functions import html as H

# Made-up classified detail page for the test.
DETAIL = """<section class="body">
<span class="postingtitletext"><span class="price">$1,500</span><span id="titletextonly">Sunny room</span><small> (Astoria)</small></span>
<div id="thumbs"><img src="https://img.example.org/1.jpg"><img></div>
<div class="mapAndAttrs">
<div class="mapbox"><div id="map" data-latitude="40.77" data-longitude="-73.93"></div></div>
<p class="attrgroup"><span><b>1BR</b>/<b>1Ba</b></span><span>cats ok</span></p>
</div>
<section id="postingbody">Near park<br>No fee<b>lost</b></section>
<div class="postinginfos"><p class="postinginfo">post id: 101</p>
<time class="date timeago" datetime="2018-03-10T09:15:00-0500"></time>
<time class="date timeago" datetime="2018-03-12T10:00:00-0400"></time></div>
</section>"""

# Made-up classified index page for the test.
INDEX = """<input name="nh" value="7"><input name="nh" value="9"><input name="nh" value="7">
<div class="content"><ul>
<li class="result-row" data-pid="101"><a href="/que/sub/101.html">a</a></li>
<h4 class="ban nearby">Nearby</h4>
<li class="result-row" data-pid="55"><a href="/brk/sub/55.html">b</a></li>
<li class="result-row x" data-pid="56"><a href="/brk/sub/56.html">c</a></li>
</ul></div><a class="button next" href="?s=120">next</a>"""


def test_classified_detail_fields():
    f = H.classified_detail(DETAIL)
    assert f["desc"] == "Near park No fee"
    assert (f["title_main"], f["title_suffix"]) == ("Sunny room", " (Astoria)")
    assert f["info_text"] == "post id: 101" and f["price"] == "$1,500"
    assert (f["lat_text"], f["lon_text"]) == ("40.77", "-73.93")
    assert f["attrs"] == ["1BR / 1Ba", "cats ok"]
    assert f["image_urls"] == ["https://img.example.org/1.jpg", None]
    assert f["times"] == ["2018-03-10T09:15:00-0500", "2018-03-12T10:00:00-0400"]


def test_index_rows_banner_and_next():
    f = H.classified_index(INDEX, "https://n.example/search/que/sub?x=1")
    assert [(r["pos"], r["pid"], r["url"]) for r in f["links"]] == [
        (0, "101", "https://n.example/que/sub/101.html"), (1, "55", "https://n.example/brk/sub/55.html")]
    assert f["ban_pid"] == "55"
    assert f["next_url"] == "https://n.example/search/que/sub?s=120"
    assert H.seed_facets(INDEX) == ["7", "9", "7"]


def test_unclosed_items_and_entities():
    # Made-up page with unclosed list items and entities.
    page = '<div class="content"><ul><li class="result-row" data-pid="1"><a href="a&amp;b.html">x</a><li class="result-row"><a href="c.html">y</a></ul></div>'
    rows = H.classified_index(page, "https://n.example/p/")["links"]
    assert [(r["pid"], r["url"]) for r in rows] == [("1", "https://n.example/p/a&b.html"), (None, "https://n.example/p/c.html")]


def test_owner_pages():
    idx = '<section data-highlight-map-id="8"><header class="listing-header"><a href="/listing/8">Loft</a><a>no href</a></header></section><a rel="next" href="?page=1">n</a>'
    f = H.owner_index(idx, "https://o.example/apt?page=0")
    assert [r["url"] for r in f["links"]] == ["https://o.example/listing/8"]
    assert f["next_url"] == "https://o.example/apt?page=1"
    detail = ('<title>\nLoft\n</title><div class="thumbnail-gallery"><div data-listing="8"></div></div>'
              '<div class="managed"><h3>About</h3><p>Bright</p><p>Quiet</p></div><div class="listing-owner-name">Sam</div>')
    d = H.owner_detail(detail)
    assert (d["id"], d["desc"], d["listedby"]) == ("8", "Bright Quiet", "Sam")
    assert d["title"].replace("\n", "") == "Loft"


def test_dead_pages():
    assert H.dead_page('<section class="body"><div class="removed"></div></section>')
    assert H.dead_page("<body><p>404 ERROR</p></body>")
    assert not H.dead_page("<body><h1>404 Error</h1></body>")
    assert not H.dead_page("<body><p><b>404 error</b></p></body>")
    assert not H.dead_page('<body><p>ok<script>var s = "</p>404 error";</script></p></body>')
    assert not H.dead_page(None)


def test_newsletter_props_and_truncated_body():
    page = '<div id="a" data-react-props="{&quot;initialListings&quot;: [{&quot;id&quot;: 1}]}"></div><div class="x'
    assert H.newsletter_props(page) == '{"initialListings": [{"id": 1}]}'
    assert H.newsletter_props("<div>no props</div>") is None


def test_text_after_malformed_declarations_is_kept():
    for odd in ("<![foo bar]>", "<![ x>", "<![if !mso]>", "<![endif]-->", "<![CDATA[ x>", "<![CDATA[ a > b ]]>", "<!x>", "<![>"):
        found = H.Selectors({"paragraph": "//p"}).select(H.parse_html(f"<p>one</p>{odd}<p>two</p>"))
        assert H.texts(found["paragraph"]) == ["one", "two"], odd


def test_markup_without_end_is_not_text():
    def texts(html):
        return [x.strip() for x in H.parse_html(html).all_texts() if x.strip()]

    assert texts("<p>one</p><!-- note <p>two</p> --><p>three</p>") == ["one", "three"]
    assert texts("<p>one</p><!-- note <p>two</p><p>three</p>") == ["one", "two", "three"]
    for cut in ("<!-- note", "<a href='x", "<a", "</p", "<!--"):
        assert texts(f"<p>one</p>two {cut}") == ["one", "two"]
    assert texts("<p>1 < 2 &amp; 3") == ["1 < 2 & 3"]


def test_selectors_fill_all_fields_in_one_walk():
    doc = H.parse_html('<div class="a"><p>1<b>x</b></p><section><p>2</p><div class="a"><p>3</p></div></section></div><p id="q">4</p>')
    found = H.Selectors({"any": "//p", "inner": "//div[class=a]//p", "child": "//div[class=a]/p", "deep": "//div//div[class]/p",
                         "id": "//p[id]", "none": "//div[class=b]//p", "bold": "//section/div/p"}).select(doc)
    assert {name: H.texts(nodes) for name, nodes in found.items()} == {
        "any": ["1", "2", "3", "4"], "inner": ["1", "2", "3"], "child": ["1", "3"], "deep": ["3"], "id": ["4"], "none": [], "bold": ["3"]}


def test_next_page_is_the_first_button_with_an_address():
    page = '<a class="button next">here</a><a class="button next" href="?s=100">next</a><a class="button next" href="?s=200">later</a>'
    assert H.classified_index(page, "https://x.example/search/apa")["next_url"] == "https://x.example/search/apa?s=100"


def test_deeply_nested_pages_are_read_in_linear_time():
    import time

    start = time.process_time()
    H.classified_detail("<div>" * 20_000 + "<li>" * 5_000 + "</p>" * 20_000)
    assert time.process_time() - start < 5


def test_pages_are_selected_by_rules(spark):
    from tidemark.operators.extract import select_html

    pages = spark.createDataFrame([(1, "https://x.example/", '<ul class="a"><li id="1">one<b>!</b></li><li>two</li></ul>'), (1, "https://x.example/", None), (2, None, None)],
                                  "capture_id long, url string, html string").where("html is not null or capture_id = 2").selectExpr("*", "url as request_url")
    rows = select_html(pages, {"item": "//ul[class=a]/li", "id": "//li@id"}).orderBy("capture_id").collect()
    assert [(r.capture_id, r.item, r.id) for r in rows] == [(1, ["one", "two"], ["1"]), (2, [], [])]


def test_runs_of_plain_tags_are_read_in_one_go(monkeypatch):
    calls = []
    feed = H._TreeBuilder.parse_starttag
    monkeypatch.setattr(H._TreeBuilder, "parse_starttag", lambda self, i: calls.append(i) or feed(self, i))
    plain = '<ul class="a"><li id="1">one<li id="2">two &amp; three</li></ul>' * 20
    assert len(H.parse_html(plain).elements()) == 20 and len(calls) == 1
    # The same page with tags that are not in the plainest form.
    odd = plain.replace('">', '" >').replace("</ul>", "</UL>")
    assert H.parse_html(odd).all_texts() == H.parse_html(plain).all_texts() == ["one", "two & three"] * 20


def test_a_page_is_freed_without_garbage_collection():
    import gc

    page = "<html><body>" + "<div><p>one<b>two</b></p></div>" * 50 + "<x/></body></html>"
    gc.collect()
    gc.disable()
    try:
        H.parse_html(page)
        assert not [x for x in gc.get_objects() if isinstance(x, H.Element)]
    finally:
        gc.enable()

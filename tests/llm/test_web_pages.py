"""Web archives and main text on small pages made up for these tests."""

from __future__ import annotations

import hashlib
import io

from courtside.llm.page_template import article_paths, extract_main_text, occurrence_vectors
from courtside.llm.warc import encode_record, read_archives, read_range, write_archives
from courtside.session import scratch_path

SCHEMA = "page_id long, url string, html string"


def test_archives_round_trip_in_small_ranges(spark):
    long = "<p>é" + "same " * 400
    rows = [(1, "http://a.example/1", long), (2, None, long), (5, "http://b.example/", long), (3, "u", None), (4, "u", ""), (6, "u", "short"), (7, "u", "short"), (None, "u", long)]
    files = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(2), scratch_path(spark, "archive-test"))
    back = {r.page_id: r for r in read_archives(files, range_bytes=97).collect()}
    assert len(back) == len(rows)
    for page, _, html in rows:
        body = (html or "").encode()
        refers = 5 if page in (1, 2) else None
        row = back[page]
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(body), hashlib.sha1(body).hexdigest(), refers)
        assert row.record_type == ("revisit" if refers else "response") and (refers or bytes(row.payload) == body)


def test_marks_inside_a_record_are_no_records():
    inner = b"\x1f\x8b\x08" * 50 + bytes(range(256))
    data = b"".join(encode_record(k, "u", inner, None, "2025-01-01T00:00:00Z") for k in range(5))
    for cut in range(1, len(data), 37):
        pages = [r["page_id"] for a, b in ((0, cut), (cut, len(data))) for r in read_range(io.BytesIO(data), a, b)]
        assert pages == list(range(5))


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><nav><a>Menu</a></nav><div class="ad">Buy</div>
<div class="story"><h1>Title {0}</h1><p><b>First &amp; <i>best</i>
 part {0}<br><p>Second {1}</p><form>Sign up</form><div id="comments"><p>Reader says</p></div></div>
<aside>Side</aside><footer>&copy; us</footer><script>x("<p>")</script>"""


def test_main_text_leaves_the_rest_of_the_template(spark):
    rows = [(k, f"https://a.example/{k}", PAGE.format(k, "word " * (20 + k))) for k in range(8)]
    rows += [(20, "https://a.example/n", None), (21, None, ""), (22, "https://b.example/", "plain  text"), (23, "x", "<p>a < b</p><!-- open")]
    found = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    for k in range(8):
        assert found[k] == f"Title {k}\nFirst & best part {k}\nSecond {('word ' * (20 + k)).strip()}"
    assert [found[k] for k in (20, 21, 22, 23)] == ["", "", "plain text", "a < b"]
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_containers_that_repeat_on_a_page_are_no_template(spark):
    page = "<html><body><main><section class='part'><p>{0} one</p></section><section class='part'><p>{0} two</p></section></main></body></html>"
    rows = [(k, "https://a.example/", page.format("word " * k)) for k in range(1, 6)]
    pages = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    assert [r.article for r in article_paths(occurrence_vectors(pages)).collect()] == ["/html/body/main"]
    found = {(r.page_id, r.main_text) for r in extract_main_text(pages).collect()}
    assert found == {(k, "\n".join(f"{('word ' * k)}{end}" for end in ("one", "two"))) for k in range(1, 6)}


def test_headline_and_lead_outside_the_largest_container_stay(spark):
    page = "<html><body><nav>Menu</nav><article><h1>Title {0}</h1><p>Lead {0}</p><div class='body'><p>{1}{0}</p></div></article></body></html>"
    pages = spark.createDataFrame([(k, "https://a.example/", page.format(k, "word " * 50)) for k in range(8)], SCHEMA)
    found = {r.page_id: r.main_text for r in extract_main_text(pages).collect()}
    assert found == {k: f"Title {k}\nLead {k}\n{'word ' * 50}{k}" for k in range(8)}


def test_names_are_a_hint_and_repeated_text_is_template(spark):
    page = """<html><body class='has-sidebar'><div class='promo wrap'><article class='post no-sidebar'><h1>Title {0}</h1>
<div><p>Read our terms.</p></div><p>Text {0}</p><div class='sidebar'>Side {0}</div></article></div></body></html>"""
    rows = [(k, "https://a.example/", page.format(k)) for k in range(8)]
    rows += [(10 + k, "https://b.example/", "<html><body><p>One page at many addresses</p></body></html>") for k in range(8)]
    rows += [(20 + k, "https://c.example/", f"<p>Read our terms.<p>Text {k}") for k in range(8)]
    found = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {k: f"Title {k}\nText {k}" for k in range(8)} | {10 + k: "One page at many addresses" for k in range(8)} | {20 + k: f"Text {k}" for k in range(8)}


def test_sections_headings_and_headers_of_an_article_stay(spark):
    page = """<html><body><header>Site {0}</header><article><header><h1>Dish {0}</h1><p title=it's>By {0}</p></header>
<p><a href=/o'brien>Lead {0}</a></p><h2>Ingredients</h2><p>{0} eggs</p><table><tr><th>Size</th><th>Price</th></tr><tr><td>{0} g</td></tr></table>
<h2>Newsletter</h2><p>Sign up now.</p>{1}<h2>Method</h2><p>Stir {0} times, don't stop</p><div class="site-footer">Bye {0}</div></article></body></html>"""
    extra = {2: "<section class='related-work'>Others found more.</section>", 3: "<div class='share-prices'>Prices rose.</div>", 4: "<div class='notice'>Only here.</div>"}
    rows = [(k, "https://a.example/", page.format(k, extra.get(k, ""))) for k in range(8)]
    table = spark.createDataFrame([(*r, 1) for r in rows], f"{SCHEMA}, _host int")
    found = {r.page_id: r.main_text for r in extract_main_text(table).collect()}
    said = {2: "Others found more.\n", 3: "Prices rose.\n", 4: "Only here.\n"}
    for k in range(8):
        assert found[k] == f"Dish {k}\nBy {k}\nLead {k}\nIngredients\n{k} eggs\nSize\nPrice\n{k} g\n{said.get(k, '')}Method\nStir {k} times, don't stop"

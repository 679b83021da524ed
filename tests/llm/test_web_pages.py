"""Page extraction and archive revisits on small made-up pages and records."""

from __future__ import annotations

import datetime as dt

from ledgerlens.llm import html, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site</h1></header><div id="cookie-notice"><p>We use cookies</p></div>
<div class="wrap"><div class="sidebar"><ul><li>Links</li></ul></div><div class="content"><h2>Title &amp; {n}</h2>
{paragraphs}<form><p>Your mail</p></form></div>
<section class="comments"><p>A reader disagrees, with more words than the whole article has in it {n}</p></section></div>
<footer>Imprint</footer><script>document.write("<p>no</p>")</script></body></html>"""


def pages():
    made = []
    for n in range(12):
        paragraphs = [f"Paragraph {k} of page {n}<br>says <b>something</b>\n new" for k in range(n % 4)]
        markup = "".join(f"<p>{x}" if n % 2 else f"<p>{x}</p>" for x in paragraphs)
        text = "\n\n".join([f"Title & {n}", *(f"Paragraph {k} of page {n} says something new" for k in range(n % 4))])
        made.append((n, f"https://Example.com/{n}", PAGE.replace("{n}", str(n)).replace("{paragraphs}", markup), text))
    made += [(20, None, None, ""), (21, "no url", "", ""), (22, "http://a.b/", "<nav>Menu</nav>", ""),
             (23, "http://a.b/", "Plain &lt;text&gt; <i>only</i", "Plain <text> only"),
             (24, "http://c.d", "<article><p>Cut of", "Cut of"), (24, "http://c.d", "<article><p>Cut of", "Cut of")]
    return made


def test_article_text(spark):
    frame = spark.createDataFrame([(*p[:3], "x") for p in pages()], "page_id long, url string, html string, host string")
    found = html.extract_main_text(frame.repartition(4)).collect()
    assert sorted((r["page_id"], r["url"] or "", r["text"]) for r in found) == sorted(
        (n, url or "", text) for n, url, _, text in pages())
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert html.extract_main_text(frame.limit(0)).count() == 0


def test_wrapper_marks_optional_and_repeated_elements():
    many, none = (html.as_wrapper(html.parse(f"<main><h1>A</h1>{x}</main>")) for x in ("<p>a<p>b", ""))
    (main,) = html.align(none, many).elements
    assert [(x.key, x.optional, x.repeated) for x in main.elements] == [("h1", False, False), ("p", True, True)]


def test_ordinary_markup(spark):
    """Class names, headers, disclaimers, ids and nesting as many sites have them; made up for the test."""
    note = "This disclaimer is on every page and is much longer than what the page itself has to say. " * 3
    pages, expected = [], {}
    for n in range(8):
        for site, markup, text in (
                ("a", f'<div class="page has-sidebar"><article class="post has-sidebar"><p>Story {n}</p></article></div>', f"Story {n}"),
                ("b", f"<header>A long name of the site and its motto</header><p>Short {n}</p>", f"Short {n}"),
                ("c", f'<div class="text"><h1>Title {n}</h1><p>Body {n}</p></div><div class="x"><span>{note}</span></div>',
                 f"Title {n}\n\nBody {n}"),
                ("d", f'<div class="post" id="post-{n}"><h1>Title {n}</h1><div class="info">{note}</div><p>Text {n}</p></div>',
                 f"Title {n}\n\nText {n}"),
                ("e", "<div>" * 700 + f"Deep {n}" + "</div>" * 700, f"Deep {n}")):
            pages.append((f"{site}{n}", f"http://{site}.com/{n}", markup))
            expected[f"{site}{n}"] = text
    frame = spark.createDataFrame(pages, "page_id string, url string, html string")
    assert {r["page_id"]: r["text"] for r in html.extract_main_text(frame).collect()} == expected


def test_wrapper_stays_level_as_pages_grow():
    def size(pages):
        made = html.as_wrapper(html.parse('<div class="post-0" id="post-0"><p>0</p></div>'))
        for n in range(1, pages):
            made = html.align(made, html.as_wrapper(html.parse(f'<div class="post-{n} c{n}" id="post-{n}"><p>{n}</p></div>')))
        return len(str(made.to_list()))

    assert size(400) < size(20) + 20


def test_canonical_urls(spark):
    same = ["http://www.Example.com:80/a/?b=2&a=1&utm_source=x#top", "https://example.com/a?a=1&b=2", "https://u@example.com/a/?a=1&b=2&"]
    urls = spark.createDataFrame([(u,) for u in [*same, "mailto:x", "", None, "http://example.com"]], "url string")
    found = [r[0] for r in urls.select(warc.canonical_url(urls["url"])).collect()]
    assert found == ["example.com/a?a=1&b=2"] * 3 + [None] * 3 + ["example.com"]


def test_revisits_match_brute_force(spark):
    start, records = dt.datetime(2024, 1, 1), []
    for i in range(300):
        kind = ("response", "revisit", "revisit")[i * 7 % 3]
        tag = f"ETag: W/\"{i // 60}\"\r\n" if i % 5 else ""
        head = f"HTTP/1.1 {200 if kind == 'response' else 304} X\r\nContent-Length: {i}\r\n{tag}X-Seen: {i}\r\n"
        records.append((f"r{i:03}", kind, f"http://site/{i % 4}", start + dt.timedelta(minutes=i * 37 % 900),
                        200 if i % 11 else 500, head, f"body {i}" if kind == "response" else None))
    records += [("n1", "revisit", None, start, 304, None, None), ("n2", "revisit", "http://site/1", None, 304, "", None),
                (None, None, None, None, None, None, None), records[0]]
    frame = spark.createDataFrame(records, "record_id string, warc_type string, target_uri string, warc_date timestamp, "
                                           "http_status int, http_header string, payload string")
    found = {r["record_id"]: r for r in warc.resolve_revisits(frame).collect()}
    assert found.keys() == {r[0] for r in records if r[1] == "revisit"}
    for record_id, kind, url, at, _, head, _ in records:
        if kind != "revisit":
            continue
        earlier = [r for r in records if r[1] == "response" and r[4] == 200 and r[2] == url and at and r[3] < at]
        source = max(earlier, key=lambda r: (r[3], r[0]), default=None) if url else None
        own, fields = found[record_id], {f["name"]: f["value"] for f in found[record_id]["fields"]}
        assert own["source_id"] == (source and source[0])
        if source is None:
            assert own["outcome"] == "missing" and own["payload"] is None
            continue
        tags = [next((x for x in h.split("\r\n") if x.startswith("ETag")), None) for h in (source[5], head)]
        expected = "unverified" if None in tags else "resolved" if tags[0] == tags[1] else "modified"
        assert own["outcome"] == expected
        if expected == "modified":
            assert own["payload"] is None
        else:
            # The stored length describes the stored content; all else comes from the update.
            assert own["payload"] == source[6] and fields["Content-Length"] == source[0].lstrip("r0") or source[0] == "r000"
            assert fields["X-Seen"] == str(int(record_id[1:]))
    assert warc.resolve_revisits(frame.limit(0)).count() == 0

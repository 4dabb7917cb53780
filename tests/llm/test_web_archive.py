"""Derived records parsed back by hand, from responses made up for the test."""

from __future__ import annotations

import hashlib
import time
from base64 import b32encode

from touchline.llm.web_archive import Page, derived_records
from touchline.llm.web_archive import plain_text as text_of

HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Odd: a:b\r\n\r\n"
PAGE = ("<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><script>var a='</p>';</script>"
        "<p>One<b>two</b> &lt;3</p><p>caf&eacute;\n x<br>y</p><a class=x href='/up?a=1&amp;b=2'>go</a><a href=\"http://[bad\">z</a></body></html>")


def plain_text(page):
    return text_of(Page.read(page))


def parsed(record):
    head, _, rest = bytes(record).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and rest.endswith(b"\r\n\r\n")
    block = rest[:-4]
    assert int(fields["Content-Length"]) == len(block)
    assert fields["WARC-Block-Digest"] == "sha1:" + b32encode(hashlib.sha1(block).digest()).decode()
    return fields, block.decode()


def test_records_refer_to_their_response(spark):
    rows = [("<urn:uuid:1>", "http://a.example/x/", "2024-01-01T00:00:00Z", HEAD + PAGE, "sha1:KNOWN", "x"), ("<urn:uuid:2>", None, None, None, None, None),
            ("<urn:uuid:2>", None, None, None, None, None), (None, "http://b.example/", None, HEAD, None, "x"), ("<urn:uuid:3>", "u\r\nv", "d", HEAD + "word " * 200_000, None, "x")]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http string, payload_digest string, record_type string")
    found = derived_records(responses).collect()
    assert len(found) == 8 and len({r.record_id for r in found}) == 6
    own = {r.record_type: parsed(r.record) for r in found if r.source_id == "<urn:uuid:1>"}
    for kind, (fields, _) in own.items():
        assert fields["WARC-Type"] == kind and fields["WARC-Refers-To"] == "<urn:uuid:1>" and fields["WARC-Source-Payload-Digest"] == "sha1:KNOWN"
    assert own["conversion"][1] == "Onetwo <3\ncafé x\ny\ngoz"
    lines = own["metadata"][1].split("\r\n")
    assert lines[:4] == ["title: A & B", "source-status: HTTP/1.1 200 OK", "source-header: Content-Type: text/html", "source-header: X-Odd: a:b"]
    assert "outlink: http://a.example/up?a=1&b=2" in lines and "outlink: http://[bad" in lines
    assert [parsed(r.record)[1] for r in found if r.source_id == "<urn:uuid:2>"] == [""] * 4
    assert len(next(parsed(r.record)[1] for r in found if r.source_id == "<urn:uuid:3>" and r.record_type == "conversion")) == 999_999
    assert derived_records(responses.limit(0)).count() == 0


def test_unclosed_elements_end_with_the_page():
    assert plain_text("a <script>b") == "a" and plain_text("a <!-- b") == "a" and plain_text("1 < 2 > 0") == "1 < 2 > 0"


def test_a_head_may_be_left_open():
    assert plain_text("<html><head><meta charset=utf-8><title>T</title><style>p{}</style><body><p>One</p>two") == "One\ntwo"
    assert plain_text("<head><title>T</title><p>One") == "One"
    assert plain_text("<title-card>One</title-card> two") == "One two"


def test_links_follow_the_base_and_skip_what_is_hidden():
    page = Page.read("<base href='/b/'><base href='/c/'><!-- <a href=no1> --><script>'<a href=no2>'</script><A\nclass=x HREF = \"x?a&amp;b\">t</a><a name=y>"
                     "<abbr href=no3><a href=y>")
    assert (page.base, page.links) == ("/b/", ["x?a&b", "y"])


def test_broken_pages_take_time_in_proportion():
    """Ten megabytes each; made up for the test."""
    for piece in ("<a ", "<title>", "<!--", "<script>", "<a href='", "<", "</", "<p>", "<title></titl", "<a href=x>"):
        page = piece * (10_000_000 // len(piece))
        start = time.process_time()
        plain_text(page)
        assert time.process_time() - start < 30, piece

"""Derived web-archive records: metadata and plain text for stored responses.

Each WARC response gives two records that refer to it by its identifier: a
``metadata`` record with the page's title, links and source headers, and a
``conversion`` record with its text. Identifiers follow from the response's
own, so a task that runs again writes the same records.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is not text of the page, and where each ends.
HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "title")}
COMMENT_END = re.compile("-->")
HIDDEN_START = re.compile(rf"<(?:!--|({'|'.join(HIDDEN)})(?=[\s/>])[^>]*)", re.I)
#: Elements that stand on lines of their own.
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|footer|header|blockquote|pre)(?=[\s/>])[^>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
LINK_TAG = re.compile(r"<(a|base)\s[^>]*>", re.I)
HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACES = re.compile(r"[ \t\r\f\v\xa0]+")
LINES = re.compile(r" ?\n[ \n]*")
BATCH_BYTES = 16 << 20
SCHEMA = ("source_id string, record_type string, record_id string, refers_to string, target_uri string, "
          "source_payload_digest string, block_digest string, record binary")


@dataclass
class Page:
    """What a page shows and where it leads."""

    title: str
    base: str
    links: list[str]
    text: str

    @staticmethod
    def read(html_text: str) -> Page:
        """Comments and hidden elements that stay open end with the page; a tag that does is text.

        No part is searched again from each of many starts, so a broken page
        takes time in proportion to its length.
        """
        seen, title, at = [], "", 0
        while found := HIDDEN_START.search(html_text, at):
            seen.append(html_text[at : found.start()])
            close = (HIDDEN[found[1].lower()] if found[1] else COMMENT_END).search(html_text, found.end())
            if close and not title and found[1] and found[1].lower() == "title":
                title = html.unescape(html_text[found.end() + 1 : close.start()])
            at = close.end() if close else len(html_text)
        seen = " ".join([*seen, html_text[at:]])
        # Up to the last ">" every tag has an end, so none is read twice; after it there are none.
        end = seen.rfind(">") + 1
        tags, base, links = seen[:end], "", []
        for tag in LINK_TAG.finditer(tags):
            if found := HREF.search(tag[0]):
                link = html.unescape(found[1] or found[2] or found[3] or "")
                if tag[1].lower() == "a":
                    links.append(link)
                else:
                    base = base or link
        return Page(title, base, links, TAG.sub("", BREAK.sub("\n", tags.replace("\n", " "))) + seen[end:].replace("\n", " "))


def plain_text(page: Page) -> str:
    """The visible text of a page: one line per block, entities resolved."""
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(page.text))).strip()


def absolute(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:  # such as a broken IPv6 host; kept as written
        return link


def digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def _value(text: str) -> str:
    """A header value: one line, whatever the source held."""
    return " ".join(text.split())


def write_record(kind: str, refers_to: str, uri: str, date: str, content_type: str, block: bytes, more: dict[str, str]) -> tuple[str, str, bytes]:
    """(identifier, block digest, bytes) of one WARC 1.1 record."""
    record_id, block_digest = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>", digest(block)
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, "WARC-Target-URI": uri, "WARC-Date": date,
              "WARC-Block-Digest": block_digest, **more, "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "".join(f"{k}: {_value(v)}\r\n" for k, v in fields.items() if v)
    return record_id, block_digest, b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derive(record_id: str, uri: str, date: str, http: str, payload_digest: str | None) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    headers, _, page = http.partition("\r\n\r\n")
    status, *lines = headers.split("\r\n")
    payload_digest = payload_digest or digest(page.encode())
    seen = Page.read(page)
    base = absolute(uri, seen.base)
    fields = [("title", seen.title), ("source-status", status), *(("source-header", line) for line in lines)]
    fields += [("outlink", absolute(base, link)) for link in seen.links]
    about = "".join(f"{k}: {_value(v)}\r\n" for k, v in fields if _value(v)).encode()
    source = {"WARC-Source-Payload-Digest": payload_digest}
    rows = []
    for kind, content_type, block in (("metadata", "application/warc-fields", about), ("conversion", "text/plain; charset=utf-8", plain_text(seen).encode())):
        own_id, block_digest, record = write_record(kind, record_id, uri, date, content_type, block, source)
        rows.append((record_id, kind, own_id, record_id, uri, payload_digest, block_digest, record))
    return rows


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for each response (record_id, target_uri, warc_date, http, payload_digest).

    ``http`` is the stored message: status line, headers, an empty line and the
    page. A missing payload digest is computed. Null texts count as empty: an
    empty page gives an empty conversion record. Rows without a record_id have
    nothing to refer to and give none. Repeated rows give the same records
    again; other columns are ignored.
    """
    names = ["record_id", "target_uri", "warc_date", "http", "payload_digest"]
    kinds = pa.schema([(part.split()[0], pa.binary() if part.endswith("binary") else pa.string()) for part in SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for at in range(batch.num_rows):
                record_id, uri, date, http, known = (batch.column(c)[at].as_py() for c in names)
                rows += derive(record_id, uri or "", date or "", http or "", known)
                held += len(http or "")
                if held > BATCH_BYTES or at == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)
                    rows, held = [], 0

    return responses.where("record_id is not null").select(*names).mapInArrow(run, SCHEMA)

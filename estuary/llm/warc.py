"""Derivatives of web archives: for each response record, a metadata record and a plain-text
conversion record, linked with it and each other.

A record is a row of ``headers`` (the WARC named fields) and ``block`` (its bytes); a response's
block is the HTTP message as received. Derived records refer to the response's id, keep its URI
and date, and are named by hashes of that id, so building them again gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estuary.llm.common import col

RECORD_DDL = "headers map<string,string>, block binary"
RECORD_COLUMNS = ["headers", "block"]

HIDDEN = {"script", "style", "template", "noscript"}
BLOCKS = {
    "p", "div", "br", "li", "ul", "ol", "tr", "table", "h1", "h2", "h3", "h4", "h5", "h6", "article", "section",
    "nav", "header", "footer", "pre", "blockquote", "td", "th",
}
NAME = re.compile(r"(/?)([a-z][a-z0-9]*)\b", re.I)
HREF = re.compile(r"""\bhref\s*=\s*["']?([^"'\s>]+)""", re.I)
CLOSING = {name: re.compile(rf"</{name}\s*>", re.I) for name in (*HIDDEN, "head", "title")}
TAG = re.compile(r"<[^<>]*>")
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def tidy_text(text: str) -> str:
    """A line for each that has any text, with single blanks."""
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def read_page(page: str) -> tuple[str, list[str], str]:
    """Title, links and visible text of a page, which has a line for each block.

    The page is read once from left to right, however broken it is. A tag that never ends is text,
    and so is what follows a comment or script that is never closed."""
    title, links, text = None, {}, []
    at, head_end = 0, 0
    never_closed = set()

    def closing(name: str, after: int) -> re.Match | None:
        """Where the element ends. What isn't found once can't be found further on."""
        found = None if name in never_closed else CLOSING[name].search(page, after)
        if not found:
            never_closed.add(name)
        return found

    while (start := page.find("<", at)) >= 0 and (end := page.find(">", start)) >= 0:
        if start >= head_end:
            text.append(page[max(at, head_end) : start])
        at = end + 1
        if page.startswith("<!--", start) and "--" not in never_closed:
            close = page.find("-->", start + 4)
            if close < 0:
                never_closed.add("--")
            else:
                at = close + 3
            continue
        if not (named := NAME.match(page, start + 1)):
            continue
        opens, name = not named[1], named[2].lower()
        if name in BLOCKS:
            text.append("\n")
        if opens and name in HIDDEN and (close := closing(name, named.end())):
            at = close.end()
        elif opens and name == "head" and (close := closing(name, at)):
            head_end = close.end()
        elif opens and name == "title" and title is None and (close := closing(name, at)):
            title = page[at : close.start()]
        elif opens and name == "a" and (link := HREF.search(page, named.end(), end)):
            links[html.unescape(link[1])] = None
    text.append(page[max(at, head_end) :])
    return " ".join(tidy_text(TAG.sub("", title or "")).split()), list(links), tidy_text("".join(text))


def block_digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_message(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields (names in lower case, repeated ones each) and body of an HTTP
    message. What doesn't begin like one is all body."""
    head, _, body = message.partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/"):
        return "", [], message
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = (line.partition(":") for line in lines)
    return status, [(name.strip().lower(), value.strip()) for name, _, value in fields], body


def codings(fields: list[tuple[str, str]], name: str) -> list[str]:
    """The codings that the fields of this name list, the last applied first."""
    listed = ",".join(value for field, value in fields if field == name).lower().split(",")
    return [coding.strip() for coding in reversed(listed) if coding.strip()]


def join_chunks(body: bytes) -> bytes:
    """A chunked body in one piece, as far as it was received. Archives may have joined the chunks
    and kept the header, so a body that doesn't begin with a chunk is returned as it is."""
    parts, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts or size else body


def inflate(body: bytes) -> bytes:
    """A gzip or deflate body unpacked, as far as it is sound; one that is neither as it is."""
    for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # with a gzip or zlib header, and without
        parts, rest = [], body
        try:
            while rest:  # gzip members may follow each other
                stream = zlib.decompressobj(window)
                for at in range(0, len(rest), 1024):
                    parts.append(stream.decompress(rest[at : at + 1024]))
                    if stream.eof:
                        break
                rest = stream.unused_data + rest[at + 1024 :]
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def decode_body(body: bytes, encodings: list[str]) -> bytes:
    for encoding in encodings:
        if encoding == "chunked":
            body = join_chunks(body)
        elif encoding in ("gzip", "x-gzip", "deflate"):
            body = inflate(body)
    return body


def derive(source: dict[str, str], message: bytes) -> list[tuple[dict[str, str], bytes]]:
    """The metadata record of a response and, if it is a page or plain text, the conversion."""
    status, fields, body = split_message(message)
    body = decode_body(body, codings(fields, "transfer-encoding"))
    content = decode_body(body, codings(fields, "content-encoding"))
    kind, _, parameters = dict(fields).get("content-type", "").partition(";")
    charset = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", parameters)
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # an unknown charset
        page = content.decode("utf-8", "replace")
    is_page = kind.strip().lower() in ("text/html", "application/xhtml+xml", "")
    source_id = source.get("WARC-Record-ID", "")

    def record(derived: str, content_type: str, block: bytes, **links: str):
        return (
            {
                "WARC-Type": derived,
                "WARC-Record-ID": record_id(source_id, derived),
                "WARC-Refers-To": source_id,
                **{k: source[k] for k in ("WARC-Target-URI", "WARC-Date") if k in source},
                **links,
                "Content-Type": content_type,
                "Content-Length": str(len(block)),
                "WARC-Block-Digest": block_digest(block),
            },
            block,
        )

    has_text = is_page or kind.strip().lower() == "text/plain"
    described = [
        ("http-status", status),
        *((f"http-{name}", value) for name, value in fields),
        ("source-block-digest", source.get("WARC-Block-Digest") or block_digest(message)),
        ("source-payload-digest", source.get("WARC-Payload-Digest") or block_digest(body)),
    ]
    if has_text:
        described.append(("conversion", record_id(source_id, "conversion")))
    text = page
    if is_page:
        title, links, text = read_page(page)
        described += [("title", title), *(("outlink", link) for link in links)]
    block = "".join(f"{name}: {value}\r\n" for name, value in described if value).encode()
    records = [record("metadata", "application/warc-fields", block)]
    if has_text:
        records.append(record("conversion", "text/plain; charset=utf-8", text.encode()))
    return records


def record_id(source_id: str, derived: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{derived}')}>"


def build_derivatives(records: DataFrame) -> DataFrame:
    """(headers, block) of what derives from the response records among ``records``: a metadata
    record for each, and a conversion record for pages and plain text. A null block is an empty
    message, null headers belong to no response; repeated records are derived from each time."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            derived = [
                new
                for headers, block in zip(batch.column(0), batch.column(1))
                for new in derive(dict(headers.as_py()), block.as_py() or b"")
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(h.items()) for h, _ in derived], pa.map_(pa.string(), pa.string())),
                 pa.array([b for _, b in derived], pa.binary())],
                names=RECORD_COLUMNS,
            )

    responses = records.where(F.lower(col("headers")["WARC-Type"]) == "response")
    return responses.select(*RECORD_COLUMNS).mapInArrow(build, RECORD_DDL)


def record_bytes(headers: Column, block: Column) -> Column:
    """The record as it stands in a WARC file."""
    fields = F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n")))
    head = F.concat(F.lit("WARC/1.1\r\n"), F.array_join(fields, ""), F.lit("\r\n"))
    return F.concat(F.encode(head, "utf-8"), block, F.encode(F.lit("\r\n\r\n"), "utf-8"))

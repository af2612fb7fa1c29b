"""Metadata and plain-text records (WARC) derived from archived web responses."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame

from parity.llm.batches import in_slices

_NAME = re.compile(r"(/?)([a-zA-Z]\w*)")
_HREF = re.compile(r"""(?i)\bhref\s*=\s*(["']?)""")
_VALUE = re.compile(r"[^\s>]+")
_CLOSING = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "noscript", "template", "title")}
_BREAKS = frozenset("p div br li ul ol h1 h2 h3 h4 h5 h6 tr table article section nav title head body".split())
# More digits than any character's number has; Python refuses to read thousands of them.
_NO_CHARACTER = re.compile(r"&#[0-9]{100,};?")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def unescape(text: str) -> str:
    return html.unescape(_NO_CHARACTER.sub("\ufffd", text))


def read_page(page: str) -> tuple[str | None, list[str], str]:
    """Title, link targets and visible text (a line for each block) of a page, from one pass over its marks.

    Scripts, styles, templates and comments are hidden. A mark that is never closed is
    text. What is not found once is not looked for again, so time grows with the page.
    """
    missing = set()

    def find(sign: str, start: int) -> int:
        at = -1 if sign in missing else page.find(sign, start)
        if at < 0:
            missing.add(sign)
        return at

    def closing(name: str, start: int) -> re.Match | None:
        found = None if name in missing else _CLOSING[name].search(page, start)
        if found is None:
            missing.add(name)
        return found

    title, links, parts, at = None, [], [], 0
    while (mark := find("<", at)) >= 0:
        parts.append(page[at:mark])
        if page.startswith("<!--", mark) and (end := find("-->", mark + 4)) >= 0:
            parts.append(" ")
            at = end + 3
            continue
        named = _NAME.match(page, mark + 1)
        end = find(">", mark + 1) if named or page.startswith("!", mark + 1) else -1
        if end < 0:
            parts.append("<")
            at = mark + 1
            continue
        at = end + 1
        if not named:
            continue
        name, opens = named[2].lower(), not named[1]
        if name in _BREAKS:
            parts.append("\n")
        if opens and name in _CLOSING and (name != "title" or title is None) and (close := closing(name, at)):
            if name == "title":
                title = unescape(page[at : close.start()]).strip()
            else:
                parts.append(" ")
                at = close.end()
        elif opens and name in ("a", "area", "link") and (href := _HREF.search(page, mark, end)):
            if href[1]:
                stop = find(href[1], href.end())
                links += [unescape(page[href.end() : stop])] if stop >= 0 else []
            elif value := _VALUE.match(page, href.end(), end):
                links.append(unescape(value[0]))
    parts.append(page[at:])
    lines = (" ".join(x.split()) for x in unescape("".join(parts)).split("\n"))
    return title, links, "\n".join(line for line in lines if line)


def record(kind: str, uri: str, refers_to: str, date: str, source_digest: str, content_type: str, content: str) -> tuple[str, bytes]:
    """The id and the bytes of one WARC record that refers to a response."""
    body = content.encode()
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    heads = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": refers_to, "WARC-Target-URI": re.sub(r"\s", "%20", uri),
             "WARC-Date": date, "WARC-Block-Digest": digest(body), "WARC-Source-Payload-Digest": source_digest,
             "Content-Type": content_type, "Content-Length": len(body)}
    lines = "".join(f"{key}: {value}\r\n" for key, value in heads.items() if value != "")
    return name, f"WARC/1.0\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def derive_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", body: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Two records for each response: its metadata (JSON) and its plain text (conversion).

    Both refer to the response by an id made from its URL and content, and keep its URL,
    date, length and payload digest. If ``pages`` has ``record_id``, ``warc_date`` or
    ``http_headers``, those are kept instead. Null URLs and bodies count as empty.
    """
    optional = [f"cast(`{c}` as string) as {c}" if c in pages.columns else f"cast(null as string) as {c}" for c in ("record_id", "warc_date", "http_headers")]
    rows = pages.selectExpr(f"`{page_id}` as page_id", f"coalesce(`{url}`, '') as url", f"coalesce(`{body}`, '') as body", *optional)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for row in batch.to_pylist():
            page, payload = row["body"], row["body"].encode()
            source = digest(payload)
            refers = row["record_id"] or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, row['url'] + ' ' + source)}>"
            when = row["warc_date"] or date
            title, links, text = read_page(page)
            facts = {"uri": row["url"], "http_headers": row["http_headers"], "length": len(payload), "payload_digest": source,
                     "title": title, "links": links}
            for kind, content_type, content in (("metadata", "application/json", json.dumps(facts, ensure_ascii=False)), ("conversion", "text/plain", text)):
                name, whole = record(kind, row["url"], refers, when, source, content_type, content)
                out.append({"page_id": row["page_id"], "record_type": kind, "record_id": name, "refers_to": refers,
                            "target_uri": row["url"], "payload_digest": source, "content": content, "record": whole})
        return pa.RecordBatch.from_pylist(out, schema)

    kind = {"bigint": pa.int64(), "int": pa.int32()}.get(dict(rows.dtypes)["page_id"], pa.string())
    texts = ("record_type", "record_id", "refers_to", "target_uri", "payload_digest", "content")
    schema = pa.schema([("page_id", kind), *((c, pa.string()) for c in texts), ("record", pa.binary())])
    return rows.mapInArrow(in_slices(work), f"page_id {dict(rows.dtypes)['page_id']}, {', '.join(f'{c} string' for c in texts)}, record binary")

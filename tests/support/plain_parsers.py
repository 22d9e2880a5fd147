"""Reference parsers for HTML and PDF, which SQL cannot parse. No code is shared with the library."""

import codecs
import re
import zlib
from html.parser import HTMLParser


class _HtmlTokenizer(HTMLParser):
    """Tokenize HTML with the standard library parser.

    Text nodes become strings. Tags become (name, +1 for start or -1 for end, attributes) tuples.
    """

    def __init__(self, html):
        super().__init__()
        self.found, self._in_code = [""], False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self._in_code = tag in ("script", "style")
        self.found += [
            (tag, 1, {name: value or "" for name, value in reversed(attrs)}),
            "",
        ]

    def handle_endtag(self, tag):
        self._in_code = False
        self.found += [(tag, -1, {}), ""]

    def handle_data(self, data):
        self.found[-1] += "" if self._in_code else data

    def handle_comment(self, data):
        self.found.append("")

    handle_decl = handle_pi = handle_comment


def elements(html, tag):
    """Yield the attributes and text nodes of each element with the given tag."""
    stripped = (
        token.strip() if isinstance(token, str) else token
        for token in _HtmlTokenizer(html).found
    )
    tokens = [token for token in stripped if token]
    for index, token in enumerate(tokens):
        if token[:2] == (tag, 1):
            depth, texts = 1, []
            for next_token in tokens[index + 1 :]:
                if isinstance(next_token, str):
                    texts.append(next_token)
                elif next_token[0] == tag and (depth := depth + next_token[1]) == 0:
                    break
            yield token[2], texts


def notice_links(listing_pages):
    for page in listing_pages:
        titles_by_url = {}
        for attributes, texts in elements(page["html"] or "", "a"):
            if "/food-recalls/recall-alert/" in attributes.get("href", ""):
                url = re.sub("^/", "https://recalls.example/", attributes["href"])
                titles_by_url.setdefault(url, "".join(texts))
        for position, (url, title) in enumerate(titles_by_url.items(), 1):
            yield page["listing_id"], page["crawl_id"], position, url, title, page[
                "fetched_at"
            ]


def notice_detail(notice_pages):
    for fetch in notice_pages:
        error = fetch["fetch_error"]
        text = ""
        publication_date = None
        if error is None and (fetch["http_status"] or 0) >= 400:
            error = f"HTTP {fetch['http_status']}"
        html = fetch["html"] if error is None and fetch["html"] else ""
        containers = [
            element
            for tag in ("main", "article", "body")
            for element in elements(html, tag)
        ]
        if containers:
            text = "\n".join(containers[0][1])
        for attributes, texts in list(elements(html, "time"))[:1]:
            publication_date = attributes.get("datetime", "".join(texts))
        metadata = [
            fetch[name] for name in ("fetch_id", "crawl_id", "url", "fetched_at")
        ]
        yield *metadata, text, publication_date, error


def extract_pdf_pages(data):
    """Extract page texts from a simple PDF via its xref table. Return None if it is corrupt."""
    if (
        not data.startswith(b"%PDF-")
        or not data.rstrip().endswith(b"%%EOF")
        or b"xref" not in data
    ):
        return None
    offsets = [
        0,
        *map(int, re.findall(rb"(\d{10}) 00000 n", data[data.rindex(b"\nxref") :])),
    ]

    def search_object(object_number, pattern):
        return re.compile(pattern).search(data, offsets[int(object_number)])

    page_tree_ref = search_object(
        re.findall(rb"/Root (\d+)", data)[-1], rb"/Pages (\d+)"
    )[1]
    texts = []
    for page_ref in re.findall(
        rb"(\d+) 0 R", search_object(page_tree_ref, rb"/Kids \[(.*?)\]")[1]
    ):
        header = search_object(
            search_object(page_ref, rb"/Contents (\d+)")[1],
            rb"<<.*/Length (\d+).*>>\nstream\n",
        )
        content = data[header.end() : header.end() + int(header[1])]
        content = zlib.decompress(content) if b"Flate" in header[0] else content
        octal_escaped = re.sub(
            rb"\\([\\()])", lambda match: b"\\%03o" % ord(match[1]), content
        )
        lines = re.findall(rb"^\((.*)\) Tj", octal_escaped, re.MULTILINE)
        texts.append(
            "\n".join(codecs.escape_decode(line)[0].decode("cp1252") for line in lines)
        )
    return texts


def is_taken_report(file):
    return bool(re.fullmatch(r"[^_./][^/]*\.pdf", file["path"]) and file["content"])


def grocery_documents(report_files):
    for file in filter(is_taken_report, report_files):
        for page_number, text in enumerate(extract_pdf_pages(file["content"]) or [], 1):
            if text:
                yield file["path"], len(file["content"]), page_number, text


def report_extraction_audit(report_files):
    for file in report_files:
        pages = extract_pdf_pages(file["content"]) if is_taken_report(file) else None
        if pages is None:
            outcome = "unreadable" if is_taken_report(file) else "skipped"
            yield file["path"], outcome, None, None, None, None
        else:
            short_page_count = sum(1 <= len(text) <= 10 for text in pages)
            outcome = "ok" if any(pages) else "no_text"
            yield file["path"], outcome, len(pages), pages.count(
                ""
            ), short_page_count, len("".join(pages))

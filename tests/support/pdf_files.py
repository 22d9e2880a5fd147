"""Build minimal PDF files for tests."""

import zlib

HELVETICA = (
    b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"
)
PAGE = b"<< /Type /Page /Parent 2 0 R /Resources << /Font << /F1 3 0 R >> >> /Contents %d 0 R >>"


def build_stream_object(data, compress=False):
    data, filter_entry = (
        (zlib.compress(data), b" /Filter /FlateDecode") if compress else (data, b"")
    )
    return b"<< /Length %d%s >>\nstream\n%s\nendstream" % (
        len(data),
        filter_entry,
        data,
    )


def assemble_pdf(objects):
    """Assemble a PDF from objects numbered from 1. The first object must be the catalog."""
    data, offsets = b"%PDF-1.4\n", []
    for object_number, body in enumerate(objects, 1):
        offsets.append(len(data))
        data += b"%d 0 obj\n%s\nendobj\n" % (object_number, body)
    xref_size = len(objects) + 1
    xref_entries = b"".join(b"%010d 00000 n \n" % offset for offset in offsets)
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        xref_size,
        len(data),
    )
    return (
        data + b"xref\n0 %d\n0000000000 65535 f \n" % xref_size + xref_entries + trailer
    )


def from_contents(contents, compress=False):
    """Build a PDF with one page per content stream. Page objects are stored in reverse order."""
    page_refs = b" ".join(
        b"%d 0 R" % (4 + 2 * index) for index in reversed(range(len(contents)))
    )
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] /Count %d >>" % (page_refs, len(contents)),
        HELVETICA,
    ]
    for content in reversed(contents):
        objects += [PAGE % (len(objects) + 2), build_stream_object(content, compress)]
    return assemble_pdf(objects)


def encode_string_literal(text):
    escaped = (
        (
            b"\\%03o" % byte
            if byte > 126
            else b"\\%c" % byte if byte in b"()\\" else b"%c" % byte
        )
        for byte in text.encode("cp1252")
    )
    return b"(" + b"".join(escaped) + b")"


def from_texts(*pages, compress=False):
    """Build a PDF with one page per string, preserving line breaks."""
    page_operators = (
        b" T*\n".join(
            encode_string_literal(line) + b" Tj" for line in page.splitlines()
        )
        for page in pages
    )
    return from_contents(
        [
            b"BT /F1 9 Tf 12 TL 56 790 Td\n%s\nET" % operators
            for operators in page_operators
        ],
        compress,
    )

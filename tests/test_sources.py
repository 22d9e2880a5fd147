"""Tests for the source parsers. All documents, including the malformed ones, are synthetic."""

import csv
import io
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larderline.plans.medallion.checks import audit_notice_files
from larderline.sources import feeds, html
from larderline.sources.folders import read_folder
from larderline.sources.notices import parse_notices
from larderline.sources.web_pages import RecallSite, extract_details, extract_links
from tests.support import awkward, pdf_files, plain_parsers
from tests.support.compare import assert_same_rows, rows_of, collect_sorted_tuples
from tests.support.tables import raw_table


def parse_retail_responses(spark, *bodies):
    requests = [
        {"file_id": index, "feed": "retail", "http_status": 200, "body": body}
        for index, body in enumerate(bodies)
    ]
    files_df = feeds.build_response_files(
        raw_table(spark, "feed_files", requests), feeds.RETAIL
    )
    return feeds.parse_responses(files_df, feeds.RETAIL)


def test_csv_writer_output_round_trips_in_any_column_order(spark, either_limits):
    rng = random.Random(5)
    columns = ["region", "industry", "time_period", "obs_comment"]
    fragments = [",", '"', '""', "\n", "\r\n", " ", "a", "é", "\\", "#", "'"]
    bodies, expected = [], []
    for file_id in range(40):
        column_order, buffer = rng.sample(columns, len(columns)), io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_terminator = rng.choice(["\n", "\r\n"])
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_terminator)
        writer.writerow(name.upper() for name in column_order)
        for _ in range(rng.randrange(30)):
            record = {
                name: "".join(rng.choices(fragments, k=rng.randrange(5)))
                for name in columns
            }
            writer.writerow(record[name] for name in column_order)
            expected.append(
                {"file_id": file_id} | {k: v or None for k, v in record.items()}
            )
        bodies.append(buffer.getvalue())
    assert_same_rows(
        rows_of(parse_retail_responses(spark, *bodies).select("file_id", *columns)),
        expected,
    )


def test_bronze_preserves_undeclared_columns_and_raw_value(spark):
    (row,) = rows_of(
        parse_retail_responses(spark, "UNIT_MULT,DECIMALS,OBS_VALUE,NOTE\n6,1,n.p.,\n")
    )
    assert row["other_columns"] == [("DECIMALS", "1"), ("NOTE", None)]
    assert (row["unit_mult"], row["obs_value"], row["obs_value_text"]) == (
        "6",
        None,
        "n.p.",
    )


def test_long_fields_and_records_are_not_truncated(spark):
    comment = 'line, "quoted"\n' * 50_000
    body = (
        "X," * 3000
        + "OBS_COMMENT\n"
        + "1," * 3000
        + '"'
        + comment.replace('"', '""')
        + '"'
    )
    assert (
        parse_retail_responses(spark, body).select("obs_comment").first()[0] == comment
    )


def test_long_notices_are_not_truncated(spark):
    content_expr = """'{"url": "a", "full_text": "' || repeat('x', 21000000 + id) || '"}' AS content"""
    notices_df = parse_notices(
        spark.range(1).selectExpr("'a.json' AS filename", content_expr)
    )
    assert collect_sorted_tuples(notices_df.selectExpr("length(full_text)")) == [
        (21_000_000,)
    ]


def test_malformed_notice_detection_matches_stdlib_json(spark):
    def count_records(body):
        try:
            value = json.loads(body)
        except ValueError:
            return None
        objects = value if isinstance(value, list) else [value]
        return len(objects) if all(isinstance(item, dict) for item in objects) else None

    rng = random.Random(9)
    fragments = [
        '{"url":"a"}',
        "{}",
        *"[]{}, ",
        ',"title":"x"',
        ',"many":[',
        ',"whole":true',
        "null",
    ]
    bodies = [
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(5_000)
    ]
    files_df = spark.createDataFrame(
        enumerate(bodies + awkward.NOTICES_WITH_TRAILING_CONTENT), "n int, body string"
    )
    audit_df = audit_notice_files(files_df.selectExpr("n || '.json' AS path", "body"))
    record_counts = dict(
        audit_df.selectExpr(
            "path", "IF(outcome = 'malformed', NULL, records)"
        ).collect()
    )
    for n, body in enumerate(bodies + awkward.NOTICES_WITH_TRAILING_CONTENT):
        assert record_counts[f"{n}.json"] == count_records(body), body


def test_filter_by_request_key_applies_and_validates_key_and_start_period(spark):
    rows = [
        awkward.retail("9", code, period, 1)
        for code in "ab"
        for period in ("1999-12", "2000-01")
    ]
    observations_df = raw_table(spark, "retail_obs", rows)
    filtered_df = feeds.filter_by_request_key(
        observations_df, feeds.RETAIL, "M1.a+c...M", "2000-01"
    )
    assert collect_sorted_tuples(filtered_df.select("industry", "time_period")) == [
        ("a", "2000-01")
    ]
    with pytest.raises(ValueError, match="request key"):
        feeds.filter_by_request_key(observations_df, feeds.RETAIL, "M1.a", "2000-01")
    with pytest.raises(ValueError, match="not a period"):
        feeds.filter_by_request_key(observations_df, feeds.RETAIL, "....", "2000-Q1")


def test_read_folder_reads_only_visible_top_level_files(spark, tmp_path):
    folder = tmp_path / "landing 100%"
    skipped_names = ["_m.pdf", ".h.pdf", "c.PDF", "c.pdf.tmp", "x/d.pdf", "y=1/e.pdf"]
    for name in ["a.pdf", "!b.pdf", *skipped_names]:
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(b"123")
    (folder / "empty.pdf").touch()
    for path_variant in (str(folder), f"file://{folder}/", f"file:{folder}//."):
        files_df = read_folder(spark, path_variant, ".pdf").select("filename", "length")
        assert collect_sorted_tuples(files_df) == [("!b.pdf", 3), ("a.pdf", 3)]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<body>b<article>a</article><MAIN>m</MAIN></body>", "m"),
        ("<body>b<article>a</article><article>z</article></body>", "a"),
        ("<body><main></main>b</body>", ""),
        ("<p>outside</p>", ""),
        ("<main>a<main>b</main>c</main>d", "a\nb\nc"),
        ("<main>a<!-- x -->b<br>&nbsp;c &amp; d < e", "a\nb\nc & d < e"),
        ("<main><script>if (a < b) '</main>'</script><style>p {}</style>x</main>", "x"),
        (
            "<main>A<script src=/js/>var x=1</script>B<style a=b/>p {}</style></main>",
            "A\nB",
        ),
    ],
)
def test_main_text(page, text):
    assert html.main_content(page)["full_text"] == text


@pytest.mark.parametrize(
    ("page", "date"),
    [
        ("<time datetime=' 2024 '>x</time><time datetime=2025></time>", " 2024 "),
        ("<time datetime>x</time>", ""),
        ("<time> 3 <b>May</b></time>", "3May"),
        ("<main>undated</main>", None),
    ],
)
def test_publication_date(page, date):
    assert html.main_content(page)["publication_date"] == date


HTML_FRAGMENTS = [
    *(
        "<main>",
        "</MAIN >",
        "<main/>",
        "<mainly>",
        "<br/>",
        "<p title='a > b' hidden>",
        "</p>",
    ),
    *(
        "<a href=/x/>",
        '<A id=1 HREF = "a&amp;b>" href=later>',
        "<a href>",
        '<a href="x"/>',
        "</a>",
    ),
    *(
        "<!-- <a href=c> -->",
        "<!DOCTYPE html>",
        "<?xml ?>",
        "<script src='a'/>",
        "<scripted>",
    ),
    *(
        "<script>a<b '</main>'</SCRIPT>",
        "<style media=all>a>b {}</style>",
        "1 < 2 > 0",
        "<3",
    ),
    *(
        "<script src=/js/><a href=d></script>",
        "<style a=b />",
        "<script/>",
        "<style/ >x</style>",
    ),
    *("text", " ", "\n", "&nbsp;", "&lt;a&gt;", "&copy ", "&#150;", "it's", '"', "é"),
]


@settings(database=None, derandomize=True, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_html_parsing_matches_stdlib_parser(page):
    anchors = plain_parsers.elements(page, "a")
    assert html.links(page) == [
        {"href": a["href"], "title": "".join(text)} for a, text in anchors
    ]
    _, nodes = next(plain_parsers.elements(page, "main"), (None, []))
    assert html.main_content(page)["full_text"] == "\n".join(nodes)


@pytest.mark.parametrize(
    "unfinished", ["<a", "<a x='", "<!--", "<script>", "<a x='>' "]
)
def test_long_unterminated_markup_is_parsed_in_one_pass(unfinished):
    assert (
        html.main_content("<main>kept</main>" + unfinished * 200_000)["full_text"]
        == "kept"
    )


def test_titles_are_extracted_only_for_links_matching_marker():
    page = "<a href=/other>unclosed" * 50_000 + "<a href=/n/1>wanted</a>"
    assert html.links(page, "/n/") == [{"href": "/n/1", "title": "wanted"}]


def test_extract_links_supports_custom_site(spark):
    page = '<a href="/n/1"> A <b>b</b></a><a href=/x>x</a>'
    page += "<script src=/js/><a href=/n/3>hidden</a></script>"
    page += '<a href="https://s/n/1">again</a><a href=/n/2>'
    listings_df = raw_table(
        spark,
        "listing_pages",
        [awkward.make_listing_row(1, 1, awkward.at("2024-01-01"), page)],
    )
    links_df = extract_links(listings_df, RecallSite("https://s", notice_path="/n/"))
    assert collect_sorted_tuples(links_df.select("position", "url", "title")) == [
        (1, "https://s/n/1", "Ab"),
        (2, "https://s/n/2", ""),
    ]


def test_unparseable_page_produces_error_row(spark):
    page, fetched_at = "<main>&#" + "9" * 5000 + ";</main>", awkward.at("2024-01-01")
    fetches_df = raw_table(
        spark, "notice_pages", [awkward.fetch(1, 1, "a", fetched_at, page)]
    )
    (row,) = extract_details(fetches_df).collect()
    assert row.full_text == "" and row.error.startswith("unreadable page")
    listings_df = raw_table(
        spark, "listing_pages", [awkward.make_listing_row(1, 1, fetched_at, page)]
    )
    assert extract_links(listings_df).count() == 0


def make_nested_pages_pdf(resources):
    """Build a PDF with a nested second page that inherits resources and has two content streams."""
    return pdf_files.assemble_pdf(
        [
            b"<< /Pages 2 0 R >>",
            b"<< /Kids [4 0 R 3 0 R] /Resources << %s >> >>" % resources,
            b"<< /Kids [5 0 R] >>",
            b"<< /Type /Page >>",
            b"<< /Type /Page /Contents [6 0 R 7 0 R] >>",
            pdf_files.build_stream_object(b"BT /F1 10 Tf"),
            pdf_files.build_stream_object(rb"(caf\351) Tj ET", compress=True),
        ]
    )

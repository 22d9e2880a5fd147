"""Test HTTP fetching for data collection. All sites and responses are stubbed."""

import io
from dataclasses import replace
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from larderline.plans.collection import fetching
from larderline.plans.collection.downloads import collect_reports
from larderline.sources import feeds, http
from larderline.sources.archive import SCHEMAS
from larderline.sources.notices import read_notices
from larderline.sources.web_pages import RecallSite
from tests.support import awkward
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import raw_table
from tests.support.web import make_stub_client

SITE = RecallSite(links_per_page=2)


def make_listing_responses(*pages):
    url_prefix = f"{SITE.listing_url}?items_per_page=2&page="
    return {
        f"{url_prefix}{page_number}": (
            "".join(map(awkward.link, page)) if isinstance(page, str) else page
        )
        for page_number, page in enumerate(pages)
    }


def schema_ddl(df):
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


@pytest.mark.parametrize(
    ("status", "content_type", "sent", "received"),
    [
        (200, "text/html; charset=latin-1", b"caf\xe9", "café".encode()),
        (200, "application/pdf; charset=utf-8", b"\xff\x00", b"\xff\x00"),
        (503, "text/plain", b"busy", b"busy"),
    ],
)
def test_get_returns_status_and_body(monkeypatch, status, content_type, sent, received):
    def fake_urlopen(url, timeout):
        assert (url, timeout) == ("https://a.example/caf%C3%A9%20x?k=1+2&p=%2F", 9)
        headers = Message()
        headers["Content-Type"] = content_type
        if status >= 400:
            raise HTTPError(url, status, "refused", headers, io.BytesIO(sent))
        return addinfourl(io.BytesIO(sent), headers, url, status)

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    assert http.get("https://a.example/café x?k=1+2&p=%2F", 9) == (status, received)


def test_local_files_are_never_fetched(spark):
    requests_df = spark.createDataFrame(
        [(f"file://{__file__}",), (None,)], "url string"
    )
    responses_df = (
        http.WebClient(pause_seconds=0)
        .fetch(requests_df)
        .select("content", "fetch_error")
    )
    assert (
        collect_sorted_tuples(responses_df)
        == [(None, "ValueError: not a web address")] * 2
    )


def test_only_transient_errors_are_retried_and_later_actions_do_not_refetch(
    spark, tmp_path
):
    def transport(url, _timeout_seconds):
        with (tmp_path / url).open("a") as call_log:
            call_log.write("x")
            attempt_index = call_log.tell() - 1
        if url == "dead":
            raise TimeoutError("no answer")
        return {"gone": [404], "busy": [429, 503, 200]}[url][attempt_index], b""

    requests_df = spark.createDataFrame([("gone",), ("busy",), ("dead",)], "url string")
    responses_df = http.WebClient(transport=transport, pause_seconds=0).fetch(
        requests_df
    )
    assert responses_df.where("fetched_at IS NOT NULL").count() == 3
    assert collect_sorted_tuples(
        responses_df.select("url", "http_status", "fetch_error")
    ) == [
        ("busy", 200, None),
        ("dead", None, "TimeoutError: no answer"),
        ("gone", 404, None),
    ]
    call_counts = {path.name: path.stat().st_size for path in tmp_path.iterdir()}
    assert call_counts == {"gone": 1, "busy": 3, "dead": 3}


def test_feed_is_requested_per_region(spark):
    url = "https://s.example/cpi/1.10001+20001.10.2.Q?format=csv&startPeriod=2010-Q1"
    client = make_stub_client({url: "REGION,OBS_VALUE\n2,130"})
    requests_df = fetching.pull_feed(spark, feeds.CPI, "https://s.example/cpi/", client)
    assert schema_ddl(requests_df) == SCHEMAS["feed_files"]
    assert feeds.get_failed_requests(requests_df).count() == 7
    records_df = feeds.parse_responses(
        feeds.build_response_files(requests_df, feeds.CPI), feeds.CPI
    )
    assert collect_sorted_tuples(
        records_df.select("file_id", "region", "obs_value")
    ) == [(2, "2", 130)]


def test_crawl_ends_at_first_partial_page_and_keeps_failed_notices(spark, warehouse):
    responses = make_listing_responses("ab", "ac", "d", "ez")
    responses |= {
        f"{awkward.ALERTS_BASE_URL}a": b"<main>Caf\xe9</main>",
        f"{awkward.ALERTS_BASE_URL}b": None,
    }
    responses |= {
        f"{awkward.ALERTS_BASE_URL}c": 500,
        f"{awkward.ALERTS_BASE_URL}d": "<main>Soup</main>",
    }
    scraper = fetching.crawl(spark, SITE, make_stub_client(responses))
    assert schema_ddl(scraper.listing_pages) == SCHEMAS["listing_pages"]
    assert schema_ddl(scraper.notice_pages) == SCHEMAS["notice_pages"]
    assert (scraper.listing_pages.count(), scraper.notice_pages.count()) == (3, 4)
    landed_df = read_notices(spark, scraper.land(warehouse))
    assert collect_sorted_tuples(
        landed_df.selectExpr("right(url, 1)", "full_text", "error")
    ) == [
        ("a", "Caf\N{REPLACEMENT CHARACTER}", None),
        ("b", "", "TimeoutError: no answer"),
        ("c", "", "HTTP 500"),
        ("d", "Soup", None),
    ]


def test_crawl_ends_on_missing_page_and_raises_on_server_error(spark):
    assert (
        fetching.crawl(
            spark, SITE, make_stub_client(make_listing_responses("ab"))
        ).notice_pages.count()
        == 2
    )
    with pytest.raises(ConnectionError, match="page 1 failed: HTTP 503"):
        fetching.crawl(
            spark, SITE, make_stub_client(make_listing_responses("ab", 503, "c"))
        )


def test_crawl_paginates_until_last_page_repeats(spark):
    pages = [letter + letter.upper() for letter in "abcdefghijklmnopqrstuvw"]
    client = replace(
        make_stub_client(make_listing_responses(*pages, *pages[-1:] * 40)), tasks=13
    )
    scraper = fetching.crawl(spark, SITE, client)
    assert (scraper.listing_pages.count(), scraper.notice_pages.count()) == (24, 46)


def test_report_download_uses_last_successful_source(spark, warehouse):
    report_urls = [
        ("a.pdf", "old"),
        ("a.pdf", "new"),
        ("a.pdf", "gone"),
        ("b.pdf", "dead"),
    ]
    rows = [
        {"source_id": i, "filename": name, "url": url}
        for i, (name, url) in enumerate(report_urls)
    ]
    client = make_stub_client({"old": b"\x01", "new": b"\xff", "dead": None})
    sources_df, downloads_df = fetching.download_reports(
        raw_table(spark, "report_sources", rows), client
    )
    assert schema_ddl(downloads_df) == SCHEMAS["report_files"]
    assert collect_sorted_tuples(downloads_df.select("path", "content")) == [
        ("a.pdf", b"\xff")
    ]
    download_log_df = (
        collect_reports(warehouse, sources_df, downloads_df)
        .select("filename", "error")
        .distinct()
    )
    assert collect_sorted_tuples(download_log_df) == [
        ("a.pdf", None),
        ("b.pdf", "TimeoutError: no answer"),
    ]

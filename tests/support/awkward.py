"""Small raw tables covering edge cases. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.support import pdf_files

ALERTS_BASE_URL = "https://recalls.example/food-recalls/recall-alert/"
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "-Infinity",
    "1e999",
    "12d",
    "0x1p3",
    "1,204.5",
    "..",
    "\t5",
]
EDGE_CASE_NUMBERS += ["٣", " 88.4 ", "+7.", ".5", "1.25E2", "0", "-41.3"]
MALFORMED_PERIODS = [
    None,
    "",
    "2024-13",
    "2024-00",
    "2023-7",
    "Mar-2022",
    "2024-01\n",
    " 2024-01",
    "2024",
]
MALFORMED_PERIODS += [
    "2024-01-01",
    "2024-Q5",
    "2021-q2",
    "2019Q3",
    "2024-Q1\n",
    "２０２４-01",
    "😀",
    "￮",
]

# Deliberately malformed notice files with trailing content after the first JSON value.
NOTICES_WITH_TRAILING_CONTENT = [
    '{"url":"a"},"title":"x"',
    '{"url":"g"},"many":[{"url":"other"}]',
    '{"url":"b"},"whole":true} garbage',
]


def at(day, hours=0.0):
    return datetime.fromisoformat(day).replace(tzinfo=UTC) + timedelta(hours=hours)


def retail(region, industry, period, value, **other):
    defaults = {"dataflow": "TRADE", "measure": "M1", "tsest": "20", "freq": "M"}
    key = {"region": region, "industry": industry, "time_period": period}
    return {
        **defaults,
        **key,
        "obs_value": None if value is None else str(value),
        **other,
    }


def make_cpi_row(region, index_code, period, value, **other):
    defaults = {"dataflow": "PRICES", "measure": "1", "tsest": "10", "freq": "Q"}
    key = {"region": region, "index_code": index_code, "time_period": period}
    return {
        **defaults,
        **key,
        "obs_value": None if value is None else str(value),
        **other,
    }


def make_revision_row(
    revision_id,
    release_date,
    change_kind,
    region,
    industry,
    period,
    value=None,
    delay_days=0,
):
    timestamps = {
        "released_at": at(release_date),
        "received_at": at(release_date, 24 * delay_days),
    }
    key = {"region": region, "industry": industry, "time_period": period}
    return {
        "revision_id": revision_id,
        **timestamps,
        "change_kind": change_kind,
        **key,
        "obs_value": value,
    }


def fetch(fetch_id, crawl_id, name, fetched_at, html, status=200, error=None):
    ids = {"fetch_id": fetch_id, "crawl_id": crawl_id, "url": ALERTS_BASE_URL + name}
    return {
        **ids,
        "fetched_at": fetched_at,
        "http_status": status,
        "html": html,
        "fetch_error": error,
    }


def make_listing_row(listing_id, crawl_id, fetched_at, html):
    ids = {"listing_id": listing_id, "crawl_id": crawl_id, "page_no": 0}
    return {
        **ids,
        "url": "https://recalls.example/list",
        "fetched_at": fetched_at,
        "html": html,
    }


def link(name, title="Title"):
    return f'<a href="/food-recalls/recall-alert/{name}">{title}</a>'


def months(first_year, last_year):
    return [
        f"{year}-{month:02d}"
        for year in range(first_year, last_year + 1)
        for month in range(1, 13)
    ]


def tables():
    return {
        "retail_obs": _retail_obs(),
        "cpi_obs": _cpi_obs(),
        "retail_revisions": _retail_revisions(),
        "feed_files": _feed_files(),
        **_code_lists(),
        "listing_pages": _listing_pages(),
        "notice_pages": _notice_pages(),
        **_notices(),
        **_reports(),
    }


def _retail_obs():
    rng = random.Random(1)
    rows = []
    series = [("1", code) for code in ("20", "41", "42", "P1", "P2", "P3", "P4")]
    series += [
        (region, "20")
        for region in ("2", "01", "A9", "loop1", "orphan", "unlisted", "")
    ]
    for region, industry in [*series, (None, "20"), ("1", None), (None, None)]:
        peak_month = rng.randrange(12)
        for index, period in enumerate(months(2019, 2025)):
            if rng.random() > 0.03 or period.startswith("2024"):
                seasonal_factor = 1 + 0.2 * math.cos((index - peak_month) * math.pi / 6)
                outlier_factor = 10 if rng.random() < 0.02 else 1
                value = (
                    (100 + index / 4)
                    * seasonal_factor
                    * rng.uniform(0.95, 1.05)
                    * outlier_factor
                )
                rows.append(retail(region, industry, period, f"{value:.2f}"))
    for period in months(2021, 2025):
        rows += [retail("3", "20", period, 0), retail("4", "20", period, 5)]
        rows += [retail("4", "41", period, 5), retail("4", "42", period, 9)]
    rows += [
        retail("5", "20", period, 500 - i)
        for i, period in enumerate(months(2009, 2010))
    ]
    rows += [
        retail("6", "20", period, 7 + i)
        for i, period in enumerate(("1999-12", "2001-08"))
    ]
    rows += [
        retail("7", "20", period, value)
        for period, value in zip(months(2020, 2021), EDGE_CASE_NUMBERS)
    ]
    rows += [retail("8", "20", period, 3) for period in MALFORMED_PERIODS]
    rows += [retail("2", "20", "2022-05", 1.005)] * 40
    rows += [retail("2", "20", "2022-06", value) for value in (None, 1, 2, 3, 999, -1)]
    rows += [
        retail("1", "20", "2024-01", 1, **{column: "x"})
        for column in ("measure", "tsest", "freq")
    ]
    rows += [retail("1", "20", "2024-01", 1, measure=None)]
    rng.shuffle(rows)
    return rows


def _cpi_obs():
    rng = random.Random(2)
    quarters = [
        f"{year}-Q{quarter}" for year in range(2018, 2026) for quarter in range(1, 5)
    ]
    rows = [
        make_cpi_row(region, code, quarter, f"{100 + index + rng.random():.1f}")
        for region in ("1", "2", "3", "A9", None)
        for code in ("10001", "20001", "30001", None)
        for index, quarter in enumerate(quarters)
        if rng.random() > 0.08
    ]
    rows += [
        make_cpi_row(region, "20001", quarter, 100)
        for quarter in quarters
        for region in ("4", "01")
    ]
    rows += [
        make_cpi_row("7", "20001", quarter, value)
        for quarter, value in zip(quarters, EDGE_CASE_NUMBERS)
    ]
    rows += [
        make_cpi_row("8", "20001", period, 3 + i)
        for i, period in enumerate(MALFORMED_PERIODS)
    ]
    rows += [
        make_cpi_row("2", "20001", "2025-Q4", value) for value in (120, 150, 150, 0)
    ] * 3
    rows += [
        make_cpi_row("5", "10001", "2009-Q4", 1),
        make_cpi_row("1", "20001", "2024-Q1", 9999, measure="3"),
    ]
    rng.shuffle(rows)
    return rows


def _retail_revisions():
    rows = [
        make_revision_row(9, "2026-03-01", "delete", "1", "20", "2024-01", "55"),
        make_revision_row(1, "2026-01-05", "upsert", "1", "20", "2026-01", "7"),
        make_revision_row(2, "2026-02-01", "upsert", "4", "20", "2024-01", "6"),
        make_revision_row(3, "2026-03-01", "upsert", "4", "20", "2024-01", "5"),
        make_revision_row(4, "2026-05-01", "upsert", "4", "41", "2024-01", "8"),
        make_revision_row(6, "2026-04-01", "upsert", "new", "20", "2024-01", " 1e1 "),
        make_revision_row(5, "2026-04-01", "delete", "new", "20", "2024-01"),
        make_revision_row(7, "2026-04-01", "delete", "absent", "20", "2024-01"),
        make_revision_row(10, "2026-04-02", "delete", "6", "20", "1999-12"),
        make_revision_row(11, "2026-04-02", "delete", "6", "20", "2001-08"),
        make_revision_row(12, "2026-04-03", "upsert", None, "20", "2024-01", "1"),
        make_revision_row(13, "2026-04-03", "delete", "1", None, "2024-13"),
        make_revision_row(14, "2026-04-03", "upsert", "1", "41", "2024-01", "-1"),
        make_revision_row(15, "2026-04-03", "upsert", "1", "41", "2024-01", None),
        make_revision_row(16, "2026-04-03", "UPSERT", "1", "41", "2024-01", "1"),
    ]
    rows += [
        make_revision_row(
            100 - i,
            f"2026-0{1 + i % 6}-10",
            "upsert",
            "2",
            "20",
            "2024-06",
            str(i),
            i % 5,
        )
        for i in range(20)
    ]
    late_stale_revision = make_revision_row(
        20, "2026-02-15", "upsert", "1", "20", "2024-01", "44", delay_days=150
    )
    return [*rows, *rows[::3], late_stale_revision]


def _feed_files():
    header = "INDUSTRY,REGION,TIME_PERIOD,OBS_VALUE,OBS_STATUS,OBS_COMMENT"
    long_series_csv = "\n".join(
        f"20,1,{period},{100 + i}.5,," for i, period in enumerate(months(1850, 2025))
    )
    quoted_csv = '41,01,2011-01,"1,204.5",p,"a, ""b""\r\nc"\n\n41,2,2011-02, 3 ,"",\n41'
    stray_quotes_csv = (
        '42,2,2011-01,1,,5" nails\n42,2,2011-02,2, é ,\\\n42,2,2011-03,3,,""""'
    )
    renamed_header = "REF_AREA,INDUSTRY,TIME_PERIOD,OBS_VALUE,X,X"
    responses = [
        ("retail", 200, f"{header}\n{long_series_csv}\n"),
        ("retail", 200, f"{header}\n{quoted_csv}"),
        (
            "retail",
            200,
            '\ufeff"REGION",OBS_VALUE,X,TIME_PERIOD,INDUSTRY\r\n2,NaN,x,2010-12,20,9,9\r\n',
        ),
        ("retail", 200, f"\r\n\n{renamed_header}\n3,20,2024-13,4,a,b\n,,,\n"),
        ("retail", 200, f"{header}\n{stray_quotes_csv}"),
        ("retail", 200, header),
        ("retail", 200, "\ufeff\n\n"),
        ("retail", 200, ""),
        ("retail", 200, None),
        ("retail", 503, f"{header}\n20,1,2024-01,1,,"),
        ("retail", None, None),
        (
            "cpi",
            200,
            "INDEX,REGION,TIME_PERIOD,OBS_VALUE\n20001,1,2010-Q4,0\n10001,2,2011-Q1,101\n",
        ),
        ("cpi", 200, "index,REGION,TIME_PERIOD,OBS_VALUE\n20001,1,2010-Q5,7\n"),
        ("cpi", 404, "<html>gone</html>"),
    ]
    return [
        {
            "file_id": i - 1,
            "feed": feed,
            "fetched_at": at("2026-01-03", 12 * i),
            "http_status": status,
            "body": body,
        }
        for i, (feed, status, body) in enumerate([*responses, responses[1]])
    ]


def _code_lists():
    standard_codes = [
        ("0", "REGION", "Country", None),
        ("1", "REGION", "One", "0"),
        ("2", "REGION", "Two", "0"),
    ]
    standard_codes += [
        ("20", "INDUSTRY", "Food", None),
        ("4", "INDUSTRY", "Not a region", "0"),
    ]
    standard_codes += [
        ("10001", "INDEX", "Milk, MILK and café prices", None),
        ("20001", "INDEX", "—", None),
    ]
    detail_codes = [
        (f"A{i}", "REGION", f"Area {i}", f"A{i - 1}" if i else "1") for i in range(10)
    ]
    detail_codes += [
        (f"loop{i}", "REGION", None, f"loop{i % 3 + 2}") for i in range(1, 5)
    ]
    detail_codes += [
        ("0", "REGION", "Overruled", "2"),
        ("orphan", "REGION", "", "nowhere"),
    ]
    detail_codes += [
        ("4", "REGION", "Own parent", "4"),
        ("P1", "INDUSTRY", "Line", None),
    ]
    columns = ("code", "dimension", "label", "parent_code")
    return {
        "standard_codes": [dict(zip(columns, row)) for row in standard_codes],
        "detail_codes": [dict(zip(columns, row)) for row in detail_codes],
    }


def _listing_pages():
    edge_case_html = (
        link("pinned", "<img src=x.png>")
        + link("pinned", "Second occurrence")
        + f"<A title='a > b' HREF={ALERTS_BASE_URL}soup>\xa0Acme <b> &ndash; </b>Soup &amp; more </A>"
        + f"<!-- {link('comment')} --><script>let a = '{link('script')}'</script>"
        + '<a name="top">Top</a><a href="/FOOD-RECALLS/RECALL-ALERT/x">Upper</a>'
        + "".join(
            link(name)
            for name in ("_hidden", ".dot", "a:b?c=1&amp;d", "豆腐" * 120, "never")
        )
    )
    colliding_links = (
        link("soup/", "Acme - Later")
        + link("x/soup")
        + link("豆腐" * 121)
        + link("Soup")
    )
    pages = [
        make_listing_row(1, 1, at("2024-01-01"), edge_case_html),
        make_listing_row(3, 2, at("2024-02-01"), colliding_links),
    ]
    pages += [
        make_listing_row(2, 2, at("2024-02-01"), link("soup")),
        make_listing_row(4, 3, at("2024-03-01"), None),
    ]
    pages += [make_listing_row(5, 3, at("2024-03-01"), "<p>No links</p>")]
    return pages + [
        make_listing_row(10 + i, 1, at("2024-01-01", i / 2), link("pinned"))
        for i in range(12)
    ]


def _notice_pages():
    start = at("2024-01-01")
    pages = {
        "soup": "<body><article>No</article><MAIN>Sold in NSW <!-- x -->a < b<main>&nbsp;in</main>"
        "<style>p {}</style>after</MAIN><time datetime='2024-05-03T01:00:00+10:00'>x</time></body>",
        "_hidden": "<body><main></main><article>Unused</article><time> 3 <b>May</b> </time></body>",
        ".dot": '<article>Cut \u2028 "off" \\ caf&eacute;<time datetime="">x</time><p>last',
        "a:b?c=1&d": "<p>Nothing holds this</p>",
        "豆腐" * 120: "",
        "unlisted": None,
    }
    rows = [
        fetch(i, 1, name, start, page) for i, (name, page) in enumerate(pages.items())
    ]
    rows += [
        fetch(11, 2, "x/soup", at("2024-02-01", 1), "<main>Not found</main>", 404),
        fetch(10, 2, "x/soup", at("2024-02-01", 1), "<main>Found</main>", None),
        fetch(12, 2, "Soup", at("2024-02-01", 1.001), "<body>Late</body>", 301),
        fetch(13, 2, "soup", at("2024-02-01", -1), "<body>Early</body>"),
        fetch(14, 9, "soup", at("1969-12-31", 23.5), None, 500, "timed out"),
        fetch(15, 9, "soup", at("2024-09-01"), "<body>Unused</body>", 200, ""),
    ]
    content_history = "aabba-a--cc-c--"
    rows += [
        (
            fetch(
                50 - i,
                1,
                "pinned",
                at("2024-01-01", i // 2 * 0.3),
                f"<main><p id={i}>{text}",
            )
            if text != "-"
            else fetch(50 - i, 1, "pinned", at("2024-01-01", i // 2 * 0.3), None, 503)
        )
        for i, text in enumerate(content_history)
    ]
    random.Random(3).shuffle(rows)
    return rows


def _notices():
    titles = [
        "Acme – Soup",
        "ACME\xa0 Foods - Tea",
        "Acme  Foods-Jam",
        "Acne – X",
        "Acnes – Y",
        "Cnes – Z",
    ]
    titles += [
        "Came – Z",
        "No dash",
        "- A - B",
        "Trail - ",
        "!!! – Q",
        "Café 😀𠀀 — x - y",
        None,
        7557,
    ]
    dates = [
        "2024-05-03",
        "2024-5-3 late",
        " 2023-06 ",
        "2024",
        "2024-02-30",
        "3 May 2024",
        "",
        None,
    ]
    dates += [
        "2023-12-31T23:30:00-10:00",
        "+2024-01-01",
        "20240",
        "2024-05T01",
        "2024-01-01x",
    ]
    texts = [
        "NSW/VIC",
        "CONTACT SALES",
        "Victorian shops, new  south wales",
        "éWA 𠀀SA 1NT _ACT_",
    ]
    texts += [
        "sold in TASMANIA\nand Queensland.",
        "nsw",
        "",
        None,
        ' "quoted"\r\n\u2028\\ ',
    ]
    notices = [
        {
            "url": f"{ALERTS_BASE_URL}n{i % 37}",
            "title": titles[i % len(titles)],
            "full_text": texts[i % len(texts)],
            "publication_date": dates[i % len(dates)],
        }
        for i in range(45)
    ]
    supersedes = {f"c{i}": [f"c{i + 1}"] for i in range(20)} | {
        f"s{i}": ["n1"] for i in range(6)
    }
    supersedes |= {
        "l1": ["l2"],
        "l2": ["l1", "l2"],
        "self": ["self"],
        "m": ["c5", "s1"],
        "cr": ["n2\r"],
    }
    for slug, superseded_slugs in supersedes.items():
        lines = [
            f"Replaces notice {ALERTS_BASE_URL}{superseded_slug}"
            for superseded_slug in superseded_slugs
        ]
        notices.append(
            {"url": ALERTS_BASE_URL + slug, "full_text": "\n".join(["Update", *lines])}
        )
    bodies = {
        f"n{i}.json": json.dumps(notice, indent=2) for i, notice in enumerate(notices)
    }
    valid_json = json.dumps(
        {"url": "", "title": {"a": [1, True]}, "error": "failed", "x": {"url": "no"}}
    )
    edge_case_paths = [
        "_m.json",
        ".h.json",
        "a.JSON",
        "a.json.tmp",
        "old/a.json",
        "year=2024/a.json",
        "!a b%20+.json",
    ]
    bodies |= dict.fromkeys(
        [*edge_case_paths, "a:b.json", "[é]{*}?.json", "_k=v.json", "../out.json"],
        valid_json,
    )
    edge_case_bodies = [
        "",
        " ",
        valid_json[:-4],
        valid_json + " junk",
        valid_json + valid_json,
        "null",
        '"text"',
        "{'url': 'a'}",
        "{}",
    ]
    edge_case_bodies += [
        "[]",
        f"[{valid_json}, {{}}, {valid_json}]",
        f"[{valid_json}, null]",
        f"[{valid_json}, 3]",
        '{"URL": "a"}',
    ]
    bodies |= {f"b{i}.json": body for i, body in enumerate(edge_case_bodies)}
    files = [
        {"path": path, "modified_at": at("2023-12-31", i), "body": body}
        for i, (path, body) in enumerate(bodies.items())
    ]
    labels = [
        ("n0", "allergen", "train"),
        ("n1", "microbial", "train"),
        ("n2", "chemical", "test"),
    ]
    labels += [("missing", "packaging", "train")]
    return {
        "notice_files": files,
        "notice_labels": [
            {"url": ALERTS_BASE_URL + slug, "hazard": hazard, "fold": fold}
            for slug, hazard, fold in labels
        ],
    }


def _reports():
    opening_pages = [
        "Milk prices (up) – Acme\nFoods, ACME!",
        "",
        " ",
        "Café \\ acmes milk milk",
    ]
    report = pdf_files.from_texts(*opening_pages, "Acme", "Ends in acme")
    contents = {
        "a.pdf": report,
        "copy: 100%.pdf": report,
        "packed.pdf": pdf_files.from_texts(
            *["prices of milk"] * 12, "%%EOF 9 0 obj", compress=True
        ),
        "blank.pdf": pdf_files.from_texts("", ""),
        "pageless.pdf": pdf_files.from_texts(),
        "cut.pdf": report[:-30],
        "hollow.pdf": b"%PDF-1.4\n%%EOF\n",
        "web.pdf": b"<html>Not found</html>",
        "empty.pdf": b"",
        **dict.fromkeys(
            ["_a.pdf", ".a.pdf", "a.PDF", "a.pdf.tmp", "old/a.pdf"], report
        ),
    }
    source_filenames = [
        "a.pdf",
        "A.pdf",
        "a.pdf",
        "a.pdf",
        "empty.pdf",
        "old/a.pdf",
        "cut.pdf",
        "missing.pdf",
    ]
    return {
        "report_files": [
            {
                "path": path,
                "modified_at": at("2001-01-01", 10_000 * i),
                "content": content,
            }
            for i, (path, content) in enumerate(contents.items())
        ],
        "report_sources": [
            {
                "source_id": 20 - i,
                "publisher": "Pp/"[i % 3],
                "filename": filename,
                "url": f"https://x/{i}",
            }
            for i, filename in enumerate(source_filenames)
        ],
    }

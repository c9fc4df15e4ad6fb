import gzip
import json
import re
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256

import pytest

from tallyhouse.llm.warc import Layout, fetch, index, url_key, write_archive
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import make_df

NOON = datetime(2020, 5, 17, 12, tzinfo=UTC)
SMALL_FILE_LAYOUT = Layout(file_bytes=4000, block_lines=4, shard_lines=30)
COPIED, JUST_TOO_SHORT = "é" * 50, "x" * 99
PAGES = [
    *(
        (n, f"http://site{n % 7}.example.org/{n}", generate_text(n, 40))
        for n in range(40)
    ),
    *((100 + n, "http://hot.example.com/", COPIED) for n in range(30)),
    (50, "https://example.org/a b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (51, "https://example.organic/", generate_text("long", 200_000)),
    (52, None, None),
    (53, "http://example.net/\N{LINE SEPARATOR}\N{GRINNING FACE}", ""),
    *[(54, "http://example.net/twice", generate_text("twice", 40))] * 2,
    (55, "http://example.net/short", JUST_TOO_SHORT),
    (56, "http://example.net/short", JUST_TOO_SHORT),
    (None, "http://example.net/nameless", COPIED),
]


def pages(spark, rows):
    df = make_df(spark, "page_id long, url string, html string", rows)
    return with_conflicting_columns(df.selectExpr("*", "0 AS payload").repartition(2))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    assert write_archive(
        pages(spark, PAGES), str(archive_dir), NOON, SMALL_FILE_LAYOUT
    ) == len(PAGES)
    return archive_dir


def test_pages_round_trip_and_revisit_records_refer_to_min_page_id(spark, archive):
    expected = Counter(
        (
            page_id,
            (html or "").encode(),
            *(("revisit", 100) if is_duplicate else ("response", None)),
        )
        for page_id, _, html in PAGES
        for is_duplicate in [html == COPIED and page_id != 100]
    )
    actual = fetch(pages(spark, PAGES), str(archive)).collect()
    captures = (
        (row.page_id, bytes(row.payload), row.record_type, row.refers_to)
        for row in actual
    )
    assert Counter(captures) == expected


def test_files_parse_sequentially_as_standard_warc(archive):
    records = []
    for path in archive.glob("records/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            raw_headers, remaining = remaining.split(b"\r\n\r\n", 1)
            headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_headers.decode()))
            length = int(headers["Content-Length"])
            block = remaining[:length]
            remaining = remaining[length:]
            assert remaining.startswith(b"\r\n\r\n")
            records.append((headers, block.partition(b"\r\n\r\n")[2]))
            remaining = remaining[4:]
    type_counts = Counter(headers["WARC-Type"] for headers, _ in records)
    assert type_counts.pop("warcinfo") > 4 and type_counts == {
        "response": len(PAGES) - 30,
        "revisit": 30,
    }
    payloads = {headers["WARC-Record-ID"]: payload for headers, payload in records}
    for headers, payload in (
        record for record in records if "WARC-Payload-Digest" in record[0]
    ):
        if "WARC-Refers-To" in headers:
            assert payload == b""
            payload = payloads[headers["WARC-Refers-To"]]
        assert headers["WARC-Payload-Digest"] == f"sha256:{sha256(payload).hexdigest()}"


def test_index_is_sorted_and_lookup_reads_at_most_two_blocks(archive):
    shards = json.loads((archive / "shards.json").read_text())
    shard_paths = (archive / name.replace(".idx", ".cdxj.gz") for _, name in shards)
    lines = b"".join(gzip.decompress(path.read_bytes()) for path in shard_paths).split(
        b"\n"
    )[:-1]
    assert len(shards) > 1 and len(lines) == len(PAGES) and lines == sorted(lines)
    for n in range(40):
        request = {"prefix": f"org,example,site{n % 7})/{n} "}
        blocks = list(index.locate_blocks(str(archive), shards, iter([request])))
        (entry,) = index.read_entries(str(archive), iter(blocks))
        assert len(blocks) <= 2 and entry["url"] == PAGES[n][1]


@pytest.mark.parametrize(
    "match, urls, expected",
    [
        (
            "url",
            ["HTTPS://www.site1.example.org:443/1#top", "http://a.b/", "zz.zz"],
            [1],
        ),
        ("host", ["site2.example.org"], list(range(2, 40, 7))),
        ("domain", ["example.org", "site2.example.org"], [*range(40), 50]),
    ],
)
def test_fetches_captures_by_url_host_or_domain(spark, archive, match, urls, expected):
    actual = fetch(
        make_df(spark, "url string", zip(urls)), str(archive), match
    ).collect()
    assert sorted(row.page_id for row in actual) == expected
    assert {row.date for row in actual} == {"2020-05-17T12:00:00Z"}


def test_url_key_reverses_host_and_canonicalises_url(spark):
    expected = {
        "https://www.Example.org:443/A?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://someone@a.example.org:8080": "org,example,a:8080)/",
        "http://[::1]/a b?": "[::1])/a%20b",
        None: ")/",
    }
    urls_df = make_df(spark, "url string", zip(expected))
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected


def test_allows_empty_archive_and_rejects_overwrite(spark, tmp_path):
    assert write_archive(pages(spark, []), str(tmp_path), NOON) == 0
    assert fetch(pages(spark, PAGES[:2]), str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, PAGES), str(tmp_path), NOON)


def test_fetch_ignores_files_from_failed_task_attempts(spark, archive):
    warc_path = next(archive.glob("records/*.warc.gz"))
    warc_path.with_name("lost-attempt.gz").write_bytes(warc_path.read_bytes()[:-9])
    assert fetch(pages(spark, PAGES), str(archive)).count() == len(PAGES)

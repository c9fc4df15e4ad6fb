"""Write a DataFrame of pages to a WARC archive and fetch captures through its index.

Each task attempt writes uniquely named files, and only output from successful attempts is indexed.
The shard manifest is written last and commits the archive. A lost executor can therefore leave an
orphaned file, but never a missing or duplicate capture.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    struct,
    to_json,
    when,
)

from tallyhouse.llm.documents import coalesce_empty
from tallyhouse.llm.warc import index, records
from tallyhouse.llm.warc.keys import MatchType, key_prefixes, url_key
from tallyhouse.llm.warc.store import GzipMemberWriter, ByteRange, ArchiveStore
from tallyhouse.llm.workers import Record, map_records
from tallyhouse.operators.frames import get_shuffle_partitions
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import ScratchDir
from tallyhouse.sources.files import Location

_SHARD_MANIFEST = "shards.json"
_RANGE_SCHEMA = "file string, offset long, length long"
_CAPTURE_SCHEMA = "page_id long, url string, date string, record_type string, refers_to long, payload binary"
_READ_LOCALITY_BYTES = 64 * 1024


@dataclass(frozen=True)
class Layout:
    """Archive storage settings.

    Duplicate payloads of at least `min_revisit_bytes` are written as revisit records; for smaller
    payloads a revisit saves no space.
    """

    min_revisit_bytes: int = 100
    file_bytes: int = 10**9
    compression_level: int = 4
    block_lines: int = 512
    shard_lines: int = 2**20


def write_archive(
    pages: DataFrame, folder: str, captured_at: datetime, layout: Layout = Layout()
) -> int:
    """Write and index one record per row of `page_id`, `url` and `html`; return the record count.

    `folder` must be shared by all executors and must not already contain an archive. Among
    duplicate payloads, the row with the smallest id (nulls last, ties broken by URL) becomes the
    response and the rest become revisits. Duplicate rows produce duplicate records of the same
    type. Null html is stored as an empty payload, and payloads may have any length. A null URL is
    archived as `about:blank` and fetched by passing null. Other columns are ignored, and empty
    input produces an empty archive.
    """
    manifest_path = Location(pages.sparkSession, folder) / _SHARD_MANIFEST
    if manifest_path.exists():
        raise FileExistsError(f"{folder} already holds an archive")
    captured_at = captured_at.astimezone(UTC)
    payload = coalesce_empty("html").cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("long").alias("id"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.selectExpr(
        "*",
        "sha2(payload, 256) AS digest",
        "struct(id IS NULL AS is_last, id, url) AS seniority",
    )
    with ScratchDir(pages.sparkSession) as scratch:
        dedup_candidates_df = payloads_df.filter(
            length("payload") >= layout.min_revisit_bytes
        )
        digests_df = scratch.store(dedup_candidates_df.select("digest", "seniority"))
        originals_df = digests_df.groupBy("digest").agg(
            F.min("seniority").alias("original"), count("*").alias("copies")
        )
        originals_df = scratch.store(originals_df.filter("copies > 1").drop("copies"))
        write_fn = partial(
            _write_records, str(folder), f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", layout
        )
        result_schema = f"url string, digest string, is_copied boolean, is_revisit boolean, {_RANGE_SCHEMA}"
        with_originals_df = lookup_join(
            payloads_df, originals_df, ["digest"], keys_from=digests_df
        )
        captures_df, record_count = scratch.store_measured(
            map_records(with_originals_df, write_fn, result_schema), count("*")
        )

        lines_df = _build_index_lines(
            captures_df, f"{captured_at:%Y%m%d%H%M%S}", scratch
        )
        partitioned_df = lines_df.repartitionByRange(
            max(ceil(record_count / layout.shard_lines), 1), "line"
        )
        shards_df = map_records(
            partitioned_df.sortWithinPartitions("line"),
            partial(index.write_shard, str(folder), layout.block_lines),
            "first_key string, directory string",
        )
        manifest_path.create_text(json.dumps(shards_df.collect()))
    return record_count


def fetch(urls: DataFrame, folder: str, match: MatchType = "url") -> DataFrame:
    """Return each capture that matches the `url` column by URL, host or domain, exactly once.

    The result has `page_id`, `url`, `date`, `record_type`, `refers_to` and the full `payload`,
    which for a revisit is read from the referenced response. Only the required index blocks and
    records are read. Input URLs are deduplicated, unmatched URLs return no rows, and other columns
    are ignored.
    """
    spark = urls.sparkSession
    num_partitions = get_shuffle_partitions(urls)
    shards = json.loads((Location(spark, folder) / _SHARD_MANIFEST).read_text())
    prefixes_df = urls.select(
        explode(key_prefixes("url", match)).alias("prefix")
    ).distinct()
    locate_fn = partial(index.locate_blocks, str(folder), shards)
    blocks_df = map_records(
        prefixes_df.orderBy("prefix"), locate_fn, f"prefix string, {_RANGE_SCHEMA}"
    )

    # Partition by byte range to avoid skew: a URL with many captures is spread across tasks.
    blocks_df = blocks_df.repartition(
        num_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    read_fn = partial(index.read_entries, str(folder))
    entries_df = map_records(
        blocks_df, read_fn, f"{_RANGE_SCHEMA}, response struct<{_RANGE_SCHEMA}>"
    )
    entries_df = entries_df.repartition(
        num_partitions, "file", expr(f"offset div {_READ_LOCALITY_BYTES}")
    )
    entries_df = entries_df.sortWithinPartitions("file", "offset")
    return map_records(entries_df, partial(_read_records, str(folder)), _CAPTURE_SCHEMA)


def _write_records(
    folder: str, date: str, layout: Layout, pages: Iterator[Record]
) -> Iterator[Record]:
    with ArchiveStore(folder) as store:
        for first_page in pages:
            with GzipMemberWriter(
                store, "records/{}.warc.gz", layout.compression_level
            ) as writer:
                writer.append(records.build_file_header(date))
                for page in chain([first_page], pages):
                    original = (
                        page["original"]
                        if page["original"] != page["seniority"]
                        else None
                    )
                    yield writer.append(
                        records.build_page_record(page, original, date)
                    )._asdict() | {
                        "url": page["url"],
                        "digest": page["digest"],
                        "is_copied": page["original"] is not None,
                        "is_revisit": original is not None,
                    }
                    if writer.size >= layout.file_bytes:
                        break


def _build_index_lines(
    captures_df: DataFrame, timestamp: str, scratch: ScratchDir
) -> DataFrame:
    """Build each capture's `key` and CDXJ `line`. Revisits include their response's byte range."""
    responses_df = captures_df.filter("is_copied AND NOT is_revisit").groupBy("digest")
    responses_df = scratch.store(
        responses_df.agg(F.min(struct(*ByteRange._fields)).alias("response"))
    )
    response_col = when(col("is_revisit"), col("response")).alias("response")
    metadata_json = to_json(struct("url", "digest", *ByteRange._fields, response_col))
    return (
        lookup_join(captures_df, responses_df, ["digest"])
        .withColumn("key", url_key("url"))
        .select(
            "key", concat_ws(" ", "key", lit(timestamp), metadata_json).alias("line")
        )
    )


def _read_records(folder: str, entries: Iterator[Record]) -> Iterator[Record]:
    with ArchiveStore(folder) as store:

        @lru_cache(maxsize=8)
        def read_record(byte_range: ByteRange) -> tuple[dict[str, str], bytes]:
            return records.parsed(store.member(byte_range))

        for entry in entries:
            headers, payload = read_record(
                ByteRange(entry["file"], entry["offset"], entry["length"])
            )
            if entry["response"]:
                response_headers, payload = read_record(ByteRange(**entry["response"]))
                if response_headers["WARC-Record-ID"] != headers["WARC-Refers-To"]:
                    raise ValueError(f"the index names the wrong response for {entry}")
            page_id, refers_to = (
                int(headers[name]) if name in headers else None
                for name in (records.PAGE_ID, records.REFERS_TO_PAGE_ID)
            )
            yield {
                "page_id": page_id,
                "url": headers["WARC-Target-URI"],
                "date": headers["WARC-Date"],
                "record_type": headers["WARC-Type"],
                "refers_to": refers_to,
                "payload": payload,
            }

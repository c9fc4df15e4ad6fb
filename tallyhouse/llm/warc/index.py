"""The capture index: sorted CDXJ lines in compressed blocks, with a sparse block directory.

The index is range-partitioned into shards by key. Each shard has a file of blocks and a directory
with the first key and byte range of every block. A lookup binary-searches the shards, then the
shard's directory, then the block.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

from tallyhouse.llm.warc.store import GzipMemberWriter, ByteRange, ArchiveStore
from tallyhouse.llm.workers import Record

_COMPRESSION_LEVEL = 6


def write_shard(
    folder: str, block_lines: int, entries: Iterator[Record]
) -> Iterator[Record]:
    """Write sorted entries of `key` and `line`. Yield the shard's `first_key` and `directory`."""
    blocks = batched(entries, block_lines)
    if not (first_block := next(blocks, None)):
        return
    with ArchiveStore(folder) as store, GzipMemberWriter(
        store, "index/{}.cdxj.gz", _COMPRESSION_LEVEL
    ) as writer:
        directory_name = writer.name.removesuffix(".cdxj.gz") + ".idx"
        with store.create(directory_name) as directory:
            for block in chain([first_block], blocks):
                byte_range = writer.append(
                    "".join(f"{entry['line']}\n" for entry in block).encode()
                )
                directory.write(
                    f"{block[0]['key']} {byte_range.file} {byte_range.offset} {byte_range.length}\n".encode()
                )
    yield {"first_key": first_block[0]["key"], "directory": directory_name}


def locate_blocks(
    folder: str, shards: Sequence[Sequence[str]], requests: Iterator[Record]
) -> Iterator[Record]:
    """Yield the byte range of every block that may contain lines starting with each `prefix`."""
    first_keys = [f"{key} " for key, _ in shards]
    with ArchiveStore(folder) as store:

        @lru_cache(maxsize=2)
        def load_directory(directory_name: str) -> tuple[list[str], list[ByteRange]]:
            rows = [line.split(" ") for line in _lines(store.whole(directory_name))]
            ranges = [
                ByteRange(file, int(offset), int(length))
                for _, file, offset, length in rows
            ]
            return [f"{key} " for key, *_ in rows], ranges

        for request in requests:
            for _, directory_name in shards[
                _find_candidate_blocks(first_keys, request["prefix"])
            ]:
                keys, blocks = load_directory(directory_name)
                for block in blocks[_find_candidate_blocks(keys, request["prefix"])]:
                    yield request | block._asdict()


def read_entries(folder: str, requests: Iterator[Record]) -> Iterator[Record]:
    """Yield the distinct matching index entries. Requests must be sorted by block."""
    with ArchiveStore(folder) as store:
        for block, block_requests in groupby(requests, itemgetter(*ByteRange._fields)):
            lines = _lines(store.member(ByteRange(*block)))
            matches = {
                line
                for request in block_requests
                for line in lines[_find_prefix_range(lines, request["prefix"])]
            }
            for line in sorted(matches):
                yield json.loads(line.split(" ", 2)[2])


def _lines(content: bytes) -> list[str]:
    return content.decode().split("\n")[:-1]


def _find_prefix_range(lines: Sequence[str], prefix: str) -> slice:
    stop = bisect_right(lines, prefix, key=lambda line: line[: len(prefix)])
    return slice(bisect_left(lines, prefix), stop)


def _find_candidate_blocks(first_keys: Sequence[str], prefix: str) -> slice:
    """Return the slice of blocks or shards whose first key matches `prefix`, plus the previous one.

    The previous one is included because matches may begin at its end.
    """
    prefix_range = _find_prefix_range(first_keys, prefix)
    return slice(max(prefix_range.start - 1, 0), prefix_range.stop)

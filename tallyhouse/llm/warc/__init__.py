"""Web archives: WARC files with a two-level capture index, written and read in parallel."""

from tallyhouse.llm.warc.archive import Layout, fetch, write_archive
from tallyhouse.llm.warc.keys import url_key

__all__ = ["Layout", "fetch", "url_key", "write_archive"]

import gzip
import hashlib
import re

import pytest
from wreckoner.llm.revisits import mark_revisits, resolve_revisits
from wreckoner.llm.warc_files import read_archives, write_archives
from wreckoner.sources.tables import create_small_dataframe

PAGE_SCHEMA = "page_id long, url string, html string, payload int"
WARC_LIKE_CONTENT = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 5


def test_round_trip_preserves_payloads(spark, tmp_path):
    rows = [
        (n, f"https://example.org/{n}", bytes(range(256)) * (n % 3)) for n in range(12)
    ]
    pages = create_small_dataframe(
        spark, rows, "page_id long, url string, payload binary"
    )
    write_archives(mark_revisits(pages), f"{tmp_path}/archives")
    records = read_archives(spark, f"{tmp_path}/archives")
    assert sorted(resolve_revisits(records).select(*pages.columns).collect()) == rows

    unresolved_revisits = resolve_revisits(
        records.filter("record_type = 'revisit'")
    ).collect()
    assert [(row.payload, row.refers_to) for row in unresolved_revisits] == [
        (None, None)
    ] * 6


def test_truncated_archive_raises(spark, tmp_path):
    # The payload is deliberately shorter than its Content-Length.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    with pytest.raises(Exception, match="cut short"):
        read_archives(spark, str(tmp_path)).collect()

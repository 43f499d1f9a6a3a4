import base64
import hashlib
from collections import Counter
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from tablelearn.llm.tables import SCHEMAS
from tablelearn.llm.warc import WarcSettings, read_warc, write_warc
from tablelearn.sources.tables import create_small_df
from tests.comparing import collect_records
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

# Includes synthetic injection cases: a payload that mimics a WARC record and a URL with a header.
EDGE_CASE_PAGES = [
    *((i, f"http://example.org/{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (-5, "http://example.org/é x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (20, None, "x" * 300_000),
    (21, "", generate_text(9)),
    (21, "", generate_text(9)),
    (None, None, "one"),
    (None, None, "only here"),
]


def expected_records(pages: list[tuple], min_bytes: int = 0) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    payloads_with_id = sorted(
        (page for page in payloads if page[0] is not None), reverse=True
    )
    min_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads_with_id
        if len(payload) >= min_bytes
    }
    record_counts = Counter()
    for page_id, payload in payloads:
        refers_to = (
            None
            if min_id_by_payload.get(payload) == page_id
            else min_id_by_payload.get(payload)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if refers_to is None else "revisit"
        record_counts[page_id, len(payload), digest, record_type, refers_to] += 1
    return record_counts


def summary(rows: list[dict]) -> Counter:
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return Counter(tuple(row[name] for name in columns) for row in rows)


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    output_dir = str(tmp_path / "with blank")
    pages_df = with_clashing_columns(
        create_small_df(spark, EDGE_CASE_PAGES, SCHEMAS["pages"])
    )
    write_warc(
        pages_df,
        output_dir,
        settings=WarcSettings(archive_bytes=1, min_revisit_bytes=min_bytes),
    )
    rows = collect_records(read_warc(spark, output_dir))
    assert summary(rows) == expected_records(EDGE_CASE_PAGES, min_bytes)
    assert {row["payload"] for row in rows} == {
        None,
        *((p[2] or "").encode() for p in EDGE_CASE_PAGES),
    }
    assert len({row["file"] for row in rows}) == len(rows)


def test_records_support_random_access_using_only_embedded_dictionary(spark, tmp_path):
    template = "<html><nav>" + generate_text(0) + "</nav><p>{}</p></html>"
    pages = [
        (i, f"http://example.org/{i}", template.format(generate_text(i, 20)))
        for i in range(200)
    ]
    duplicate_page = 200, "http://example.org/copy", pages[0][2]
    pages_df = create_small_df(spark, [*pages, duplicate_page], SCHEMAS["pages"])
    records_by_id = {}
    for page_id, file, offset, length in write_warc(pages_df, str(tmp_path)).collect():
        archive = next(tmp_path.rglob(file)).read_bytes()
        assert file.endswith(".warc.zst") and archive[:4] == bytes.fromhex("5d2a4d18")
        compressed_dictionary = archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(compressed_dictionary)
        )
        frame = archive[offset : offset + length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert page_id == 200 or length < len(zstandard.compress(record)) / 2
        records_by_id[page_id] = record.decode()
    assert all(
        records_by_id[page_id].endswith(html + "\r\n\r\n") for page_id, _, html in pages
    )
    record_id = records_by_id[0].split("WARC-Record-ID: ")[1].split()[0]
    assert f"WARC-Refers-To: {record_id}\r\n" in records_by_id[200]


def test_truncated_archive_raises(spark, tmp_path):
    write_warc(
        create_small_df(spark, [(1, None, generate_text(1))], SCHEMAS["pages"]),
        str(tmp_path),
    )
    archive: Path = next(tmp_path.rglob("*.warc.zst"))
    archive.write_bytes(archive.read_bytes()[:-6])
    with pytest.raises(PythonException):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_warc(
            create_small_df(spark, [], SCHEMAS["pages"]), str(tmp_path)
        ).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path)).collect() == []

import gzip
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, records
from tests.llm.made_up import generate_text
from tractwise.llm.warc import read_warc, with_originals
from tractwise.llm.warc_format import (
    WarcFormatError,
    encode_chunked,
    compress_record,
    extract_http_payload,
)
from tractwise.llm.warc_writer import write_warc

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
MESSAGE = (
    HTTP_HEADERS
    + b"5;note=x\r\nhello\r\nA \r\n, \r\n0\r\n\r\n!\r\n0\r\nTrailer: 1\r\n\r\n"
)
PAYLOAD = b"hello, \r\n0\r\n\r\n!"


def make_segments(
    name: str, message: bytes = MESSAGE, total: int | None = None, **extra_headers
) -> list[bytes]:
    """Build a three-segment WARC response, split mid-header and mid-chunk."""
    first = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    continuation = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": "part",
        "WARC-Segment-Origin-ID": name,
    }
    last = continuation | {"WARC-Segment-Total-Length": total or len(message)}
    segments = zip(
        [first | extra_headers, continuation, last],
        [message[:30], message[30:60], message[60:]],
    )
    return [
        compress_record(headers | {"WARC-Segment-Number": segment_number}, block)
        for segment_number, (headers, block) in enumerate(segments, 1)
    ]


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        extract_http_payload(HTTP_HEADERS + encode_chunked(payload, chunk_bytes))
        == payload
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhel", b"2\r\nhello\r\n0\r\n\r\n", b"f" * 16 + b"\n"]
)
def test_malformed_chunks_raise_format_error(body):
    with pytest.raises(WarcFormatError, match="bad_chunks"):
        extract_http_payload(HTTP_HEADERS + body)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # Synthetic records; all but the first are deliberately corrupted.
    members = [
        *make_segments("ok"),
        make_segments("ok")[1],
        *make_segments("gap")[::2],
        *make_segments("no end")[:2],
        *make_segments("no start")[1:],
        *make_segments("short", total=5),
        *make_segments("rival"),
        make_segments("rival", MESSAGE.upper())[1],
        *make_segments("framing", HTTP_HEADERS + b"z" * 30),
        *make_segments("digest", **{"WARC-Payload-Digest": "sha1:AAAA"}),
    ]
    random.Random(1).shuffle(members)
    (tmp_path / "deep").mkdir()
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members[::2]) + members[0][:25])
    (tmp_path / "deep/b.warc").write_bytes(
        gzip.decompress(b"".join(members[1::2])) + b"junk"
    )
    expected = [
        ("ok", "ok", PAYLOAD),
        *(
            (record_id, "missing_segment", None)
            for record_id in ("gap", "no end", "part")
        ),
        ("short", "wrong_total_length", None),
        ("rival", "conflicting_segments", None),
        ("framing", "bad_chunks", None),
        ("digest", "wrong_digest", None),
        (None, "truncated", None),
        (None, "not_a_record", None),
    ]
    result_df = read_warc(spark, str(tmp_path)).select("record_id", "status", "payload")
    assert_same_rows(records(result_df), expected)


@pytest.mark.usefixtures("nothing_broadcast")
def test_pages_round_trip_with_small_segments_across_files(spark, frame, tmp_path):
    long_text = generate_text(random.Random(2), 400, "ru")
    pages = [
        (1, long_text),
        (3, long_text),
        (3, long_text),
        (None, long_text),
        (4, None),
        (5, "x"),
        (6, "x"),
    ]
    output_dir = tmp_path / "archives"
    df = frame("page_id long, html string", pages).selectExpr(
        "*", "string(NULL) url", "1 digest"
    )
    write_warc(df, str(output_dir), segment_bytes=100, chunk_bytes=7, file_bytes=3000)

    result_df = with_originals(
        read_warc(spark, str(output_dir)), ["payload"]
    ).selectExpr(
        "bigint(fields['page-id'])",
        "string(coalesce(payload, original.payload))",
        "record_type",
    )
    expected = [
        (i, html or "", "revisit" if i in (1, None) else "response")
        for i, html in pages
    ]
    assert_same_rows(records(result_df), expected)
    archives = [
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    ]
    assert len(archives) > 4
    assert all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in archives
    )

"""Test that WARC archives round-trip losslessly and can be decoded by an independent reader."""

import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from mentionmesh.llm import queries, queries_sql
from mentionmesh.llm.warc import read_warc, write_warc
from tests.llm.corpora import EDGE_CASE_PAGES, PAGES_SCHEMA, query_corpus, stored
from tests.support import assert_rows, make_df, rows


def test_job_matches_sql(spark, corpus_dir):
    assert_rows(
        queries.warc_round_trip(spark, corpus_dir),
        query_corpus(corpus_dir, queries_sql.WARC_ROUND_TRIP),
    )


def test_payloads_round_trip_including_revisit_records(spark, tmp_path):
    index = write_warc(
        make_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).repartition(3),
        str(tmp_path / "new archives"),
    )
    expected = [
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    ]
    assert_rows(read_warc(index).select("page_id", "payload"), expected)
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new archives"))


def test_each_record_is_a_zstd_frame_using_the_header_dictionary(
    spark, medium_dir, tmp_path
):
    pages = {
        page_id: html.encode()
        for page_id, html in stored(medium_dir, "pages", "page_id", "html")
    }
    index = write_warc(
        spark.read.parquet(f"{medium_dir}/pages.parquet"),
        str(tmp_path),
        sample_records=100,
    )
    size_with_dict = size_without_dict = 0
    for page_id, file, offset, length in rows(index):
        content = Path(file.removeprefix("file:")).read_bytes()
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dict_size])
        )
        compressed = content[offset : offset + length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            compressed, allow_extra_data=False
        )
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(compressed).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            pages.pop(page_id) + b"\r\n\r\n"
        )
        size_with_dict = size_with_dict + length
        size_without_dict = size_without_dict + len(zstandard.compress(record, 6))
    assert not pages and size_with_dict < 0.8 * size_without_dict


def test_truncated_archive_raises_error(spark, tmp_path):
    index = write_warc(
        make_df(spark, EDGE_CASE_PAGES[-1:], PAGES_SCHEMA), str(tmp_path)
    )
    [file] = tmp_path.glob("*.warc.zst")
    file.write_bytes(file.read_bytes()[:-1000])
    with pytest.raises(PythonException, match="damaged record"):
        read_warc(index)

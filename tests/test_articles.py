"""Test that the article table keeps the latest delivery of each record ID, regardless of feed layout."""

from collections import Counter

from mentionmesh.cli import build_parser
from mentionmesh.operators.records import FeedLayout
from mentionmesh.plans import news, records, records_sql
from mentionmesh.sources.quarantine import Quarantine
from tests import brute_force
from tests.support import (
    append_rows,
    assert_rows,
    at,
    make_record,
    rows,
    query_rows,
    read_table_rows,
)


def test_article_table_job(spark, data_dir, tmp_path):
    packets = sorted(
        read_table_rows(data_dir, "news_packets"),
        key=lambda packet: (packet[1], packet[0]),
    )
    archive_lines = sorted(
        brute_force.archive_lines(read_table_rows(data_dir, "news_archives"))
    )
    ranked = [("archive", line[-1]) for line in archive_lines]
    ranked += [
        ("lines", value) for _, value in sorted(read_table_rows(data_dir, "news_lines"))
    ]
    ranked += [
        ("stream", None if value is None else value.decode(errors="replace"))
        for *_, value in packets
    ]
    ranked_dir = append_rows(
        tmp_path / "ranked",
        news_lines=[(rank, value) for rank, (_, value) in enumerate(ranked)],
    )
    columns = "line_id, record_id, source, document, person_mentions, tones[1].score, all_names"
    valid_rows = query_rows(
        ranked_dir,
        f"SELECT {columns} FROM ({records_sql.DECODE_RECORDS}) WHERE record_id <> '' ORDER BY 1",
    )
    delivery_counts = Counter(row[1] for row in valid_rows)
    expected = {
        key: (key, delivery_counts[key], ranked[rank][0], *rest)
        for rank, key, *rest in valid_rows
    }

    result = records.maintain_article_table(
        spark, data_dir, work_dir=str(tmp_path / "work")
    )
    assert_rows(result.drop("record_time"), expected.values())
    assert Quarantine(spark, str(tmp_path / "work")).records.read().count() == len(
        ranked
    ) - len(valid_rows)


def test_custom_layout_decodes_to_same_values_as_default(spark, tmp_path):
    def write_tables(name, fields):
        line = make_record("Ann,0", fields)
        return append_rows(
            tmp_path / name,
            news_lines=[(1, line)],
            news_packets=[(1, at(0), line.encode())],
        )

    default_dir, custom_dir = write_tables(
        "usual", {16: "-1#2#3#4#5", 22: "1|Ann"}
    ), write_tables("other", {15: "-1,2,3,4,5", 23: "1|Ann"})
    layout = (
        build_parser()
        .parse_args(["job", "record_tones", custom_dir, "--layout", "15:,:23"])
        .layout
    )
    assert layout == FeedLayout(15, ",", 23)
    for job in (
        records.decode_records,
        records.record_tones,
        records.record_all_names,
        news.person_tone,
    ):
        assert (
            rows(job(spark, custom_dir, layout=layout))
            == rows(job(spark, default_dir))
            != []
        )
    [actual] = rows(
        records.maintain_article_table(spark, custom_dir, stream_layout=layout)
    )
    assert actual == (
        "r1",
        2,
        "stream",
        at(0).replace(tzinfo=None),
        "daily.example",
        "",
        (("Ann", 0),),
        -1,
        ("Ann",),
    )

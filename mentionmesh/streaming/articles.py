"""A table of decoded articles keyed by record id, ingested from archives, unpacked lines and the live feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, struct

from mentionmesh.functions.fields import to_time
from mentionmesh.operators.records import RECORD_COLUMNS, FeedLayout, decode
from mentionmesh.operators.relational import aggregate, repartition_if_needed
from mentionmesh.scratch import Snapshot
from mentionmesh.sources.archives import stream_archives, unpack_archives
from mentionmesh.sources.ledger import LogStructuredTable
from mentionmesh.sources.quarantine import Quarantine
from mentionmesh.streaming.consumer import MicroBatchConsumer
from mentionmesh.streaming.packets import decode_packets

# Records are ranked by feed name, then by their position within the feed.
_RANK_TYPE = "STRUCT<feed STRING, path STRING, major BIGINT, minor BIGINT>"


class ArticleTable:
    """The ``articles`` table under ``root``, deduplicated by record id to keep the highest-ranked delivery.

    Packets take precedence over lines, and lines over archives, regardless of arrival order. Each feed resumes
    from its own checkpoint. Records that can't be decoded or have no id are quarantined with their feed name.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.quarantine = Quarantine(spark, root)
        fields_type = (
            decode(spark.sql("SELECT '' AS value"))
            .select(*RECORD_COLUMNS[1:])
            .schema.simpleString()
        )
        self.ledger = LogStructuredTable(
            spark,
            f"{root}/articles",
            f"record_id STRING, deliveries BIGINT, rank {_RANK_TYPE}, fields {fields_type}",
            ["record_id"],
            {
                "deliveries": "sum(deliveries)",
                "rank": "max(rank)",
                "fields": "max_by(fields, rank)",
            },
        )

    def add_archives(self, path: str, layout: FeedLayout = FeedLayout()) -> None:
        """Ingest the zip archives in the directory or table at ``path``, and report any that are corrupt."""

        def extract_records(batch: DataFrame) -> DataFrame:
            return unpack_archives(repartition_if_needed(batch, "path")).selectExpr(
                "path", "entry_no", "line_no", "value", "damage"
            )

        _Feed(self, "archive", layout, extract_records).follow(
            stream_archives(self.spark, path, f"{self.root}/manifest")
        )

    def add_lines(self, lines: DataFrame, layout: FeedLayout = FeedLayout()) -> None:
        """Ingest the currently available rows of a ``(line_id, value)`` stream."""

        def extract_records(batch: DataFrame) -> DataFrame:
            position_exprs = "string(NULL)", "bigint(NULL)", "line_id"
            return repartition_if_needed(batch, "line_id").selectExpr(
                *position_exprs, "value", "string(NULL)"
            )

        _Feed(self, "lines", layout, extract_records).follow(lines)

    def add_packets(
        self,
        packets: DataFrame,
        layout: FeedLayout = FeedLayout(),
        interval: str | None = None,
    ) -> None:
        """Ingest the currently available packets, or run indefinitely if a trigger ``interval`` is given."""

        def extract_records(batch: DataFrame) -> DataFrame:
            position_exprs = "string(NULL)", "unix_micros(arrived_at)", "packet_id"
            return decode_packets(batch).selectExpr(
                *position_exprs, "value", "string(NULL)"
            )

        _Feed(self, "stream", layout, extract_records).follow(packets, interval)

    def read(self) -> DataFrame:
        """Return each ``record_id``, its ``deliveries`` count, and the top-ranked one's ``feed``, time and fields."""
        rows = self.ledger.read().select(
            "record_id", "deliveries", "rank.feed", "fields.*"
        )
        return rows.withColumn("record_time", to_time(col("record_date")))


class _Feed(MicroBatchConsumer):
    """Consumer that upserts one feed into the article table.

    ``extract_records`` maps a batch to three position columns, the record value and any archive damage.
    """

    def __init__(
        self,
        table: ArticleTable,
        name: str,
        layout: FeedLayout,
        extract_records: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(table.spark, f"{table.root}/feeds/{name}")
        self._table = table
        self._name = name
        self._layout = layout
        self._ranked = extract_records

    def update(self, batch: DataFrame, key: str) -> None:
        records = decode(
            self._ranked(batch).toDF("path", "major", "minor", "value", "damage"),
            self._layout,
        )
        reason_expr = "CASE WHEN damage IS NULL THEN coalesce(reason, IF(record_id = '', 'record id', NULL)) END"
        decoded = Snapshot(
            records.withColumn("reason", expr(reason_expr)).withColumn(
                "value", expr("nvl2(reason, value, NULL)")
            ),
            rejected="count(reason)",
            damaged="count(damage)",
        )
        rows = decoded.rows.withColumn("feed", lit(self._name))
        quarantine = self._table.quarantine
        origin = concat_ws(":", "feed", "path", "major", "minor")
        rejected_df = rows.filter("reason IS NOT NULL").withColumn("origin", origin)
        quarantine.reject_records(rejected_df, decoded.measured["rejected"], key)
        quarantine.report_archives(
            rows.select("path", "damage").dropna(), decoded.measured["damaged"], key
        )
        valid_df = rows.filter("reason IS NULL AND damage IS NULL").select(
            "record_id",
            struct("feed", "path", "major", "minor").cast(_RANK_TYPE).alias("rank"),
            struct(*RECORD_COLUMNS[1:]).alias("fields"),
        )
        latest_df = aggregate(
            valid_df,
            ["record_id"],
            deliveries="count(*)",
            rank="max(rank)",
            fields="max_by(fields, rank)",
        )
        self._table.ledger.append(latest_df, key)

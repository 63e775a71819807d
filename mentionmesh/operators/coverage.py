"""Per-person news coverage metrics, computed from records with ``mentions`` and ``source`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mentionmesh.operators.comentions import explode_mentions, explode_pairs
from mentionmesh.operators.edges import symmetrize_edges
from mentionmesh.operators.relational import aggregate, union_all
from mentionmesh.scratch import materialize


def tone_by_person(records: DataFrame) -> DataFrame:
    """Return counts and mean ``tone`` per person, counting each record once for every person it mentions."""
    person_records = records.selectExpr(
        "explode(array_distinct(mentions.name)) AS name", "source", "tone.*"
    )
    return aggregate(
        person_records,
        ["name"],
        records="count(*)",
        sources="count(DISTINCT nullif(source, ''))",
        negative_records="count_if(score < 0)",
        mean_positive="avg(positive_score)",
        mean_negative="avg(negative_score)",
    )


def estimate_contacts(records: DataFrame, precision: int = 13) -> DataFrame:
    """Return each person's exact ``mentions`` count and approximate distinct ``contacts`` and ``sources`` counts.

    Tasks exchange HyperLogLog sketches, which are exact for small sets and never exceed
    ``2 ** precision`` registers. Names are hashed first because the sketch skips empty strings.
    """
    records = materialize(
        records.selectExpr("nullif(source, '') AS source", "mentions")
    )
    contacts = symmetrize_edges(explode_pairs(records)).selectExpr(
        "src AS name", "xxhash64(dst) AS contact"
    )
    return aggregate(
        union_all([explode_mentions(records, ["source"]), contacts]),
        ["name"],
        mentions="count_if(contact IS NULL)",
        contacts=f"hll_sketch_estimate(hll_sketch_agg(contact, {precision}))",
        sources=f"hll_sketch_estimate(hll_sketch_agg(source, {precision}))",
    )

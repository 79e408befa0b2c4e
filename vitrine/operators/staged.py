"""Staged pages: pages that arrive with their layout and stage already known.

``parse_staged`` runs the one parse per page for one stage, adds the raw-text
captures while the body is still there, drops the body and only then removes
replays (rows repeating a ``page_id``), so the shuffle that deduplicates never
carries page bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import profiles as P
from vitrine.operators.extract import extract_fields
from vitrine.operators.products import add_raw_captures


def parse_staged(staged: DataFrame, stage: str, dedupe: bool = True) -> DataFrame:
    """Rows of ``stage`` with ``raw`` (located values), ``error`` and captures; no ``html``."""
    rows = staged.where(F.col("stage") == stage)
    if stage == "product":
        rows = add_raw_captures(rows)
    parsed = extract_fields(rows, P.stage_locators(stage), html="html", profile="profile").drop("html")
    return parsed.dropDuplicates(["page_id"]) if dedupe else parsed


def distinct_staged(staged: DataFrame, stage: str) -> DataFrame:
    """Rows of ``stage`` without their bodies, one per ``page_id``."""
    return staged.where(F.col("stage") == stage).drop("html").dropDuplicates(["page_id"])

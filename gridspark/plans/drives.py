"""The drive table: landed drive records merged by drive id.

Drives are the largest feed and land with exact repeats. The table is keyed by drive id and
repeats are the same row, so landing rows again, in any order or split, changes nothing. The
catch-all opponent's drives are kept like any others; rows are grouped by drive id, which is
unique per drive, so no team's volume concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark.session import stored
from gridspark.sources.tables import read_table

DRIVE_COLUMNS = (
    "id", "game_id", "season", "week", "offense", "offense_conference", "defense", "defense_conference",
    "drive_number", "scoring", "start_period", "start_yardline", "end_period", "end_yardline", "plays", "yards",
    "drive_result", "is_home_offense", "start_offense_score", "start_defense_score", "end_offense_score",
    "end_defense_score", "start_time", "end_time", "elapsed",
)


def drives_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Drive table keyed by drive id: landed drives merged, exact repeats kept once."""
    return stored(read_table(spark, root, "drives").dropDuplicates(["id"]).select(*DRIVE_COLUMNS), "drives_upsert")

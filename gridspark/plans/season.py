"""The season table and the model inputs derived from it.

The season table has one wide row per school and season Y: the school's talent in Y, its returning
production for Y + 1, its statistics for Y (pivoted to a map), its record in Y and, prefixed
``new_``, its record in Y + 1. Inputs are cleaned first: column names standardised (trimmed,
lower-cased, spaces to ``_``, ``%`` to ``percent``), talent and statistic text read as numbers
(junk as 0), and missing numbers set to 0. Statistic gaps stay absent from the map.

Joins follow spreadsheet-merge naming: returning production's ``team`` and ``season`` meet the
pivot's and become ``team_x``/``season_x`` and ``team_y``/``season_y``; the records bring a plain
``team``; ``team_x`` and ``team_y`` are dropped. Each join carries its season offset in the key,
so any range of seasons gives one row per school and season.

From the table: the improvement label (1 when next season's wins exceed this season's), the
leak-free feature map, the seeded exact 80/20 split and the train-only z-scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.names import prefix_columns, standardize_columns
from gridspark.functions.nulls import fill_numeric
from gridspark.functions.numbers import is_number, parse_number
from gridspark.operators.flatten import flatten_structs
from gridspark.operators.joins import merge
from gridspark.operators.pivot import pivot_to_map, raise_on_case_clash
from gridspark.operators.scaling import feature_stats, scale_features
from gridspark.operators.split import hash_split
from gridspark.sources.tables import read_table

# Features never fed to a model: next season's columns are leaks, and these are excluded by name.
EXCLUDED_FEATURES = (
    "totalpassingppa", "totalreceivingppa", "totalrushingppa", "totalppa",
    "awaygames_ties", "conferencegames_ties", "total_ties", "homegames_ties",
    "year", "season_x", "games", "total_games",
)
TARGET = "new_total_wins"
CURRENT_WINS = "total_wins"
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def season_stats_pivot_from(stats_season: DataFrame, check_case: bool = True) -> DataFrame:
    """Per (team, season): statName -> sum of the values read as numbers (junk and null as 0)."""
    rows = stats_season.select("team", "season", "statName", parse_number("statValue").alias("v"))
    if check_case:
        raise_on_case_clash(rows, "statName", "statistic names")
    return pivot_to_map(rows, ["team", "season"], "statName", "v", out="stats")


def stat_value_junk_audit_from(stats_season: DataFrame) -> DataFrame:
    """Per statistic name: rows, nulls, junk values, numeric values and repeated team-seasons."""
    per_team = stats_season.groupBy("statName", "team", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("statValue").isNull().cast("bigint")).alias("nulls"),
        F.sum((F.col("statValue").isNotNull() & ~is_number("statValue")).cast("bigint")).alias("junk"),
    )
    return per_team.groupBy("statName").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("nulls").cast("bigint").alias("null_values"),
        F.sum("junk").cast("bigint").alias("junk_values"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_team_seasons"),
    ).select(
        "statName", "rows", "null_values", "junk_values",
        (F.col("rows") - F.col("null_values") - F.col("junk_values")).alias("numeric_values"),
        "repeated_team_seasons",
    )


def improvement_labels_from(records: DataFrame) -> DataFrame:
    """Team-seasons with a record the next season: wins, next wins and the 0/1 improvement label."""
    cur = records.select("team", "year", F.col("total.wins").alias("wins"))
    nxt = records.select("team", (F.col("year") - 1).alias("year"), F.col("total.wins").alias("next_wins"))
    out = cur.join(nxt, ["team", "year"], "inner")
    return out.select(
        "team", "year", "wins", "next_wins",
        F.when(F.col("next_wins") > F.col("wins"), 1).otherwise(0).cast("bigint").alias("improvement"),
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Split structs flattened to ``<split>_<field>``, names standardised, null numbers set to 0."""
    return fill_numeric(standardize_columns(flatten_structs(records)))


def season_team_table_from(talent: DataFrame, player_returning: DataFrame, stats_season: DataFrame, records: DataFrame, next_record: str = "inner") -> DataFrame:
    """One row per school and season Y with next season's record; see the module docstring.

    With ``next_record="left"``, rows without a record of the next season stay, and their ``new_`` columns are null.
    """
    tal = standardize_columns(talent).select("year", "school", parse_number("talent").alias("talent"))
    players = fill_numeric(standardize_columns(player_returning))
    stats = season_stats_pivot_from(stats_season)
    rec = clean_records(records)
    new = prefix_columns(rec, "new_")

    # J3: talent in Y with returning production for Y + 1.
    players_for = players.withColumn("__for_year", F.col("season") - 1)
    j3 = merge(tal, players_for, ["school", "year"], ["team", "__for_year"]).drop("__for_year")
    # J4: statistics of Y; team and season clash and get suffixes.
    j4 = merge(j3, stats, ["school", "year"], ["team", "season"])
    # J5: record of Y; year is a shared key and appears once.
    j5 = merge(j4, rec, ["school", "year"], ["team", "year"])
    # J6: record of Y + 1.
    new_for = new.withColumn("__for_year", F.col("new_year") - 1)
    j6 = merge(j5, new_for, ["school", "year"], ["new_team", "__for_year"], how=next_record).drop("__for_year")
    return j6.drop("team_x", "team_y")


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def require_numeric(df: DataFrame, *names: str) -> None:
    """Raise if a column is missing or not numeric."""
    for n in names:
        if n not in df.columns:
            raise KeyError(f"target column {n!r} is missing")
        if not isinstance(df.schema[n].dataType, T.NumericType):
            raise TypeError(f"target column {n!r} is not numeric")


def feature_names(table: DataFrame, stats_keys: list[str], excluded=EXCLUDED_FEATURES, label: str = "improvement") -> list[str]:
    """Numeric columns and statistic names that are features, sorted; a missing excluded name raises."""
    numeric = [c for c in _numeric_columns(table) if not c.startswith("new_") and c != label]
    both = set(numeric) & set(stats_keys)
    if both:
        raise ValueError(f"statistic names collide with columns: {sorted(both)}")
    candidates = set(numeric) | set(stats_keys)
    missing = [e for e in excluded if e not in candidates]
    if missing:
        raise KeyError(f"excluded features not found: {missing}")
    return sorted(candidates - set(excluded))


def stats_vocabulary(table: DataFrame, col: str = "stats") -> list[str]:
    """Distinct statistic names in the map column (a bounded vocabulary, collected once)."""
    return sorted(r[0] for r in table.select(F.explode(F.map_keys(col))).distinct().collect())


def training_matrix_from(table: DataFrame, target: str = TARGET) -> DataFrame:
    """school, year, the 0/1 improvement label and the feature map (every feature in every row)."""
    require_numeric(table, target, CURRENT_WINS)
    keys = stats_vocabulary(table)
    names = feature_names(table, keys)
    values = []
    for n in names:
        src = F.col("stats")[n] if n in keys else F.col(f"`{n}`")
        values.append(F.coalesce(src.cast("double"), F.lit(0.0)))
    label = F.when(F.col(target) > F.col(CURRENT_WINS), 1).otherwise(0).cast("bigint")
    return table.select(
        "school", "year", label.alias("improvement"),
        F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*values)).alias("features"),
        F.col(target).cast("double").alias("__target"),
    )


def with_split(matrix: DataFrame) -> DataFrame:
    return hash_split(matrix, ["school", "year"], fraction=TEST_FRACTION, seed=SPLIT_SEED)


def scaled(matrix_split: DataFrame) -> DataFrame:
    names = sorted(matrix_split.select(F.map_keys("features")).first()[0] or [])
    stats = feature_stats(matrix_split, "features", names, F.col("split") == "train")
    return scale_features(matrix_split, "features", stats)


# Jobs of (spark, root).

def season_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "talent"), read_table(spark, root, "player_returning"),
        read_table(spark, root, "stats_season"), read_table(spark, root, "records"),
    )


def season_team_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide season table: talent, returning production, statistics, this and next season's record."""
    return season_team_table_from(*season_inputs(spark, root))


def flatten_records(spark: SparkSession, root: str) -> DataFrame:
    """Season records with split structs as path-named columns, numeric gaps 0, names standardised."""
    return clean_records(read_table(spark, root, "records"))


def season_stats_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Season statistics pivoted to one row per team and season with a map of summed values."""
    return season_stats_pivot_from(read_table(spark, root, "stats_season"))


def stat_value_junk_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many values of each season statistic are null, junk or numeric, and how often repeated."""
    return stat_value_junk_audit_from(read_table(spark, root, "stats_season"))


def improvement_labels(spark: SparkSession, root: str) -> DataFrame:
    """1 when a team wins strictly more games the next season, else 0."""
    return improvement_labels_from(read_table(spark, root, "records"))


def season_training_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The label and leak-free numeric features of the season table."""
    return training_matrix_from(season_team_table(spark, root)).drop("__target")


def test_split_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The one seeded 80/20 train/test split of the season training rows."""
    return with_split(training_matrix_from(season_team_table(spark, root))).select("school", "year", "split")


def scaled_training_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Training matrix with every feature z-scored by train-row statistics."""
    m = with_split(training_matrix_from(season_team_table(spark, root)))
    out = scaled(m).select("school", "year", "split", "improvement", "features")
    return out

"""Ingest jobs: request grids, recorded API responses, landing, quarantine, resume lists and audits.

The archive jobs call a REST API once per request: per weekly dataset, season and week, or per
season endpoint and season. Here the request grid is a DataFrame, so fetching (see
``gridspark.sources.http``) is a distributed job and the bookkeeping around it (what landed, what
failed, what still needs fetching) is ordinary grouped aggregation over the attempts log
``api_responses``.

A season request is one (endpoint, season, conference); a null conference is its own request
(the independents). An attempt is good when its status is 200 and its body is valid JSON with an
array or object root.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.json_body import record_count, record_texts
from gridspark.functions.names import standardize_name
from gridspark.plans.flatten import WEEKLY_DATASETS
from gridspark.session import new_run_dir
from gridspark.sources.files import child_names, write_named_files
from gridspark.sources.http import fetch
from gridspark.sources.tables import read_table, schema_of

DEFAULT_BASE_URL = "https://api.collegefootballdata.com"
ARCHIVE_YEARS = (2022, 2023)
ARCHIVE_WEEKS = (1, 15)


#: The season endpoints as their storage folders; in a URL ``_`` is ``/``.
SEASON_ENDPOINTS = ("records", "stats_season", "player_returning", "talent")

REQUEST_KEY = ["endpoint", "season", "conference"]


# ---------------------------------------------------------------------------------------------
# Request grids

def weekly_requests(years: DataFrame, weeks: tuple[int, int] = ARCHIVE_WEEKS, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every weekly request for the seasons in ``years`` (column ``year``): dataset x year x week.

    The grid is generated per season row with ``explode`` over the dataset list and the week range,
    so it needs no join.
    """
    datasets = F.array(*[F.struct(F.lit(d.folder).alias("dataset"), F.lit(d.endpoint).alias("endpoint")) for d in WEEKLY_DATASETS])
    grid = years.select(F.col("year").cast("bigint").alias("year"), F.inline(datasets)).select(
        "dataset", "endpoint", "year", F.explode(F.sequence(F.lit(weeks[0]).cast("bigint"), F.lit(weeks[1]).cast("bigint"))).alias("week")
    )
    y, w = F.col("year").cast("string"), F.col("week").cast("string")
    return grid.select(
        "dataset", "endpoint", "year", "week",
        F.concat(F.lit(base_url + "/"), F.col("endpoint"), F.lit("?year="), y, F.lit("&week="), w, F.lit("&seasonType=regular")).alias("url"),
        F.concat(F.lit("raw/"), F.col("dataset"), F.lit("/"), y, F.lit("/week_"), w, F.lit(".json")).alias("storage_key"),
        F.concat(F.lit("fetch_"), F.translate(F.col("endpoint"), "/", "_"), F.lit("_"), y, F.lit("_week_"), w).alias("task_id"),
    )


def _encoded(text: Column) -> Column:
    """Text for use in a URL: UTF-8, percent-encoded but for ASCII letters, digits and ``-._~``."""
    return F.replace(F.replace(F.replace(F.url_encode(text), F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def with_season_urls(requests: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """``requests`` (columns ``endpoint``, ``season``, ``conference``) with the ``url_path``, ``url`` and ``storage_key`` of each.

    Resume lists have these columns, so they can be fetched as they are. A null conference asks for no conference.
    """
    season = F.col("season").cast("string")
    conference = _encoded(F.col("conference"))
    path = F.concat(F.lit("/"), F.translate("endpoint", "_", "/"), F.lit("?year="), season)
    name = F.concat(F.col("endpoint"), F.lit("_"), season)
    return requests.select(
        "*",
        F.concat(path, F.coalesce(F.concat(F.lit("&conference="), conference), F.lit(""))).alias("url_path"),
        F.concat(F.lit("raw/"), "endpoint", F.lit("/"), season, F.lit("/"), name, F.coalesce(F.concat(F.lit("_"), conference), F.lit("")), F.lit(".json"))
        .alias("storage_key"),
    ).withColumn("url", F.concat(F.lit(base_url), "url_path"))


def season_requests(seasons: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every season-level request for the seasons in ``seasons`` (column ``year``): endpoint x year, all conferences at once."""
    endpoints = F.array(*[F.lit(e) for e in SEASON_ENDPOINTS])
    grid = seasons.select(F.col("year").cast("bigint").alias("season"), F.explode(endpoints).alias("endpoint"), F.lit(None).cast("string").alias("conference"))
    return with_season_urls(grid, base_url).select("endpoint", F.col("season").alias("year"), "url", "storage_key")


def landed_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Seasons present in the landed game feed, as column ``year``."""
    return read_table(spark, root, "games", check=False).select(F.col("season").alias("year")).distinct()


# Weekly feeds that land as tables; advanced statistics are requested but have no table.
LANDED_WEEKLY = ("games", "team_stats", "player_stats", "rankings", "drives", "recruiting_teams")


def weekly_request_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every weekly request the archive job makes for the seasons landed under ``root``."""
    return weekly_requests(landed_seasons(spark, root))


def season_request_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every season-level request (endpoint x season) for the seasons in the season attempts log."""
    seasons = read_table(spark, root, "api_responses").select(F.col("season").alias("year")).distinct()
    return season_requests(seasons)


def weekly_fetch_resume(spark: SparkSession, root: str) -> DataFrame:
    """Weekly archive requests (2022-2023, weeks 1-15) whose dataset, year and week has nothing landed."""
    years = spark.createDataFrame([(y,) for y in ARCHIVE_YEARS], "year BIGINT")
    grid = weekly_requests(years)
    landed = []
    for d in (x for x in WEEKLY_DATASETS if x.folder in LANDED_WEEKLY):
        t = read_table(spark, root, d.folder, check=False)
        s, w = d.partition_by
        landed.append(t.select(F.lit(d.folder).alias("dataset"), F.col(s).alias("year"), F.col(w).alias("week")).distinct())
    have = landed[0]
    for p in landed[1:]:
        have = have.unionByName(p)
    return grid.join(have, ["dataset", "year", "week"], "left_anti").select(*grid.columns)


# ---------------------------------------------------------------------------------------------
# Attempts log

def classify_attempts(responses: DataFrame) -> DataFrame:
    """Adds ``good``, ``valid_body``, ``n_records`` and a rejection ``reason`` to each attempt."""
    valid = F.col("n_records").isNotNull()
    return responses.withColumn("n_records", record_count("body")).select(
        "*",
        valid.alias("valid_body"),
        ((F.col("status") == 200) & valid).alias("good"),
        F.when(F.col("status") != 200, F.lit("http_status")).when(~valid, F.lit("invalid_json")).alias("reason"),
    )


def _latest(cond: Column, *fields: str) -> Column:
    """The struct of ``fields`` from the latest attempt (requested_at, then response_id) meeting ``cond``."""
    return F.max(F.when(cond, F.struct(F.col("requested_at"), F.col("response_id"), *[F.col(f) for f in fields])))


def landed_bodies(attempts: DataFrame) -> DataFrame:
    """Per request with a good attempt: its latest good attempt, body unchanged. Takes classified attempts."""
    per = attempts.groupBy(*REQUEST_KEY).agg(_latest(F.col("good"), "n_records", "body").alias("g"))
    return per.where(F.col("g").isNotNull()).select(
        *REQUEST_KEY, "g.response_id", "g.requested_at", "g.n_records", "g.body"
    )


def rejected_attempts(attempts: DataFrame) -> DataFrame:
    """Every attempt that is not good, with its status and reason. Takes classified attempts."""
    return attempts.where(~F.col("good")).select("response_id", *REQUEST_KEY, "requested_at", "status", "reason")


def land_season_bodies(spark: SparkSession, attempts: DataFrame, out_root: str) -> tuple[str, str]:
    """Write each request's landed body under ``raw/endpoint=/season=/conference=`` and quarantine
    the rejected attempts. Landed partitions are replaced on a re-run, never appended to. Takes classified attempts.
    """
    raw = os.path.join(out_root, "raw")
    quarantine = os.path.join(out_root, "quarantine")
    bodies = landed_bodies(attempts)
    (
        bodies.select("endpoint", "season", F.coalesce("conference", F.lit("__independents__")).alias("conference"), "body")
        .repartition("endpoint", "season", "conference")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("endpoint", "season", "conference").text(raw)
    )
    rejected_attempts(attempts).write.mode("overwrite").parquet(quarantine)
    return raw, quarantine


def season_response_landing(spark: SparkSession, root: str) -> DataFrame:
    """The latest good body of each season request; bodies landed and rejects quarantined."""
    run = new_run_dir(spark, "season_response_landing")
    # Bodies are parsed once; landing, quarantine and result all read the classified attempts.
    classified = os.path.join(run, "attempts")
    classify_attempts(read_table(spark, root, "api_responses")).write.parquet(classified)
    attempts = spark.read.parquet(classified)
    land_season_bodies(spark, attempts, run)
    return landed_bodies(attempts)


def season_fetch_resume(spark: SparkSession, root: str) -> DataFrame:
    """Season requests that have attempts but no good attempt, with their last status."""
    a = classify_attempts(read_table(spark, root, "api_responses"))
    per = a.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("good").cast("int")).alias("__any_good"),
        _latest(F.lit(True), "status").alias("last"),
    )
    return per.where(F.col("__any_good") == 0).select(
        *REQUEST_KEY, "attempts", F.col("last.status").alias("last_status"), F.col("last.requested_at").alias("last_requested_at")
    )


# ---------------------------------------------------------------------------------------------
# Fetching until nothing is missing

#: From the requests to call and the number of the round to their answers: the request's columns with ``response_id``, ``status`` and ``body``.
Answers = Callable[[DataFrame, int], DataFrame]


def fetch_until_complete(requests: DataFrame, answers: Answers, out_root: str, max_rounds: int = 20) -> DataFrame:
    """Call every request of ``requests`` (as ``with_season_urls`` gives them), then again those without a good answer, until none is missing.

    Good bodies land at their storage key below ``out_root`` and each round's calls are logged there, so a stopped run goes on where it was: started again, it
    calls nothing that has landed. The loop also ends with a round that no request gets an answer in, or after ``max_rounds``. Returns the log, one row per
    call: the request, ``round``, ``response_id``, ``status`` and ``reason``, which is null for a good answer.
    """
    spark = requests.sparkSession
    log_path = os.path.join(out_root, "calls")
    columns = [f for f in requests.schema if f.name not in ("status", "body")]
    schema = T.StructType([*columns]).add("response_id", "long").add("status", "long").add("reason", "string").add("round", "integer")
    first = 1 + max((int(name.partition("=")[2]) for name in child_names(spark, log_path, "round=")), default=0)

    def log() -> DataFrame:
        return spark.read.schema(schema).parquet(log_path) if child_names(spark, log_path, "round=") else spark.createDataFrame([], schema)

    for n in range(first, max_rounds + 1):
        missing = missing_requests(requests, log())
        if missing.isEmpty():
            break
        held = os.path.join(out_root, "answers", f"round={n}")
        classify_attempts(answers(missing, n)).write.mode("overwrite").parquet(held)
        got = spark.read.parquet(held)
        if got.isEmpty():
            break
        landed = os.path.join(out_root, "landed", f"round={n}")
        write_named_files(got.where("good").select("storage_key", "body"), out_root, "storage_key", "body", landed)
        # The log comes last: a round counts once its bodies have landed.
        reason = F.when(~F.col("good"), F.col("reason")).alias("reason")
        got.select(*[c.name for c in columns], "response_id", "status", reason).write.mode("overwrite").parquet(os.path.join(log_path, f"round={n}"))
    return log()


def missing_requests(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """The requests that no logged call got a good answer for, ready to be fetched again."""
    return requests.join(calls.where("reason IS NULL").select("url_path"), "url_path", "left_anti").select(*requests.columns)


def api_answers(**options) -> Answers:
    """Answers from the API itself; ``options`` are those of ``gridspark.sources.http.fetch``."""

    def answer(missing: DataFrame, _: int) -> DataFrame:
        return fetch(missing, fail_on_error=False, **options).withColumn("response_id", F.lit(None).cast("long"))

    return answer


def recorded_answers(attempts: DataFrame) -> Answers:
    """Answers from a log of attempts: the n-th call of a request gets its n-th attempt, as long as there is one."""
    order = Window.partitionBy("url_path").orderBy("requested_at", "response_id")
    numbered = with_season_urls(attempts).select("url_path", "response_id", "status", "body", F.row_number().over(order).alias("call"))

    def answer(missing: DataFrame, n: int) -> DataFrame:
        return missing.join(numbered.where(F.col("call") == n).drop("call"), "url_path")

    return answer


def season_fetch_rounds(spark: SparkSession, root: str) -> DataFrame:
    """The season fetch run until nothing obtainable is missing, with the recorded attempts as the server's answers."""
    run = new_run_dir(spark, "season_fetch_rounds")
    attempts = read_table(spark, root, "api_responses")
    requests = with_season_urls(attempts.select(*REQUEST_KEY).distinct())
    most = attempts.groupBy(*REQUEST_KEY).count().agg(F.max("count")).first()[0] or 0
    calls = fetch_until_complete(requests, recorded_answers(attempts), run, max_rounds=most)
    missing_requests(requests, calls).write.parquet(os.path.join(run, "missing"))
    return calls.groupBy(*REQUEST_KEY, "url_path").agg(
        F.count(F.lit(1)).alias("calls"),
        F.max_by("status", "round").alias("last_status"),
        F.max(F.when(F.col("reason").isNull(), F.col("response_id"))).alias("response_id"),
    )


def response_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint and season: attempts, failures, distinct requests, landed requests and records."""
    a = classify_attempts(read_table(spark, root, "api_responses"))
    per_request = a.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum((F.col("status") != 200).cast("bigint")).alias("http_failures"),
        F.sum(((F.col("status") == 200) & ~F.col("valid_body")).cast("bigint")).alias("invalid_bodies"),
        _latest(F.col("good"), "n_records").alias("g"),
    )
    return per_request.groupBy("endpoint", "season").agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("http_failures").cast("bigint").alias("http_failures"),
        F.sum("invalid_bodies").cast("bigint").alias("invalid_bodies"),
        F.count(F.lit(1)).alias("requests"),
        F.count("g").alias("landed"),
        F.coalesce(F.sum("g.n_records"), F.lit(0)).cast("bigint").alias("records_landed"),
    )


# ---------------------------------------------------------------------------------------------
# Parsing landed season bodies into typed records

INTEGRAL = r"^(BIGINT|INT|SMALLINT|TINYINT)$"


def body_records(bodies: DataFrame) -> DataFrame:
    """One row per record of each body: the elements of an array root, or an object root itself.

    Adds ``text``, the record as JSON text, and ``record``, the same as a VARIANT, next to the body's identifying columns. ``record`` is null for
    JSON that Spark can't hold, such as a number of thousands of digits.
    """
    keep = [c for c in bodies.columns if c != "body"]
    texts = bodies.select(*keep, F.explode(record_texts("body")).alias("text"))
    return texts.withColumn("record", F.try_parse_json("text"))


def _typed_leaves(dtype: T.StructType, path: list[str]) -> list[tuple[list[str], T.DataType]]:
    out = []
    for f in dtype.fields:
        if isinstance(f.dataType, T.StructType):
            out.extend(_typed_leaves(f.dataType, path + [f.name]))
        else:
            out.append((path + [f.name], f.dataType))
    return out


def typed_record_columns(record: str, schema: T.StructType) -> list[Column]:
    """Leaf columns of ``schema`` read from a VARIANT record, named by path joined with ``_`` and
    standardised. Numbers absent or null become 0; text stays null.
    """
    cols = []
    for parts, dtype in _typed_leaves(schema, []):
        c = F.try_variant_get(record, "$." + ".".join(parts), dtype.simpleString())
        if isinstance(dtype, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(dtype))
        cols.append(c.alias(standardize_name("_".join(parts))))
    return cols


def records_from_bodies(bodies: DataFrame, schema: T.StructType, required: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Typed record rows and the quarantined records lacking a usable required field.

    ``required`` maps a field to the variant type pattern it must have (``year`` integral,
    ``team`` a string).
    """
    recs = body_records(bodies)
    usable = F.lit(True)
    for field, pattern in required.items():
        t = F.schema_of_variant(F.try_variant_get("record", f"$.{field}", "variant"))
        usable = usable & F.coalesce(t.rlike(pattern), F.lit(False))
    flagged = recs.withColumn("__usable", usable)
    keep = [c for c in bodies.columns if c != "body"]
    good = flagged.where("__usable").select(*keep, *typed_record_columns("record", schema))
    bad = flagged.where(~F.col("__usable")).select(*keep, F.col("text").alias("record"))
    return good, bad


def season_body_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed, flattened season records parsed from the landed ``records`` bodies."""
    responses = read_table(spark, root, "api_responses").where(F.col("endpoint") == "records")
    bodies = landed_bodies(classify_attempts(responses)).select("response_id", F.col("conference").alias("request_conference"), "body")
    good, bad = records_from_bodies(bodies, schema_of("records"), {"year": INTEGRAL, "team": r"^STRING$"})
    bad.write.mode("overwrite").parquet(os.path.join(new_run_dir(spark, "season_body_records"), "quarantine"))
    return good

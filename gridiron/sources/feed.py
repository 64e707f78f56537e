"""The raw play feed: typed ingest and the keyed merge of current plays.

Ingest turns missing-value tokens into nulls and parses the game date, then
writes the typed plays table partitioned by season, replacing it on rerun.

The current-plays table holds one row per play_id, its latest delivery.
Merging a batch is idempotent and independent of batch order: the winner
per play is the greatest (ingested_at, every other column) in a total
order, so any sequence of batches covering the same rows converges to the
same table. The table is partitioned by the game month encoded in the
play key and by a hash bucket of the game key, so a batch of live and late
rows rewrites only the (month, bucket) partitions it touches; raise the
bucket count as the table grows to keep each rewrite small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.storagelevel import StorageLevel

from gridiron.session import checkpoint_root
from gridiron.sources import schemas

# Text a feed writes for a missing value (the default missing-value tokens of
# common CSV readers); an exact match in any string column means null.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

MONTH_COLUMN = "play_month"
BUCKET_COLUMN = "game_bucket"
PARTITION_COLUMNS = [MONTH_COLUMN, BUCKET_COLUMN]
PLAY_COLUMNS = [f.name for f in schemas.PLAYS.fields]
# Marks rows that came with the batch being applied. Not stored.
FRESH_COLUMN = "fresh"


def null_tokens(c: str) -> Column:
    return F.when(F.col(c).isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c))


def typed_plays(feed: DataFrame) -> DataFrame:
    """Missing-value tokens to nulls in every string column, game_date
    parsed from yyyy-MM-dd (null when it does not parse). Nothing is
    dropped or de-duplicated."""
    cols = []
    for f in schemas.PLAYS.fields:
        if f.name == "game_date":
            cols.append(F.try_to_date(null_tokens(f.name), "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(null_tokens(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return feed.select(*cols)


def by_season(typed: DataFrame) -> DataFrame:
    """Rows gathered by season in tasks of moderate size. A write sorts the
    rows of each task by season, which takes much memory in tasks that scan
    large files, and leaves a file for each task and season."""
    return typed.hint("rebalance", "season")


def write_typed_plays(typed: DataFrame, path: str) -> None:
    """Write the typed table partitioned by season, replacing the whole
    table (a null season gets its own partition)."""
    (typed.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("season").parquet(path))


def read_typed_plays(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TYPED_PLAYS).parquet(path).select(
        *[f.name for f in schemas.TYPED_PLAYS.fields])


def play_month(play_id: str = "play_id") -> Column:
    """Month partition of a play: the YYYYMM prefix of its key (the play key
    is the game key times 1000 plus the sequence, and the game key starts
    with the game date). It is never null and never changes between
    deliveries of one play, so every version of a play lands together.
    Integer division keeps it exact for keys beyond double precision."""
    return F.expr(f"`{play_id}` div 1000000000000")


def game_bucket(buckets: int, play_id: str = "play_id") -> Column:
    """Hash bucket of the game a play belongs to (its key without the
    sequence), so all plays of a game share a bucket."""
    return F.pmod(F.xxhash64(F.expr(f"`{play_id}` div 1000")), F.lit(buckets)).cast("int")


def with_partitions(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, play_month()).withColumn(BUCKET_COLUMN, game_bucket(buckets))


# Rows that a scan task can sort without spilling to disk.
SORTED_IN_SCAN = 1_000_000
# Rows of one key bucket above which larger scan tasks sort them all the same.
CROWD = 100_000
KEY_BUCKETS = 65_536


def latest_per_play(rows: DataFrame, *carried: str, sorted_in_scan: int = SORTED_IN_SCAN,
                    crowd: int = CROWD) -> DataFrame:
    """One row per play_id: the greatest (ingested_at, other columns).
    ``carried`` columns are kept; they decide only between equal rows, the
    smallest first.

    Spark keeps only the first row of each play in a scan task before the
    shuffle, so rows are shuffled once, and a play delivered millions of times
    as one row per task. That takes a sort in each scan task, which would spill
    to disk where a task holds more than ``sorted_in_scan`` rows. There, only
    key buckets of more than ``crowd`` rows are sorted before the shuffle.

    The order is total (nulls lowest, as in a struct comparison), so ties
    between different rows resolve the same way in every run and batch order.
    """
    others = [c for c in PLAY_COLUMNS if c not in ("play_id", "ingested_at")]
    order = [F.desc_nulls_last("ingested_at"), *[F.desc_nulls_last(c) for c in others], *[F.asc(c) for c in carried]]
    rows = rows.select(*PLAY_COLUMNS, *carried)

    def first_of(versions: DataFrame) -> DataFrame:
        ranked = versions.withColumn("_rank", F.row_number().over(Window.partitionBy("play_id").orderBy(*order)))
        return ranked.filter(F.col("_rank") == 1).drop("_rank")

    tasks = rows.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    if (tasks.agg(F.max("count")).first()[0] or 0) <= sorted_in_scan:
        return first_of(rows)
    bucket = F.pmod(F.xxhash64("play_id"), F.lit(KEY_BUCKETS))
    sizes = rows.groupBy(bucket.alias("bucket")).count()
    crowded = [r["bucket"] for r in sizes.filter(F.col("count") > crowd).collect()]  # bounded: KEY_BUCKETS
    latest = first_of(rows.filter(~bucket.isin(crowded)).repartition("play_id"))
    return latest.unionByName(first_of(rows.filter(bucket.isin(crowded)))) if crowded else latest


# The spelling of outcome codes that may come in any case.
OUTCOME_CODES = {
    "pass_outcome": ["Complete", "Incomplete Pass"], "return_result": ["Touchback", "Fair Catch"],
    "punt_result": ["Clean", "Blocked"], "field_goal_result": ["Good", "No Good", "Blocked"],
}


def clean_plays(rows: DataFrame) -> DataFrame:
    """One trusted row per play: its latest version, with game, date and
    season restored from the play key, text without surrounding blanks, team
    codes in upper case and outcomes in one spelling."""
    plays = latest_per_play(rows)
    game = F.expr("play_id div 1000")
    day = F.try_to_timestamp(F.substring(game.cast("string"), 1, 8), F.lit("yyyyMMdd")).cast("date")
    fixed = {"game_id": game, "game_date": day,
             "season": (F.year(day) - (F.month(day) == 1).cast("int")).cast("int")}
    for field in schemas.PLAYS.fields:
        name = field.name
        if field.dataType != T.StringType() or name in ("description", "game_date"):
            continue
        text = F.nullif(F.btrim(name), F.lit(""))
        if name in ("team", "def_team", "penalized_team"):
            text = F.upper(text)
        for code in OUTCOME_CODES.get(name, []):
            text = F.when(F.lower(text) == code.lower(), code).otherwise(text)
        fixed[name] = text
    return plays.select(*[fixed.get(c, F.col(c)).alias(c) for c in PLAY_COLUMNS])


CURRENT_SCHEMA = T.StructType(schemas.PLAYS.fields + [
    T.StructField(MONTH_COLUMN, T.LongType()), T.StructField(BUCKET_COLUMN, T.IntegerType())])


def stored_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored current-plays table, or None before the first merge."""
    try:
        return spark.read.schema(CURRENT_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def write_partitions(df: DataFrame, path: str, columns: list[str] = PARTITION_COLUMNS) -> None:
    """Replace the partitions present in ``df``. A large partition is written
    by several tasks, each with a file of its own; small ones share a task.

    Replacing deletes old files before new ones are in place. The rows are
    therefore stored beside the table first, and ``finish_write`` puts them in
    place if a run stops in between. Call it before reading what is to be
    replaced."""
    df.write.mode("overwrite").parquet(f"{path}_next/rows")
    _note_write(df.sparkSession, path, "ready")
    _replace_partitions(df.sparkSession, path, columns)


def finish_write(spark: SparkSession, path: str, columns: list[str] = PARTITION_COLUMNS) -> None:
    """Complete a ``write_partitions`` that an earlier run left unfinished."""
    try:
        ready = spark.read.schema("state string").parquet(f"{path}_next/state").filter("state = 'ready'").count()
    except AnalysisException:  # nothing was ever written
        return
    if ready:
        _replace_partitions(spark, path, columns)


def _replace_partitions(spark: SparkSession, path: str, columns: list[str]) -> None:
    (spark.read.parquet(f"{path}_next/rows").hint("rebalance", *columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))
    _note_write(spark, path, "done")


def _note_write(spark: SparkSession, path: str, state: str) -> None:
    """A lost note means that nothing is left to do: it is replaced only
    while the table is whole."""
    spark.range(0, 1, 1, 1).select(F.lit(state).alias("state")).write.mode("overwrite").parquet(
        f"{path}_next/state")


def merge_plays(spark: SparkSession, batch: DataFrame, table_path: str,
                buckets: int = 1) -> DataFrame:
    """Merge feed rows into the current-plays table at ``table_path``.

    Only the (month, bucket) partitions the batch touches are read and
    rewritten (dynamic partition overwrite). ``buckets`` must stay the same
    for the life of a table. Returns the touched partitions.
    """
    checkpoint_root(spark)
    rows = batch.select(*PLAY_COLUMNS)
    # Only the key column is read to find the touched partitions.
    touched = (with_partitions(batch.select("play_id"), buckets).select(*PARTITION_COLUMNS)
               .distinct().coalesce(1).persist(StorageLevel.MEMORY_AND_DISK))
    months = [r[0] for r in touched.select(MONTH_COLUMN).distinct().collect()]  # bounded: months
    if not months:
        return touched
    finish_write(spark, table_path)
    stored = stored_current(spark, table_path)
    if stored is not None:
        current = stored.filter(F.col(MONTH_COLUMN).isin(months)).join(
            F.broadcast(touched), PARTITION_COLUMNS, "left_semi")
        rows = rows.unionByName(current.select(*PLAY_COLUMNS))
    write_partitions(with_partitions(latest_per_play(rows), buckets), table_path)
    return touched


def read_current_plays(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(CURRENT_SCHEMA).parquet(table_path).select(*PLAY_COLUMNS)


# ---------------------------------------------------------------- oracles
# DuckDB statements over a ``plays`` view, used by the tests.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _typed_column_sql(name: str, data_type: T.DataType) -> str:
    if name == "game_date":
        return (f"CAST(try_strptime(CASE WHEN game_date IN ({_TOKENS_SQL}) THEN NULL ELSE game_date END,"
                f" '%Y-%m-%d') AS DATE) AS game_date")
    if isinstance(data_type, T.StringType):
        return f"CASE WHEN {name} IN ({_TOKENS_SQL}) THEN NULL ELSE {name} END AS {name}"
    return name


INGEST_PLAYS_SQL = "SELECT " + ", ".join(
    _typed_column_sql(f.name, f.dataType) for f in schemas.PLAYS.fields) + " FROM plays"

UPSERT_PLAYS_SQL = f"""
SELECT {", ".join(PLAY_COLUMNS)}
FROM (SELECT *, row_number() OVER (
        PARTITION BY play_id
        ORDER BY ingested_at DESC, {", ".join(f"{c} DESC NULLS LAST" for c in PLAY_COLUMNS
                                              if c not in ("play_id", "ingested_at"))}) AS _k
      FROM plays) d
WHERE _k = 1
"""


# Column headers of play-by-play CSV exports and the play columns they fill.
CSV_HEADERS = {
    "GameID": "game_id",
    "Date": "game_date",
    "Season": "season",
    "qtr": "quarter",
    "posteam": "team",
    "PlayType": "play_type",
    "Yards.Gained": "yards_gained",
    "RushAttempt": "rush_attempt",
    "PassAttempt": "pass_attempt",
    "PassOutcome": "pass_outcome",
    "ReturnResult": "return_result",
    "PuntResult": "punt_result",
    "FieldGoalResult": "field_goal_result",
    "PenalizedTeam": "penalized_team",
    "Penalty.Yards": "penalty_yards",
    "Touchdown": "touchdown",
    "InterceptionThrown": "interception",
    "Fumble": "fumble",
    "Sack": "sack",
    "Safety": "safety",
    "FirstDown": "first_down",
    "PosTeamScore": "team_score",
    "DefTeamScore": "opp_score",
}


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files below ``path`` by their first line. One pass over the
    plain lines; a header and the file names reach the caller, which lists
    the files anyway."""
    first = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at"))
             .filter("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header")))
    out: dict[str, list[str]] = {}
    for row in first.orderBy("file").collect():
        out.setdefault(row["header"], []).append(row["file"])
    return out


def _parsed(text: Column, data_type: T.DataType) -> Column:
    """``text`` as a value of its declared type, null where it does not
    parse. A time without a zone is in UTC."""
    if isinstance(data_type, T.TimestampType):
        zoneless = text.rlike(r"[T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?$")
        text = F.when(zoneless, F.concat(text, F.lit("Z"))).otherwise(text)
    return text.try_cast(data_type)


def read_feed_csv(spark: SparkSession, path: str, headers: dict[str, str] | None = None) -> DataFrame:
    """Read headed play-by-play CSV exports into the plays schema.

    Every field is read as text and bound by the header of its own file, so
    files may differ in their columns and in the order of them. Export headers
    are renamed with ``headers`` (default ``CSV_HEADERS``; headers already
    in the plays schema keep their name), missing-value tokens become nulls
    and each column is cast to its declared type (a value that does not
    parse becomes null). Plays columns that a file lacks are null; extra
    columns are ignored. Quoted text may hold commas, line breaks and doubled
    quotes; backslashes and surrounding blanks are plain characters.
    """
    headers = CSV_HEADERS if headers is None else headers
    parts = []
    for header, files in _files_by_header(spark, path).items():
        raw = (spark.read.option("header", "true").option("inferSchema", "false")
               .option("multiLine", "true").option("lineSep", "\r\n" if header.endswith("\r") else "\n")
               .option("quote", '"').option("escape", '"')
               .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
               .csv(files))
        source: dict[str, str] = {}
        for name in raw.columns:
            source.setdefault(headers.get(name, name), name)
        cols = []
        for f in schemas.PLAYS.fields:
            if f.name in source:
                text = F.col(f"`{source[f.name]}`")
                value = F.when(text.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(text)
                cols.append(_parsed(value, f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        parts.append(raw.select(*cols))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schemas.PLAYS)

"""Readers for the raw inputs: the roster CSV, the play-by-play CSV files and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.schema import PLAY_FILE_SCHEMA, PLAYERS_SCHEMA

# CSV options that keep every byte of a field: Excel-style doubled quotes, no
# trimming, an unquoted empty field is null and a quoted empty field ("") is ''.
# The parser reports an unquoted empty field as its null marker and a quoted one
# as the empty value; with the default marker '' both would turn null, so the
# marker is a control character that text fields never consist of.
CSV_NULL_MARKER = "\u0001"
CSV_TEXT_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL_MARKER,
    "multiLine": "false",
    "mode": "PERMISSIVE",
}

# The season is the year-named directory a play file sits in, e.g. .../2014/part-0.csv
# or .../season=2014/part-0.csv.
SEASON_DIR_PATTERN = r"/(?:season=)?([0-9]{4})/[^/]*$"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_players(spark: SparkSession, path: str) -> DataFrame:
    """The roster CSV: header skipped, last name, first name and id; later fields ignored.

    Fields are kept exactly as written: no trimming, case folding or de-duplication.
    """
    return (
        spark.read.options(**CSV_TEXT_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "true")
        .schema(PLAYERS_SCHEMA)
        .csv(path)
    )


def season_paths(root: str, seasons: list[int], dir_pattern: str = "{season}") -> str:
    """A pattern for the seasons' directories; those that do not exist are passed over."""
    chosen = "{" + ",".join(map(str, seasons)) + "}"
    return f"{root.rstrip('/')}/{dir_pattern.format(season=chosen)}"


def read_plays(
    spark: SparkSession, root: str, seasons: list[int], dir_pattern: str = "{season}"
) -> DataFrame:
    """Headerless 97-field play-by-play CSV files of the chosen seasons, all fields as text.

    Only the chosen seasons' directories are listed, and ``season`` comes from
    the directory name, not from the game id: a game filed under the next
    season's directory counts for that season. A season without a directory has
    no plays; it is an error if none of them has one.
    """
    reader = spark.read.options(**CSV_TEXT_OPTIONS).option("header", "false").schema(PLAY_FILE_SCHEMA)
    return _with_season(reader.csv(season_paths(root, seasons, dir_pattern)))


def stream_plays(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Play files of all seasons' directories under ``root``, as they arrive."""
    reader = spark.readStream.options(**CSV_TEXT_OPTIONS).option("header", "false").schema(PLAY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_season(reader.csv(f"{root.rstrip('/')}/*"))


def _with_season(plays: DataFrame) -> DataFrame:
    season = F.regexp_extract(F.col("_metadata.file_path"), SEASON_DIR_PATTERN, 1).cast("int")
    return plays.select(*PLAY_FILE_SCHEMA.fieldNames(), season.alias("season"))

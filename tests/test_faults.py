"""Odd storage, empty results and failures on the way: nothing may be lost or kept by mistake."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import TABLES
from plateline.plans import batch, messages
from plateline.sources.files import read_plays


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The smallest tables, each stored as a folder of at least three files."""
    out = tmp_path_factory.mktemp("folders")
    for name in TABLES:
        table = spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet"))
        table.repartition(3).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def test_clean_tables_and_absent_seasons(spark, data_root, tmp_path):
    source = str(data_root / "sf0.001")
    for name in TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    plays = spark.read.parquet(f"{source}/plays.parquet")
    players = spark.read.parquet(f"{source}/players.parquet")
    named = players.where(F.concat("first_name", "last_name").isNotNull()).select("player_id").distinct()
    for role in ("batter", "pitcher"):
        plays = plays.join(named.withColumnRenamed("player_id", role), role, "left_semi")
    clean = plays.where("batter_event_flag = 'T' and season < 2015").select(spark.read.parquet(f"{source}/plays.parquet").columns)
    clean.write.mode("overwrite").parquet(str(tmp_path / "plays.parquet"))
    value = "<matchup>AB</matchup><stats>PA </stats>"
    sent = spark.read.parquet(f"{source}/matchup_messages.parquet").dropDuplicates(["msg_offset"]).withColumn("value", F.lit(value))
    sent.write.mode("overwrite").parquet(str(tmp_path / "matchup_messages.parquet"))
    assert batch.build_drop_audit(spark, str(tmp_path)).count() == 0
    assert messages.rejected_messages(spark, str(tmp_path)).count() == 0
    assert batch.write_season_stats(spark, str(tmp_path)).where("season = 2015").count() == 0
    assert batch.write_season_stats(spark, str(tmp_path)).where("season = 2014").count() > 0
    clean.where("season = 2014").drop("season").write.csv(str(tmp_path / "files" / "2014"))
    assert read_plays(spark, str(tmp_path / "files"), [2013, 2014, 2015]).select("season").distinct().count() == 1

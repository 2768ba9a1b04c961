"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant import schemas
from pennant.sources.jdbc import jdbc_scan
from pennant.sources.parts import COPY, stored_parts

# Columns that split a table's JDBC read into ranges; the others are read by one task each.
SPLIT_COLUMNS = {
    "team": "team_id",
    "player": "player_id",
    "matchup": "home_team_id",
    "matchup_scoring_period_team": "team_id",
    "matchup_scoring_period_player": "team_id",
    "player_eligibility": "player_id",
}

# Stored files already checked in this process: (path, modification time) -> True.
_CHECKED: dict[tuple[str, int], bool] = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hadoop_path).getModificationTime())


def read_table(spark: SparkSession, tables_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read table `name` (`<tables_dir>/<name>.parquet`) as its declared schema.

    `tables_dir` may also be the `jdbc:` url of a database that holds the tables, or `copy:` and the
    folder of a copy that `pennant.sources.copies` keeps up to date.

    The stored schema is checked against the declaration once per file version (inferring
    it runs a small job); later reads use the declared schema directly. The declared columns
    are projected and cast in declared order; the projection is lazy, so a query that needs
    two columns still reads only those two from Parquet.
    """
    declared = (schemas.TABLES | schemas.SETTINGS)[name]
    if tables_dir.startswith("jdbc:"):
        if name in SPLIT_COLUMNS:
            return jdbc_scan(spark, tables_dir, name, declared, SPLIT_COLUMNS[name])
        return jdbc_scan(spark, tables_dir, name, declared, column=None)
    if tables_dir.startswith(COPY):
        return stored_parts(spark, tables_dir.removeprefix(COPY), name, declared)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if check:
        key = (path, _modified(spark, path))
        if key not in _CHECKED:
            schemas.check_schema(spark.read.parquet(path).schema, declared, name)
            _CHECKED[key] = True
    df = spark.read.schema(declared).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


class Tables:
    """The inputs of the analyses, each read (and checked) on first use.

    Attributes: team, player, matchup, team_score, player_score, email_list, and the league settings
    league, lineup_slot and eligibility. Reading lazily
    keeps a query from touching tables it does not need. `restrict` narrows the league-keyed
    tables to some leagues, a filter that reaches the Parquet scan.
    """

    _NAMES = {
        "team": "team",
        "player": "player",
        "matchup": "matchup",
        "team_score": "matchup_scoring_period_team",
        "player_score": "matchup_scoring_period_player",
        "email_list": "email_list",
        "league": "league",
        "lineup_slot": "league_lineup_slot",
        "eligibility": "player_eligibility",
    }
    _LEAGUE_KEYED = ("matchup", "team_score", "player_score", "league", "lineup_slot", "eligibility")

    def __init__(self, spark: SparkSession, tables_dir: str, check: bool = True, league_ids=None):
        self._spark = spark
        self._dir = tables_dir
        self._check = check
        self._league_ids = None if league_ids is None else [int(x) for x in league_ids]
        self._loaded: dict[str, DataFrame] = {}

    def __getattr__(self, attr: str) -> DataFrame:
        names = type(self)._NAMES
        if attr not in names:
            raise AttributeError(attr)
        if attr not in self._loaded:
            df = read_table(self._spark, self._dir, names[attr], self._check)
            if self._league_ids is not None and attr in type(self)._LEAGUE_KEYED:
                df = df.where(F.col("league_id").isin(self._league_ids))
            self._loaded[attr] = df
        return self._loaded[attr]

    def restrict(self, league_ids) -> "Tables":
        """The same tables limited to `league_ids` (None keeps all leagues)."""
        if league_ids is None:
            return self
        return Tables(self._spark, self._dir, self._check, league_ids)


def load_tables(spark: SparkSession, tables_dir: str, check: bool = True, league_ids=None) -> Tables:
    """The tables under `tables_dir`, each checked against its declared schema when read."""
    return Tables(spark, tables_dir, check, league_ids)

"""Rating counts and means of items and users, kept up to date from new events alone.

A store holds two tables: each change of a pair's current rating, and the totals of every id after
each day that touched it.  A run looks up only the pairs and ids that its events name, and adds the
difference each event makes.  Applying an event again makes none, so a repeated run counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratekit.functions.columns import is_valid_rating
from ratekit.operators.timeline import DAY
from ratekit.sources.ratings import fits_broadcast

PAIR = ["user_id", "item_id"]
KEY = ["entity", "id"]
TABLES = {
    "pairs": "run int, user_id long, item_id long, latest struct<ts: long, rating: double>",
    "totals": "run int, day date, entity string, id long, n long, total double",
}


def arrival_day() -> Column:
    """The UTC date of ``arrived_at``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / DAY).cast("int"))


def _both(*values: str | Column) -> list:
    """Columns that turn a row into one for its item and one for its user, each with ``values``."""
    item, user = (F.struct(F.lit(k[:-3]).alias("entity"), F.col(k).alias("id")) for k in ("item_id", "user_id"))
    return [F.inline(F.array(item, user)), *values]


def _named(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of a stored table whose key is in ``keys``; it is not shuffled for a small list of keys."""
    keys = keys.distinct()
    return table.join(F.broadcast(keys) if fits_broadcast(keys, 32) else keys, keys.columns, "left_semi")


class RatingTotals:
    """A store of running totals in ``folder``, which all executors must reach.

    Each run adds a folder of its own and counts once its last file is there, so a run that broke off
    leaves the totals as they were.  Runs must follow one another; two at a time would miss each other's events.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def runs(self) -> list[str]:
        """Folders of the finished runs, oldest first."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/run-*/totals/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(str(f.getPath().getParent().getParent()) for f in found or ())

    def _stored(self, name: str) -> DataFrame:
        paths = [f"{run}/{name}" for run in self.runs()]
        reader = self.spark.read.schema(TABLES[name])
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], TABLES[name])

    def _write(self, pairs: DataFrame, totals: DataFrame) -> None:
        done = len(self.runs())
        attempt = self.spark.sql("SELECT uuid()").first()[0]
        for name, table in (("pairs", pairs), ("totals", totals)):  # the totals last: they finish the run
            columns = [c.split()[0] for c in TABLES[name].replace("<ts: long, rating: double>", "").split(", ")]
            table.withColumn("run", F.lit(done)).select(columns).write.parquet(f"{self.folder}/run-{done:06d}-{attempt}/{name}")

    def start(self, history: DataFrame) -> None:
        """Take the totals of a rating history; rows without a valid rating and time don't count."""
        if self.runs():
            raise ValueError(f"{self.folder} holds totals already")
        latest = F.max(F.struct("ts", "rating")).alias("latest")
        pairs = history.where(is_valid_rating("rating", "ts")).groupBy(PAIR).agg(latest).checkpoint()
        totals = pairs.select(*_both("latest")).groupBy(KEY).agg(F.count("*").alias("n"), F.sum("latest.rating").alias("total"))
        self._write(pairs, totals.withColumn("day", F.lit(None).cast("date")))

    def add(self, events: DataFrame) -> None:
        """Count ``events`` (user_id, item_id, rating, ts, arrived_at) by the UTC date of their arrival.

        Usually these are one day's; after a pause, all days since.  The last counted day may be given again, also with
        events that were missing.  Events of days before it are passed over, as later totals rest on those days.
        """
        last = self._stored("totals").agg(F.max("day")).first()[0]
        fresh = events.where(is_valid_rating("rating", "ts")).withColumn("day", arrival_day())
        if last is not None:
            fresh = fresh.where(F.col("day") >= F.lit(last))
        fresh = fresh.groupBy("day", *PAIR).agg(F.max(F.struct("ts", "rating")).alias("best")).checkpoint()

        known = _named(self._stored("pairs"), fresh.select(PAIR)).groupBy(PAIR).agg(F.max("latest").alias("known"))
        earlier = Window.partitionBy(PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        changes = fresh.join(known, PAIR, "left").withColumn("old", F.greatest("known", F.max("best").over(earlier)))
        changes = changes.withColumn("latest", F.greatest("best", "old")).checkpoint()

        gain = F.col("latest.rating") - F.coalesce("old.rating", F.lit(0.0))
        moved = changes.select(*_both("day", F.col("old").isNull().cast("long").alias("n"), gain.alias("total")))
        moved = moved.groupBy("day", *KEY).agg(F.sum("n").alias("n"), F.sum("total").alias("total")).checkpoint()
        newest = F.max_by(F.struct("n", "total"), F.struct("run", "day")).alias("held")
        held = _named(self._stored("totals"), moved.select(KEY)).groupBy(KEY).agg(newest)
        so_far = Window.partitionBy(KEY).orderBy("day")
        sums = {c: F.coalesce(f"held.{c}", F.lit(0)) + F.sum(c).over(so_far) for c in ("n", "total")}
        self._write(changes.where("old IS NULL OR latest > old"), moved.join(held, KEY, "left").withColumns(sums))

    def by_day(self) -> DataFrame:
        """``(day, entity, id, n, avg_rating)`` after each day, for the ids that it touched."""
        newest = F.max_by(F.struct("n", "total"), "run").alias("last")
        rows = self._stored("totals").where("day IS NOT NULL").groupBy("day", *KEY).agg(newest)
        return rows.select("day", *KEY, "last.n", (F.col("last.total") / F.col("last.n")).alias("avg_rating"))

"""Shared, materialized tables of one input folder.

A ``RatingStudy`` reads the three stored tables once and materializes, on
first use, the tables every report is built from: the item table, the enriched
ratings, the train and holdout split, and the fitted models.  Each is written
as Parquet below the session's shared checkpoint folder (or reliably
checkpointed, for effect tables), so later steps read compact files instead of
re-running a deep lineage, and a lost executor never loses them.  Studies are
kept per session and input folder, so reports over the same input share one
split and one set of fits.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.operators.effects import FACTORS, EffectsModel, fit_effects, table_bytes
from ratekit.operators.split import QUARTILE_PROBS, draw_from_staged, exact_quantiles, stage_for_split
from ratekit.session import lookup_limit, new_work_dir, spread
from ratekit.sources import catalog as catalog_src
from ratekit.sources import feed as feed_src
from ratekit.sources import ratings as ratings_src
from ratekit.sources.ratings import ENRICHED_COLUMNS
from ratekit.sources.tables import read_catalog_lines, read_feed, read_ratings, table_state

COARSE_GRID = tuple(float(x) for x in range(0, 11))
FINE_STEPS = 40
FINE_DENOMINATOR = 20
#: Ratings of one part of a table stored by key: what a task can sort in memory.
PART_ROWS = 2_000_000
#: How tables are stored.  Titles repeat in millions of rows: Parquet's own limit of 1 MB ends their dictionary at some
#: 40,000 titles, and each later row would hold its title in full.
STORAGE = {"compression": "zstd", "parquet.dictionary.page.size": str(16 << 20)}

_STUDIES: dict[tuple[str, str], "RatingStudy"] = {}


def run_name() -> str:
    """A folder name for one run: its start in UTC and a random part."""
    return f"run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def fine_grid(center: float) -> tuple[float, ...]:
    """The 41 penalties ``(20 * (center - 1) + i) / 20`` for ``i = 0..40``."""
    start = round(FINE_DENOMINATOR * (center - 1))
    return tuple((start + i) / FINE_DENOMINATOR for i in range(FINE_STEPS + 1))


def arg_min(curve: DataFrame) -> tuple[float | None, float | None]:
    """``(lam, rmse)`` with the smallest finite rmse; ties go to the smallest lam."""
    best = (
        curve.where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
        .orderBy("rmse", "lam")
        .limit(1)
        .collect()
    )
    return (best[0]["lam"], best[0]["rmse"]) if best else (None, None)


class RatingStudy:
    """Materialized split, features and models over one folder of tables."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        seed: int = 1,
        share: Fraction = Fraction(1, 10),
        work_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.seed = seed
        self.share = share
        # Each study writes to a folder of its own, so runs into one place never collide;
        # the names sort by time, the latest run last.
        self._work_dir = work_dir and f"{work_dir.rstrip('/')}/{run_name()}"
        self._memo: dict = {}
        self.state: tuple | None = None  # of the stored tables when the study began

    # ------------------------------------------------------------ plumbing
    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "RatingStudy":
        key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
        study = _STUDIES.get(key)
        state = table_state(spark, data_dir)
        if study is None or study.spark is not spark or study.state != state:
            study = cls(spark, data_dir)
            study.state = state
            _STUDIES[key] = study
        return study

    @property
    def work_dir(self) -> str:
        if self._work_dir is None:
            self._work_dir = new_work_dir(self.spark, "rating-study")
        return self._work_dir

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the Parquet table ``name`` of this study and read it back."""
        df.write.options(**STORAGE).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))  # an empty table may have no file to take it from

    def write_by(self, name: str, df: DataFrame, key: str, n_rows: int) -> DataFrame:
        """Like :meth:`write`, in parts by ``key``: grouping by it or joining on it shuffles no row again."""
        parts = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // PART_ROWS))
        table = f"{name}_{uuid.uuid4().hex}"  # only tables with a name can be stored in such parts
        with self._unsorted_writes():
            df.repartition(parts, key).write.options(**STORAGE).bucketBy(parts, key).option("path", self.path(name)).saveAsTable(table)
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")  # the name goes, the files stay

    @contextmanager
    def _unsorted_writes(self) -> Iterator[None]:
        """Tasks write their parts side by side; by default each would first sort its rows by part, and spill."""
        writers = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(writers, "0")
        self.spark.conf.set(writers, "2")
        try:
            yield
        finally:
            self.spark.conf.set(writers, before)

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # ---------------------------------------------------------------- input
    @property
    def ratings(self) -> DataFrame:
        return read_ratings(self.spark, self.data_dir)

    @property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir)

    @property
    def catalog_lines(self) -> DataFrame:
        return read_catalog_lines(self.spark, self.data_dir)

    @property
    def items(self) -> DataFrame:
        """The parsed item table, written once."""
        return self._once("items", lambda: self.write("items", catalog_src.parse_catalog(self.catalog_lines)))

    @property
    def catalog_rejects(self) -> DataFrame:
        """Quarantined catalogue lines, written once."""
        return self._once(
            "catalog_rejects",
            lambda: self.write("catalog_rejects", catalog_src.catalog_rejects(self.catalog_lines)),
        )

    @property
    def staged(self) -> DataFrame:
        """Valid ratings with title and genres, plus the split's ``stratum``
        and the start of the ordering hash, written once.

        The quartile cut points come from the valid ratings alone (enrichment
        is a left join on a unique key, so it keeps every rating), and the
        enriched rows are written together with their draw columns: one write
        serves the enriched table and every pass of the split.
        """
        def build():
            cuts = exact_quantiles(ratings_src.valid_ratings(self.ratings), "rating", QUARTILE_PROBS)
            rows = ratings_src.enrich_ratings(spread(self.ratings, "user_id", "item_id", "ts"), self.items)
            staged = stage_for_split(rows, "rating", cuts, self.seed, ("user_id", "item_id", "ts"))
            return self.write("enriched", staged), cuts

        return self._once("staged", build)[0]

    @property
    def enriched(self) -> DataFrame:
        """Valid ratings with title and genres (the written enriched table)."""
        return self.staged.select(*ENRICHED_COLUMNS)

    # ---------------------------------------------------------------- split
    def _split(self) -> dict:
        """Draw the split and write it once, partitioned by ``split``, so the
        train and holdout tables are partition-pruned reads of the same files."""
        staged = self.staged
        cuts = self._memo["staged"][1]
        labelled, cutoffs = draw_from_staged(staged, ENRICHED_COLUMNS, self.seed, self.share)
        path = self.path("split")
        labelled = labelled.select(*ENRICHED_COLUMNS, "stratum", "candidate", "covered", "split")
        with self._unsorted_writes():
            labelled.write.options(**STORAGE).partitionBy("split").parquet(path)
        labelled = self.spark.read.schema(labelled.schema).parquet(path)
        train = labelled.where(F.col("split") == "train").select(*ENRICHED_COLUMNS)
        holdout = labelled.where(F.col("split") == "holdout").select(*ENRICHED_COLUMNS)
        return {"labelled": labelled, "train": train, "holdout": holdout, "cutoffs": cutoffs, "cuts": cuts}

    @property
    def split(self) -> dict:
        return self._once("split", self._split)

    @property
    def labelled(self) -> DataFrame:
        return self.split["labelled"]

    @property
    def train(self) -> DataFrame:
        return self.split["train"]

    @property
    def holdout(self) -> DataFrame:
        return self.split["holdout"]

    @property
    def train_features(self) -> DataFrame:
        return ratings_src.with_time_columns(self.train)

    @property
    def holdout_features(self) -> DataFrame:
        return ratings_src.with_time_columns(self.holdout)

    # --------------------------------------------------------------- models
    def rows_to_fit(self, penalties: int) -> DataFrame:
        """Training rows for a fit of so many penalties at once.

        Where the users' effects are too large to be broadcast, every step of every fit would shuffle all
        ratings by user.  They are then stored by user, once for all fits.
        """
        n_rows, users = self._once(
            "train_size", lambda: self.train.agg(F.count(F.lit(1)), F.approx_count_distinct("user_id")).first()
        )
        if users * table_bytes(penalties) <= lookup_limit(self.spark):
            return self.train_features
        rows = self.train_features.select(*FACTORS, "rating")
        return self._once("train_by_user", lambda: self.write_by("train_by_user", rows, "user_id", n_rows))

    def model(self, lams=(0.0,), factors=FACTORS, fit_on: str = "train", mu: float | None = None) -> EffectsModel:
        """A fitted (memoized) effects model; ``fit_on`` is 'train' or 'holdout'."""
        key = ("model", tuple(float(x) for x in lams), tuple(factors), fit_on, mu)

        def build():
            rows = self.rows_to_fit(len(lams)) if fit_on == "train" else self.holdout_features
            return fit_effects(rows, factors, lams, mu=mu)

        return self._once(key, build)

    @property
    def mu(self) -> float:
        return self.model().mu

    def coarse_curve(self, on: str = "train") -> DataFrame:
        """Error of the four-effect model over the coarse grid (training or holdout)."""
        def build():
            model = self.model(COARSE_GRID)
            df = model.rmse_grid(None if on == "train" else self.holdout_features)
            return self.write(f"coarse_curve_{on}", df)

        return self._once(("coarse", on), build)

    def fine_curve(self, on: str = "train") -> DataFrame:
        def build():
            center = self.coarse_choice(on)[0]
            if center is None:
                return self.spark.createDataFrame([], "lam double, rmse double")
            model = self.model(fine_grid(center))
            df = model.rmse_grid(None if on == "train" else self.holdout_features)
            return self.write(f"fine_curve_{on}", df)

        return self._once(("fine", on), build)

    def coarse_choice(self, on: str = "train") -> tuple[float | None, float | None]:
        return self._once(("coarse_best", on), lambda: arg_min(self.coarse_curve(on)))

    def best_lambda(self, on: str = "train") -> dict:
        """Penalty chosen coarse then fine, by training (default) or holdout error.

        Only the two winners reach the driver; the curves stay in Spark."""
        def build():
            lam_coarse, coarse_rmse = self.coarse_choice(on)
            if lam_coarse is None:
                return {"lam_coarse": None, "coarse_rmse": None, "lam_fine": None, "fine_rmse": None}
            lam_fine, fine_rmse = arg_min(self.fine_curve(on))
            return {"lam_coarse": lam_coarse, "coarse_rmse": coarse_rmse,
                    "lam_fine": lam_fine, "fine_rmse": fine_rmse}

        return self._once(("best", on), build)

    def tuned_model(self, fit_on: str = "train") -> EffectsModel:
        """The four-effect model at the tuned penalty; fitted on train, or refitted
        on the holdout around the training mean."""
        best = self.best_lambda("train")
        lam = best["lam_fine"]
        if lam is None:  # nothing to tune on
            return self.model(fit_on=fit_on)
        if fit_on == "train":
            grid = fine_grid(best["lam_coarse"])
            return self.model(grid).at(grid.index(lam))
        return self.model((lam,), fit_on="holdout", mu=self.mu)

    def refit(self, name: str, rows: DataFrame) -> EffectsModel:
        """The four effects at the tuned penalty, fitted on all of ``rows``."""
        lam = self.best_lambda("train")["lam_fine"] or 0.0
        return self._once(("refit", name), lambda: fit_effects(ratings_src.with_time_columns(rows), FACTORS, (lam,)))

    # ----------------------------------------------------------------- feed
    @property
    def feed_events(self) -> DataFrame:
        """Distinct feed events at first arrival, written once."""
        return self._once("feed_events", lambda: self.write("feed_events", feed_src.dedup_events(self.feed)))

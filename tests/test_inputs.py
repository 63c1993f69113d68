"""Changed, foldered and oddly written inputs."""

import pyarrow.parquet as pq

from ratekit.operators.effects import fit_effects
from ratekit.plans import history_reports
from ratekit.plans.study import RatingStudy
from ratekit.sources.catalog import catalog_fields
from ratekit.sources.ratings import import_ratings


def copy_tables(spark, small_dir, target, parts=1):
    for name in ("ratings", "rating_feed", "catalog_lines"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(parts).write.parquet(f"{target}/{name}.parquet")


def test_replaced_table_gives_new_rows(spark, small_dir, tmp_path):
    copy_tables(spark, small_dir, tmp_path)
    before = history_reports.enrich_ratings(spark, str(tmp_path)).count()
    spark.read.parquet(f"{small_dir}/ratings.parquet").limit(1000).write.mode("overwrite").parquet(f"{tmp_path}/ratings.parquet")
    assert history_reports.enrich_ratings(spark, str(tmp_path)).count() == 1000 < before


def test_item_ids_written_as_numbers(spark):
    ids = {"12": 12, "12.0": 12, "12.": 12, "1e3": 1000, "-4": -4, "9007199254740993": 9007199254740993, "1.5": None, "#3": None, "": None, "1e30": None, ".": None}
    lines = spark.createDataFrame([(f"{i}::Title {k}::Drama",) for k, i in enumerate(ids)], "line string")
    got = {r.title: r.item_id for r in catalog_fields(lines).collect()}
    assert [got[f"Title {k}"] for k in range(len(ids))] == list(ids.values())


def test_penalty_without_effects_is_null_alone(spark):
    rows = spark.createDataFrame([(1, 4.0), (2, 3.0), (2, 5.0)], "item_id long, rating double")
    model = fit_effects(rows, ["item_id"], [-1.0, 0.0, 0.5])
    got = {r.lam: r.rmse for r in model.rmse_grid(rows).collect()}
    assert got[-1.0] is None and got[0.0] is not None and got[0.5] is not None


def test_raw_text_files_give_back_their_rows(spark, tmp_path):
    rows = [(1, 10, 3.5, 7), (1, 10, 3.5, 7), (2, 11, None, None), (2**40, 12, 99.0, -5), (None, None, 1e-7, 0)]  # made up
    fields = [["" if v is None else str(v) for v in row] for row in rows]
    (tmp_path / "ratings.dat").write_text("".join("::".join(f) + "\n" for f in fields))
    (tmp_path / "movies.dat").write_text("10::Ten, \"quoted\"::Drama\r11::Eleven::\r\nnoise\n")
    got = import_ratings(spark, f"{tmp_path}/ratings.dat", f"{tmp_path}/movies.dat").collect()
    names = {10: ('Ten, "quoted"', "Drama"), 11: ("Eleven", "")}
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((*r, *names.get(r[1], (None, None)))) for r in rows)


def test_runs_into_one_folder_keep_their_results(spark, small_dir, tmp_path):
    runs = [RatingStudy(spark, small_dir, work_dir=str(tmp_path)) for _ in range(2)]
    first, second = (run.items.orderBy("item_id").collect() for run in runs)
    assert first == second and len(list(tmp_path.iterdir())) == 2


def test_many_titles_are_stored_once_each(spark, small_dir, tmp_path):
    titles = spark.range(0, 240_000, 1, 1).selectExpr("concat('A title of many letters ', id % if(id % 2 = 0, 1000, 120000)) AS title")
    study = RatingStudy(spark, small_dir, work_dir=str(tmp_path))
    assert study.write("titles", titles).distinct().count() == 60_500
    (part,) = tmp_path.glob("*/titles/*.parquet")
    assert "PLAIN" not in pq.ParquetFile(part).metadata.row_group(0).column(0).encodings

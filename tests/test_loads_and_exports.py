"""Incremental loading, exports that read back unchanged, validation that keeps every row."""

from __future__ import annotations

import gzip

import pytest

from tests.compare import assert_same_rows
from tests.edge_archive import write_raw_archive
from wxarchive.operators import observations as obs
from wxarchive.plans import queries
from wxarchive.schemas import DAILY_SCHEMA
from wxarchive.sources import exports
from wxarchive.sources.archive import open_archive
from wxarchive.sources.daily import load_daily
from wxarchive.sources.incremental import incremental_load, load_year, loaded_years, read_loaded


@pytest.fixture(scope="module")
def arc(spark, tables_root):
    return open_archive(spark, f"{tables_root}/sf0.001")


def test_incremental_load_reload_and_resume(spark, arc, tmp_path):
    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    years = [1995, 1996, 1997]
    incremental_load(arc, table, progress, years=years[:2])
    assert loaded_years(spark, progress) == {1995, 1996}
    # A stop after writing 1997 but before recording it: the unrecorded load is ignored and the
    # resumed load writes 1997 once more, without copies.
    load_year(arc, table, 1997)
    assert read_loaded(spark, table, progress).count() == load_daily(arc, years=years[:2]).count()
    final = incremental_load(arc, table, progress, years=years)
    assert_same_rows(final.collect(), load_daily(arc, years=years).collect(), "resumed")
    # Reloading a year replaces its rows and leaves the others alone; nothing is deleted.
    before = sorted(p.name for p in (tmp_path / "table" / "file_year=1996").iterdir())
    again = incremental_load(arc, table, progress, years=[1996], reload=True)
    assert_same_rows(again.collect(), load_daily(arc, years=years).collect(), "reloaded")
    after = sorted(p.name for p in (tmp_path / "table" / "file_year=1996").iterdir())
    assert set(before) < set(after)


def test_catalog_round_trip(spark, arc, tmp_path):
    built = arc.catalog()
    path = exports.write_csv(built, str(tmp_path / "catalog"))
    assert_same_rows(exports.read_catalog(spark, path).collect(), built.collect(), "catalog")
    with pytest.raises(Exception):
        exports.write_csv(built, path)


def test_published_export_replaces_without_deleting(spark, arc, tmp_path):
    daily = load_daily(arc)
    root = str(tmp_path / "rain")
    first = exports.publish_csv(obs.rainfall_by_country_year(daily).limit(3), root, single_file=True)
    second = exports.publish_csv(obs.rainfall_by_country_year(daily), root, single_file=True)
    assert first < second
    versions = sorted(p.name for p in (tmp_path / "rain").iterdir() if p.name != "_log")
    assert len(versions) == 2
    parts = [p for p in (tmp_path / "rain" / versions[1]).iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    back = exports.read_published_csv(spark, root, queries.RAINFALL_SCHEMA)
    assert_same_rows(back.collect(), obs.rainfall_by_country_year(daily).collect(), "rainfall")
    # A newer version without rows replaces the older ones as well, also for a plain read of its folder.
    exports.publish_csv(obs.rainfall_by_country_year(daily).limit(0), root)
    assert exports.read_published_csv(spark, root, queries.RAINFALL_SCHEMA).count() == 0
    assert spark.read.option("header", "true").csv(exports.published_path(spark, root)).count() == 0


def test_exports_keep_every_text(spark, tmp_path):
    """Texts made up to be hard on CSV files."""
    texts = ["a", "", " ", None, " x ", "\tx", 'say "x"', '"', '""', "a,b", "a\nb", "a\r\nb", "a\rb", "\\", 'x\\"y', "\\N", "null", "#1", "é"]
    rows = [(i, text, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "n int, first string, last string")
    for header in (False, True):
        path = exports.write_csv(df, str(tmp_path / f"texts-{header}"), header=header, order_by=["n"])
        assert sorted(map(tuple, exports.read_csv(spark, path, df.schema, header=header).collect())) == rows
        assert exports.export_row_count(spark, path, header=header).first()["num_rows"] == len(rows)


def test_second_run_replaces_the_first_for_plain_readers(spark, arc, tables_root, tmp_path):
    output = str(tmp_path / "rain")
    queries.rainfall_by_country_year(spark, f"{tables_root}/odd", output=output, table="rain_report")
    started = spark.table("rain_report")
    before = started.collect()
    result = queries.rainfall_by_country_year(spark, arc.root, output=output, table="rain_report")
    plain = spark.sql("select * from rain_report")
    assert plain.schema == queries.RAINFALL_SCHEMA
    assert_same_rows(plain.collect(), result.collect(), "second run")
    assert_same_rows(started.collect(), before, "a reader that started before")
    assert len(before) != plain.count()


def test_tables_of_others_stay_as_they_are(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    spark.catalog.createTable("somebodys_table", str(tmp_path / "own"), source="parquet")
    with pytest.raises(ValueError, match="not a published result"):
        exports.publish_csv(spark.range(5), str(tmp_path / "export"), table="somebodys_table")
    assert spark.table("somebodys_table").count() == 3


def test_load_takes_only_changed_files(spark, tmp_path):
    root = write_raw_archive(str(tmp_path / "raw"))
    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")

    def load():
        return incremental_load(open_archive(spark, root, fmt="text"), table, progress, name="loaded_days").count()

    assert load() == load() == 12
    assert spark.read.parquet(progress).count() == 2
    with gzip.open(f"{root}/daily/2016.csv.gz", "wt") as f:
        f.write("NZM00000001,20160101,TMAX,225,,,S,\n")
    assert load() == 9
    assert sorted(r["file_year"] for r in spark.read.parquet(progress).collect()) == [2016, 2016, 2017]
    # A plain read of the table sees each year once.
    assert spark.table("loaded_days").groupBy("file_year").count().sort("file_year").collect() == [(2016, 1), (2017, 8)]
    assert_same_rows(spark.table("loaded_days").collect(), read_loaded(spark, table, progress).collect(), "table")


def test_dataset_sizes_count_empty_files(spark, arc, tmp_path):
    for name in ("stations", "inventory", "countries", "states"):
        arc.lines(name).limit(0).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    arc.daily.limit(5).coalesce(1).write.parquet(str(tmp_path / "daily.parquet"))
    sizes = {r["dataset"]: r for r in queries.dataset_size_profile(spark, str(tmp_path)).collect()}
    for name, row in sizes.items():
        stored = [p.stat().st_size for p in (tmp_path / f"{name}.parquet").glob("*.parquet")]
        assert (row["num_rows"], row["num_files"], row["num_bytes"]) == (5 if name == "daily" else 0, len(stored), sum(stored))
    assert len(sizes) == 5 and sum(r["share_of_bytes"] for r in sizes.values()) == pytest.approx(1)


def test_sorted_export_reads_back_in_order(spark, arc, tmp_path):
    path = str(tmp_path / "series")
    series = queries.country_temperature_series(spark, arc.root, "NZ", output=path)
    rows = spark.read.schema(DAILY_SCHEMA).option("dateFormat", "yyyyMMdd").csv(path).collect()
    keys = [(r["id"], r["obs_date"] is None, r["obs_date"] or 0, r["element"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], str(k[2]), k[3]))
    assert series.count() == obs.country_series(load_daily(arc), "NZ").count()


def test_export_reconciliation(spark, arc, tmp_path):
    row = queries.export_reconciliation(spark, arc.root, "NZ", output=str(tmp_path / "nz")).first()
    assert row["matches"] and row["source_rows"] == row["export_rows"] > 0


def test_storage_profile(spark, arc, tmp_path):
    from wxarchive.sources.archive import storage_profile

    per_file = storage_profile(arc.daily).collect()
    whole = storage_profile(arc.daily, by="dataset").first()
    assert sum(r["num_rows"] for r in per_file) == whole["num_rows"] == arc.daily.count()
    assert abs(sum(r["share_of_bytes"] for r in per_file) - 1.0) < 1e-9
    assert whole["num_files"] == len(per_file)


def test_archive_batch_on_raw_layout(spark, tmp_path):
    from wxarchive.plans.batch import run_archive_batch

    root = write_raw_archive(str(tmp_path / "raw"))
    result = run_archive_batch(spark, root, output=str(tmp_path / "out"), fmt="text")
    rows = {r["output"]: r["num_rows"] for r in result.collect()}
    assert rows == {
        "catalog": 7,
        "country_counts": 4,
        "state_counts": 2,
        "pair_distances": 6,
        "temperature_series": 4,
        "daily_means": 9,
        "rainfall": 3,
    }

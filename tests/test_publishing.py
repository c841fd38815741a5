"""Published tables: declared columns, ways of writing, SQL names, old versions, merges; rows are made up."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import quality, refresh
from marquee.sources import catalog
from marquee.sources.publish import APPEND, CREATE, Warehouse
from marquee.sources.tables import KeyedTable


def publish(spark, warehouse, df, tag, **options):
    warehouse.write_version(df, "t", tag, **options)
    warehouse.commit(spark, tag)
    return sorted(map(tuple, warehouse.current(spark, "t").collect()))


def test_other_columns_stop_a_write(spark, scratch):
    warehouse = Warehouse(scratch, {"t": "a int, b string"})
    assert publish(spark, warehouse, spark.sql("SELECT 'x' AS b, 1 AS a"), "one") == [(1, "x")]
    for wrong in ("SELECT 1L AS a, 'x' AS b", "SELECT 1 AS a", "SELECT 1 AS a, 'x' AS b, 2 AS c"):
        with pytest.raises(TypeError, match="declared"):
            publish(spark, warehouse, spark.sql(wrong), "two")
    assert warehouse.current(spark, "t").collect() == [(1, "x")]


def test_a_column_added_later_is_null_in_older_rows(spark, scratch):
    publish(spark, Warehouse(scratch, {"t": "a int"}), spark.sql("SELECT 1 AS a"), "one")
    warehouse = Warehouse(scratch, {"t": "a int, b string"})
    assert warehouse.current(spark, "t").collect() == [(1, None)]
    warehouse.write_version(spark.sql("SELECT 2 AS a, 'x' AS b"), "t", "two", mode=APPEND)
    warehouse.commit(spark, "two")
    assert sorted(map(tuple, warehouse.current(spark, "t").collect())) == [(1, None), (2, "x")]


def test_only_one_run_creates_a_table(spark, scratch):
    one, two = (Warehouse(scratch, {}) for _ in range(2))
    for warehouse, tag in ((one, "one"), (two, "two")):  # both see no table yet
        warehouse.write_version(spark.range(1), "t", tag, mode=CREATE)
    one.commit(spark, "one")
    with pytest.raises(FileExistsError):
        two.commit(spark, "two")
    with pytest.raises(FileExistsError):
        two.write_version(spark.range(1), "t", "three", mode=CREATE)
    assert one.current(spark, "t").count() == 1


def test_rows_added_to_a_replaced_version_are_not_lost_silently(spark, scratch):
    warehouse = Warehouse(scratch, {})
    assert publish(spark, warehouse, spark.range(1), "one") == [(0,)]
    assert publish(spark, warehouse, spark.range(1, 3), "two", mode=APPEND) == [(0,), (1,), (2,)]
    late = Warehouse(scratch, {})
    late.write_version(spark.range(5, 6), "t", "late", mode=APPEND)
    assert publish(spark, warehouse, spark.range(3, 4), "three") == [(3,)]
    with pytest.raises(RuntimeError, match="replaced"):
        late.commit(spark, "late")


def test_superseded_versions_are_named_after_a_while(spark, scratch):
    warehouse = Warehouse(scratch, {})
    publish(spark, warehouse, spark.range(1), "one")
    publish(spark, warehouse, spark.range(2), "more", mode=APPEND)
    reader = warehouse.current(spark, "t")
    publish(spark, warehouse, spark.range(3), "two")
    assert warehouse.superseded(spark).count() == 0 and reader.count() == 3
    old = {r.path.rpartition("=")[2] for r in warehouse.superseded(spark, timedelta(0)).collect()}
    assert old == {"one", "more"}


def test_a_report_file_holds_a_range_of_years(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    report = spark.range(2_000).select(
        F.lit("m").alias("movie_name"), F.lit(1).cast("decimal(3,1)").alias("max_rating"), (F.col("id") * 7919 % 100 + 1900).cast("int").alias("year")
    )
    stored = refresh.publish_table(spark, report, "best_rated_by_year", Warehouse(scratch))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = stored.groupBy(F.input_file_name()).agg(F.min("year").alias("low"), F.max("year").alias("high")).orderBy("low").collect()
    assert len(files) > 3 and all(a.high < b.low for a, b in zip(files, files[1:]))
    assert jobs.best_rated_in_years(spark, "unused", 1910, 1919, scratch).count() == 200


def test_standing_questions_in_sql(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.01"
    spark.sql("CREATE DATABASE IF NOT EXISTS films")
    for _ in range(2):  # a second run moves the names to new rows
        columns = jobs.publish_sql_tables(spark, source, scratch, "films").collect()
    assert len(columns) == 51 and {r.column_type for r in columns if r.column_name == "rating"} == {"decimal(3,1)"}
    assert spark.table("films.load_ratings").count() == jobs.load_ratings(spark, source).count()
    best = spark.sql(
        "SELECT genre, avg_popular FROM films.genre_popularity_by_year WHERE year = 2017 ORDER BY avg_popular DESC LIMIT 1"
    ).first()
    stored = jobs.top_genre_of_year(spark, source, warehouse_dir=scratch).first()
    assert tuple(best) == (stored.genre, stored.avg_popular) == tuple(jobs.top_genre_of_year(spark, source).select("genre", "avg_popular").first())
    years = spark.sql("SELECT movie_name, max_rating, year FROM films.best_rated_by_year WHERE year BETWEEN 1980 AND 1989")
    assert sorted(map(tuple, years.collect()), key=str) == sorted(map(tuple, jobs.best_rated_in_years(spark, source, 1980, 1989).collect()), key=str)
    revenue = spark.sql(
        "SELECT directors, horror_movie_name, sum(horror_revenue) AS total FROM films.director_genre_flags "
        "WHERE horror AND NOT scifi GROUP BY ALL HAVING total != 0 ORDER BY total DESC LIMIT 1"
    ).collect()
    assert [tuple(r) for r in revenue] == [tuple(r) for r in jobs.top_horror_directors_by_revenue(spark, source, 1).collect()]


def test_sql_names_cover_added_rows(spark, scratch):
    warehouse = Warehouse(scratch, {"t": "id bigint"})
    spark.sql("CREATE DATABASE IF NOT EXISTS added")
    for tag, mode in (("one", "replace"), ("two", APPEND)):
        publish(spark, warehouse, spark.range(2), tag, mode=mode)
        catalog.offer(spark, warehouse, "t", "added")
    assert spark.table("added.t").count() == 4
    spark.sql(f"CREATE DATABASE IF NOT EXISTS owned LOCATION '{scratch}/owned'")
    spark.range(3).write.mode("overwrite").saveAsTable("owned.t")
    with pytest.raises(FileExistsError):
        catalog.offer(spark, warehouse, "t", "owned")
    assert spark.table("owned.t").count() == 3


def test_an_upsert_during_a_merge_still_counts(spark, scratch):
    def greatest(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    table = KeyedTable(scratch, greatest)
    table.upsert(spark.createDataFrame([(1, 1), (2, 1)], "k int, v int"))
    # written before the merge starts, published after it
    slow = Warehouse(scratch)
    slow.write_version(spark.createDataFrame([(2, 9), (3, 3)], "k int, v int"), "changes", "slow")
    table.merge_changes(spark)
    slow.commit(spark, "slow")
    table.merge_changes(spark)
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, 1), (2, 9), (3, 3)]
    assert len(table.folders(spark)) == 1


def test_differences_between_copies(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, None)]
    source = spark.createDataFrame(rows, "a int, b string")
    copy = spark.createDataFrame([(1, "a"), (2, None), (3, "d"), (None, None)], "a int, b string")
    for buckets in (1, 1 << 16):
        found = sorted(map(tuple, quality.find_differences(source, copy, buckets).collect()))
        assert found == [(1, "a", 2, 1), (3, "c", 1, 0), (3, "d", 0, 1)]
    assert quality.find_differences(source, source).count() == 0


def test_a_strict_load_stops_only_tables_with_bad_cells(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.01"
    jobs.load_credits(spark, source, scratch)
    before = Warehouse(scratch).current(spark, "load_credits").count()
    found = {r.table_name: r for r in jobs.load_tables_strict(spark, source, scratch).collect()}
    failed = {r.table_name for r in jobs.nested_parse_failures(spark, source).where("failed_cells > 0").collect()}
    assert {n for n, r in found.items() if not r.published} >= failed and found["load_ratings"].published
    assert found["load_credits"].row_count == before

"""Latest-copy merging, the repeat report, bucketed upserts and staging."""

import os

import pytest
from pyspark.sql import functions as F

from commentlab.operators import latest_table, recrawls
from commentlab.plans import corpus, ingest
from commentlab.session import delete_path, file_state, is_complete, write_small_file
from commentlab.sources import raw, staging


def test_latest_copy_with_a_hot_key(spark):
    # Made-up crawl rows: one id with two thousand copies.
    rows = [("hot", t, f"v{t}") for t in range(2000)] + [("hot", 1999, "v1999"), ("cold", 5, None), ("cold", 3, "x")]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, body string").repartition(8)
    got = {r["id"]: (r["retrieved_on"], r["body"]) for r in recrawls.latest_copy(df).collect()}
    assert got == {"hot": (1999, "v1999"), "cold": (5, None)}


def test_repeat_report(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("b", 1, "x"), ("b", 2, None), ("c", 1, None), ("c", 2, None), ("d", 1, "q")]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, body string")
    got = {r["id"]: (r["lines"], r["crawls"], r["exact_repeats"], r["body_changed"]) for r in recrawls.repeat_report(df).collect()}
    assert got == {"a": (2, 1, 1, False), "b": (2, 2, 0, True), "c": (2, 2, 0, False)}


def test_upsert_is_idempotent_and_never_goes_back(spark, scratch):
    schema = "id string, retrieved_on long, body string"
    table = f"{scratch}/latest"
    part = latest_table.key_hash("id", 4)
    latest_table.create_latest_table(spark.createDataFrame([("a", 5, "new"), ("b", 1, "b1")], schema), table, partition=part)
    batch = spark.createDataFrame([("a", 3, "old"), ("b", 2, "b2"), ("b", 2, "b2"), ("c", 1, "c1"), ("c", 4, "c4")], schema)
    latest_table.upsert_latest(spark, table, batch, partition=part)
    first = sorted(tuple(r) for r in latest_table.read_latest_table(spark, table).collect())
    latest_table.upsert_latest(spark, table, batch, partition=part)
    second = sorted(tuple(r) for r in latest_table.read_latest_table(spark, table).collect())
    assert first == second == [("a", 5, "new"), ("b", 2, "b2"), ("c", 4, "c4")]


def test_sink_refuses_an_existing_path(spark, scratch):
    path = f"{scratch}/sink"
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert staging.sink_parquet(df, path).count() == 1
    with pytest.raises(staging.PathExistsError):
        staging.sink_parquet(df.union(df), path)
    assert spark.read.parquet(path).count() == 1
    assert staging.sink_parquet(df.union(df).union(df), path, overwrite=True).count() == 3


def test_stage_reuses_complete_and_rebuilds_partial(spark, scratch):
    path = f"{scratch}/staged"
    calls = []

    def build():
        calls.append(1)
        return spark.range(10).withColumn("x", F.col("id") * 2)

    assert staging.stage(spark, path, build).count() == 10
    assert staging.stage(spark, path, build).count() == 10
    assert len(calls) == 1
    delete_path(spark, f"{path}/_SUCCESS")
    assert not is_complete(spark, path)
    assert staging.stage(spark, path, build).count() == 10
    assert len(calls) == 2 and is_complete(spark, path)


def test_stage_rebuilds_when_upstream_is_newer(spark, scratch):
    up, down = f"{scratch}/up", f"{scratch}/down"
    staging.stage(spark, up, lambda: spark.range(3))
    staging.stage(spark, down, lambda: spark.read.parquet(up))
    import time

    time.sleep(1.1)
    staging.stage(spark, up, lambda: spark.range(5), refresh=True)
    assert staging.stage(spark, down, lambda: spark.read.parquet(up), upstream=[up]).count() == 5


def test_id_range_partitions_keep_copies_together(spark, scratch):
    schema = "id string, retrieved_on long, body string"
    table = f"{scratch}/by-range"
    older = spark.createDataFrame([("80000aa", 1, "x"), ("80001bb", 1, "y"), ("9zzzzzzz", 1, "long id")], schema)
    latest_table.create_latest_table(older, table)
    batch = spark.createDataFrame([("80000aa", 2, "x2"), ("81000cc", 1, "z"), ("80001bb", 0, "stale")], schema)
    latest_table.upsert_latest(spark, table, batch)
    got = sorted(tuple(r) for r in latest_table.read_latest_table(spark, table).collect())
    assert got == [("80000aa", 2, "x2"), ("80001bb", 1, "y"), ("81000cc", 1, "z"), ("9zzzzzzz", 1, "long id")]
    parts = {r["part"] for r in spark.read.parquet(table).select("part").distinct().collect()}
    assert parts == {"7-800", "7-810", "8-9zzz"}


def test_concurrent_stages_build_once(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    path = f"{scratch}/shared"
    calls = []

    def build():
        calls.append(1)
        return spark.range(100)

    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda _: staging.stage(spark, path, build).count(), range(4)))
    assert counts == [100] * 4 and len(calls) == 1


def test_refreshing_a_run_rebuilds_each_stage_once(spark, data_root):
    import os

    from commentlab.plans import corpus, training_run

    root = os.path.join(data_root, "sf0.001")
    first = sorted(tuple(r) for r in corpus.vocabulary_fit(spark, root).collect())
    training_run.run_training(spark, root, refresh=True)
    assert sorted(tuple(r) for r in corpus.vocabulary_fit(spark, root).collect()) == first
    assert corpus.feature_table(spark, root).count() == corpus.split_train_test(spark, root).count()


def test_empty_batch_leaves_the_table(spark, scratch):
    schema = "id string, retrieved_on long, body string"
    table = f"{scratch}/latest-empty"
    latest_table.create_latest_table(spark.createDataFrame([("8000001", 1, "x")], schema), table)
    latest_table.upsert_latest(spark, table, spark.createDataFrame([], schema))
    assert [tuple(r) for r in latest_table.read_latest_table(spark, table).collect()] == [("8000001", 1, "x")]


def test_changed_input_files_lead_to_new_stages(spark, scratch):
    table = f"{scratch}/forum_comments.parquet"
    spark.range(3).coalesce(1).write.parquet(table)
    before = corpus.run_folder(spark, scratch, "x")
    assert corpus.run_folder(spark, scratch, "x") == before
    spark.range(9).coalesce(1).write.mode("append").parquet(table)
    assert corpus.run_folder(spark, scratch, "x") != before


def test_stage_rebuilds_when_an_input_file_is_newer(spark, scratch):
    raw, path = f"{scratch}/raw", f"{scratch}/staged"
    spark.range(3).write.parquet(raw)
    build = lambda: spark.read.parquet(raw)
    assert staging.stage(spark, path, build, inputs=[raw]).count() == 3
    spark.range(2).write.mode("append").parquet(raw)
    assert staging.stage(spark, path, build, inputs=[raw]).count() == 5


def test_stage_notices_files_whatever_their_time(spark, scratch):
    raw, path, hour = f"{scratch}/raw", f"{scratch}/staged", 3600

    def put(name, *lines, age):
        with open(f"{raw}/{name}", "w") as file:
            file.writelines(f"{line}\n" for line in lines)
        then = os.stat(scratch).st_mtime - age * hour
        os.utime(f"{raw}/{name}", (then, then))

    def staged():
        return sorted(r[0] for r in staging.stage(spark, path, lambda: spark.read.text(raw), inputs=[raw]).collect())

    os.mkdir(raw)
    put("1", "a", "b", age=1)
    assert staged() == ["a", "b"]
    put("2", "c", age=5)  # added with an old time
    assert staged() == ["a", "b", "c"]
    put("1", "d", "e", age=9)  # replaced by an older file of the same size
    assert staged() == ["c", "d", "e"]
    written = os.stat(f"{path}/_SUCCESS").st_mtime_ns
    assert staged() == ["c", "d", "e"] and os.stat(f"{path}/_SUCCESS").st_mtime_ns == written
    os.rename(f"{raw}/2", f"{scratch}/moved")
    assert staged() == ["d", "e"]
    os.rename(raw, f"{scratch}/gone")  # once all are gone, the staged copy stays
    assert staged() == ["d", "e"]


def test_an_upsert_that_was_stopped_is_finished_by_the_next(spark, scratch):
    """Stopped after a partition was deleted and before it was written again."""
    table, schema = f"{scratch}/t", "id string, retrieved_on long, part string"
    rows = [("aaaaaa1", 1), ("bbbbbb1", 1)]
    latest_table.create_latest_table(spark.createDataFrame(rows, "id string, retrieved_on long"), table)
    stored = spark.read.parquet(table).where("id = 'aaaaaa1'").select("id", "retrieved_on", "part")
    part = stored.first()["part"]
    spark.createDataFrame([tuple(r) for r in stored.collect()], schema).write.parquet(f"{table}-merged")
    os.rename(f"{table}/part={part}", f"{scratch}/gone")
    batch = spark.createDataFrame([("bbbbbb1", 2)], "id string, retrieved_on long")
    latest_table.upsert_latest(spark, table, batch)
    found = latest_table.read_latest_table(spark, table)
    assert {(r["id"], r["retrieved_on"]) for r in found.collect()} == {("aaaaaa1", 1), ("bbbbbb1", 2)}
    pruned = latest_table.stored_partitions(spark, table, [part])
    filters = pruned._jdf.queryExecution().toString().split("PartitionFilters: ")[1]
    assert part in filters[: filters.index("]")]


def test_csv_with_doubled_quotes_and_line_breaks(spark, scratch):
    """A label file made up for the test, as other tools write it."""
    with open(f"{scratch}/labels.csv", "w") as file:
        file.write('input_id,label_one,label_two,label_main\nx1,"say ""hi"", you","two\nlines",1\nx2,,0,-1\n')
    found = raw.read_labels_csv(spark, f"{scratch}/labels.csv").collect()
    assert [tuple(r) for r in found] == [("x1", 'say "hi", you', "two\nlines", "1"), ("x2", None, "0", "-1")]


def test_a_repeated_batch_rewrites_nothing(spark, scratch):
    schema = "id string, retrieved_on long, body string"
    table = f"{scratch}/table"
    latest_table.create_latest_table(spark.createDataFrame([("a", 1, "x"), ("b", 1, None)], schema), table)
    batch = spark.createDataFrame([("a", 2, None), ("c", 1, "z")], schema)
    latest_table.upsert_latest(spark, table, batch)
    files = file_state(spark, table)
    latest_table.upsert_latest(spark, table, batch)
    assert file_state(spark, table) == files
    assert {tuple(r) for r in latest_table.read_latest_table(spark, table).collect()} == {("a", 2, None), ("b", 1, None), ("c", 1, "z")}


def test_rows_of_a_partition_are_merged_without_another_shuffle(spark):
    rows = spark.createDataFrame([("p1", "a", 1, "x"), ("p1", "a", 3, "y"), ("p1", "b", 1, None), ("p2", "c", 2, "z"), ("p2", "c", 2, "z"), (None, None, 1, "n")], "part string, id string, retrieved_on long, body string")
    merged = recrawls.latest_copy(rows.repartition("part"), part="part")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(str, merged.collect())) == sorted(map(str, recrawls.latest_copy(rows).collect()))


def test_of_a_grown_dump_only_the_added_files_are_staged(spark, scratch):
    dump, path = f"{scratch}/dump", f"{scratch}/staged"
    os.makedirs(dump)

    def put(name, *ids):
        with open(f"{dump}/{name}", "w") as file:
            file.writelines(f'{{"id":"{x}"}}\n' for x in ids)

    def staged():
        return sorted(r["id"] for r in ingest.stage_raw_comments(spark, dump, path).collect())

    parts = lambda: {name for name in os.listdir(path) if name.startswith("part-")}
    put("1.json", "a", "b")
    assert staged() == ["a", "b"]
    first = parts()
    put("2.json", "b", "c")
    assert staged() == ["a", "b", "b", "c"] and first < parts()
    put("3[x].json", "d")  # Spark would take this name for a pattern
    assert staged() == ["a", "b", "b", "c", "d"]
    put("1.json", "e")
    put("4.json", "f")
    assert staged() == ["b", "c", "d", "e", "f"]
    # A run stopped while it added rows leaves some of them and no list.
    spark.read.parquet(path).limit(1).write.mode("append").parquet(path)
    write_small_file(spark, f"{path}/{staging.INPUT_LIST}", staging.ADDING)
    assert staged() == ["b", "c", "d", "e", "f"]

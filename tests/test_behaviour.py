"""Behaviour that has no plain-SQL statement: tolerances, merges, restarts and failures."""

from __future__ import annotations

import math
import os
import uuid
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.plans import airports, incremental, merges
from runway.plans.connections import missed_connections
from runway.plans.current import current_flights, merge_flight_batch
from runway.plans.dimensions import airline_dim, cancel_dim, cancellation_items
from runway.plans.fact import clean_rows, fact_dim, has_delay_groups
from runway.queries import flights, warehouse
from runway.sources.landed import bind_job_columns, files_by_header, read_landed_csv, read_landed_rows
from tests.oracle import rows_of_spark
from tests.test_history import made_up_rows


def test_approx_distinct_tails_within_five_percent(spark, mid_dir):
    exact = {r["C_airline"]: r["n"] for r in current_flights(
        read_landed_rows(spark, mid_dir), ["TAIL_NUM"]).where("TAIL_NUM is not null")
        .groupBy("C_airline").agg(F.count_distinct("TAIL_NUM").alias("n")).collect()}
    got = {r["C_airline"]: r["tails"]
           for r in flights.approx_distinct_tails_by_carrier(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bounds(spark, mid_dir):
    from runway.functions.numbers import lenient_int
    cur = current_flights(read_landed_rows(spark, mid_dir), ["DEP_DELAY"])
    values = {}
    for r in cur.select("C_airline", lenient_int(F.col("DEP_DELAY")).alias("d")) \
            .where("d is not null").collect():
        values.setdefault(r["C_airline"], []).append(r["d"])
    for r in flights.approx_delay_quantiles_by_carrier(spark, mid_dir).collect():
        xs = sorted(values[r["C_airline"]])
        n = len(xs)
        assert r["n"] == n
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and any(lo <= p <= hi for p in positions)


def test_stratified_sample_is_seeded_and_near_one_percent(spark, small_dir, mid_dir):
    a = rows_of_spark(flights.stratified_flight_sample(spark, mid_dir))
    b = rows_of_spark(flights.stratified_flight_sample(spark, mid_dir))
    assert a == b
    total = flights.upsert_flights_latest(spark, mid_dir).count()
    n = sum(a.values())
    assert abs(n - 0.01 * total) <= 4 * math.sqrt(0.01 * total)


@pytest.mark.parametrize("merge", [merge_flight_batch, airports.merge_port_loc_dim])
def test_stored_table_after_batches_out_of_order_and_twice(spark, small_dir, scratch_dir, merge):
    rows = read_landed_rows(spark, small_dir)
    files = sorted(r["src_file"] for r in rows.select("src_file").distinct().collect())
    newer, older = (rows.where(F.col("src_file").isin(part)) for part in (files[5:], files[:5]))
    state = os.path.join(scratch_dir, f"merge-{uuid.uuid4().hex}")
    runs = [merges.merge_new_files(spark, batch, state, merge) for batch in (newer, older, older, rows)]
    assert runs == [1, 2, 0, 0]
    want = merge(rows)
    assert rows_of_spark(merges.stored_table(spark, state).select(*want.columns)) == rows_of_spark(want)


def test_incremental_load_in_waves_with_a_stopped_run(spark, small_dir, scratch_dir):
    rows = read_landed_rows(spark, small_dir)
    order = [r["src_file"] for r in rows.groupBy("src_file").agg(F.min("loaded_at").alias("t"))
             .orderBy("t", "src_file").collect()]
    state = os.path.join(scratch_dir, f"inc-{uuid.uuid4().hex}")
    incremental.load_new_files(spark, rows.where(F.col("src_file").isin(order[:4])), state)
    # A stopped second run: its fact rows were written but its ledger entry was not.
    rows.limit(3).write.mode("overwrite").parquet(os.path.join(state, "fact", "run=2"))
    incremental.load_new_files(spark, rows.where(F.col("src_file").isin(order[:8])), state)
    incremental.load_new_files(spark, rows, state)
    assert incremental.load_new_files(spark, rows, state) == 0
    got = incremental.loaded_fact(spark, state)
    files = rows.groupBy("src_file").agg(F.min("loaded_at").alias("_file_first"))
    # Ids by a plain sort of all landed rows, counted before any row is dropped.
    first = {r["src_file"]: r["_file_first"] for r in files.collect()}
    lines = sorted((first[r[0]], r[0], r[1]) for r in rows.select("src_file", "src_line").collect())
    ids = {}
    for i, (_, *line) in enumerate(lines):
        ids.setdefault(tuple(line), []).append(i)
    cleaned = clean_rows(rows.where(has_delay_groups()), keep=["src_file", "src_line"]).collect()
    want = sorted((ids[r[0], r[1]].pop(), *map(str, r[2:])) for r in cleaned)
    assert sorted((r[0], *map(str, r[1:])) for r in got.collect()) == want


def test_row_ids_do_not_depend_on_partitioning(spark, small_dir):
    from runway.operators.row_id import sequential_row_id
    rows = read_landed_rows(spark, small_dir).select("src_file", "src_line")
    one = sequential_row_id(rows.coalesce(1), ["src_file", "src_line"])
    many = sequential_row_id(rows.repartition(7), ["src_file", "src_line"], block_size=16)
    assert rows_of_spark(one) == rows_of_spark(many)
    ids = sorted(r["row_id"] for r in many.collect())
    assert ids == list(range(len(ids)))


def test_csv_reader_binds_by_name_and_numbers_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"csv-{uuid.uuid4().hex}")
    os.makedirs(path)
    # Made-up rows; the header is lower case and has an extra column first.
    header = ("extra,fl_date,mkt_unique_carrier,mkt_carrier_fl_num,origin,origin_city_name,"
              "origin_state_abr,origin_state_nm,dest,crs_dep_time,dep_time,dep_delay_group,"
              "crs_arr_time,arr_time,arr_delay_group,cancellation_code,distance")
    body = ["x,1/1/2020,K0,101,AAA,\"Alton, S1\",S1,State One,BBB,530,528.0,-1.0,745,740.0,"
            "-1.0,,249.0",
            "y,01/02/2020,K1,102,BBB,\"Brook, S2\",S2,State Two,AAA,5,7.0,0.0,45,59.0,0.0,,250.0",
            "z,3/20/2020,K2,103,AAA,\"Alton, S1\",S1,State One,BBB,900,,,1100,,,B,500.0"]
    with open(os.path.join(path, "ontime_a.csv"), "w") as fh:
        fh.write("\n".join([header, *body]) + "\n")
    rows = read_landed_csv(spark, path)
    bound = bind_job_columns(rows)
    got = sorted((r["src_line"], r["FL_DATE"], r["CANCELLATION_CODE"]) for r in bound.collect())
    assert got == [(1, "1/1/2020", None), (2, "01/02/2020", None), (3, "3/20/2020", "B")]
    fact = fact_dim(rows).orderBy("flight_id").collect()
    assert [r["flight_id"] for r in fact] == [0, 1]
    assert fact[0]["CRS_DEP_time"] == "05:30" and fact[1]["Distance_group"] == 1


def test_missing_column_fails_before_reading(spark, small_dir):
    rows = read_landed_rows(spark, small_dir).drop("DEST")
    with pytest.raises(ValueError):
        bind_job_columns(rows)


def test_bad_date_on_a_kept_row_fails_but_dropped_row_does_not(spark):
    from runway.sources.landed import JOB_COLUMNS
    base = {c: None for c in JOB_COLUMNS}
    good = {**base, "FL_DATE": "1/1/2020", "DEP_DELAY_GROUP": "0.0", "ARR_DELAY_GROUP": "1.0",
            "src_file": "a", "src_line": 1}
    dropped_bad = {**base, "FL_DATE": "2/30/2020", "src_file": "a", "src_line": 2}
    kept_bad = {**good, "FL_DATE": "2020-01-01", "src_line": 3}
    schema = ", ".join(f"{c} string" for c in JOB_COLUMNS) + ", src_file string, src_line long"
    cols = JOB_COLUMNS + ["src_file", "src_line"]
    ok = spark.createDataFrame([tuple(r[c] for c in cols) for r in [good, dropped_bad]], schema)
    assert fact_dim(ok).count() == 1
    bad = spark.createDataFrame([tuple(r[c] for c in cols) for r in [good, kept_bad]], schema)
    with pytest.raises(Exception):
        fact_dim(bad).collect()


def test_dictionary_failures(spark):
    def lines(rows):
        return spark.createDataFrame(rows, "line_no int, line string")
    # Made-up dictionary text with a carrier line lacking its colon.
    broken = lines([(i, "X: y") for i in range(10)] + [(10, "no colon here")]
                   + [(i, "K: name") for i in range(11, 50)] + [(49, "C: (A: a, B b)")])
    with pytest.raises(Exception):
        airline_dim(spark, broken).collect()
    short = lines([(i, "X: y") for i in range(15)])
    with pytest.raises(Exception):
        airline_dim(spark, short).collect()
    with pytest.raises(Exception):
        cancel_dim(spark, short).collect()
    no_paren = lines([(i, "X: y") for i in range(49)] + [(49, "CANCEL: A: a, B: b")])
    with pytest.raises(Exception):
        cancel_dim(spark, no_paren).collect()


def test_star_schema_rerun_leaves_same_tables(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, f"star-{uuid.uuid4().hex}")
    from runway.plans.star_schema import STAR_TABLES, build_star_schema, table_path
    from runway.sources.landed import read_dictionary_lines
    rows, dict_lines = read_landed_rows(spark, small_dir), read_dictionary_lines(spark, small_dir)
    first = {r["table_name"]: r["row_count"]
             for r in build_star_schema(spark, rows, dict_lines, out).collect()}
    snap = rows_of_spark(spark.read.parquet(table_path(out, "fact_dim")))
    second = {r["table_name"]: r["row_count"]
              for r in build_star_schema(spark, rows, dict_lines, out).collect()}
    assert first == second and set(first) == set(STAR_TABLES)
    assert rows_of_spark(spark.read.parquet(table_path(out, "fact_dim"))) == snap
    assert first["fact_dim"] == warehouse.fact_dim(spark, small_dir).count()


def test_a_dimension_reads_only_its_columns(spark, small_dir):
    plan = warehouse.port_loc_dim(spark, small_dir)._jdf.queryExecution().sparkPlan().collectLeaves()
    read = {name for i in range(plan.size()) for name in plan.apply(i).requiredSchema().fieldNames()}
    assert read == {"ORIGIN", "ORIGIN_CITY_NAME", "ORIGIN_STATE_ABR"}


def test_fact_plan_runs_no_python(spark, small_dir):
    plan = fact_dim(read_landed_rows(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


@pytest.fixture
def unstable_partitions(spark):
    """Joins always shuffle, and adaptive execution cuts partitions by size."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_row_ids_keep_every_shuffled_row(spark, small_dir, unstable_partitions):
    from runway.operators.row_id import sequential_row_id
    rows = read_landed_rows(spark, small_dir)
    files = rows.groupBy("src_file").agg(F.min("loaded_at").alias("_first"))
    numbered = sequential_row_id(rows.join(files, "src_file").select("_first", "src_file", "src_line", "FL_DATE"),
                                 ["_first", "src_file", "src_line"]).collect()
    in_order = sorted(numbered, key=lambda r: r["row_id"])
    assert [r["row_id"] for r in in_order] == list(range(rows.count()))
    keys = [(r["_first"], r["src_file"], r["src_line"]) for r in in_order]
    assert keys == sorted(keys)


def test_csv_files_with_different_headers_give_the_landed_rows(spark, small_dir, scratch_dir, unstable_partitions):
    from runway.sources.landed import JOB_COLUMNS
    rows = read_landed_rows(spark, small_dir).dropDuplicates(["src_file", "src_line"])
    names = [r[0] for r in rows.groupBy("src_file").count().orderBy("src_file").limit(3).collect()]
    path, want = os.path.join(scratch_dir, f"csv-{uuid.uuid4().hex}"), []
    os.makedirs(path)
    for i, name in enumerate(names):
        columns = JOB_COLUMNS[i * 5:] + JOB_COLUMNS[:i * 5]
        own = rows.where(F.col("src_file") == name).orderBy("src_line").select(*JOB_COLUMNS).toPandas()
        own[columns].rename(columns=str.lower if i else str).to_csv(os.path.join(path, f"{i}.csv"), index=False)
        want += [(f"{i}.csv", n + 1, *r) for n, r in enumerate(own.itertuples(index=False, name=None))]
    got = read_landed_csv(spark, path).select("src_file", "src_line", *JOB_COLUMNS).collect()
    plain = lambda row: tuple(None if x is None or x != x else x for x in row)
    assert sorted(map(str, map(plain, got))) == sorted(map(str, map(plain, want)))
    with open(os.path.join(path, "short.csv"), "w") as file:
        file.write("fl_date,origin\n1/1/2020,AAA\n")
    with pytest.raises(ValueError):
        read_landed_csv(spark, path)


def test_only_the_first_parentheses_of_the_cancellation_line_count(spark):
    # Made-up dictionary text with empty parentheses before the list.
    lines = spark.createDataFrame([(i, "X () (A: a, B: b)") for i in range(1, 60)], "line_no int, line string")
    assert [tuple(r) for r in cancellation_items(spark, lines).collect()] == [(0, "")]
    with pytest.raises(Exception, match="without a colon"):
        cancel_dim(spark, lines).collect()


def test_headers_are_found_in_the_first_block_of_each_file(spark, tmp_path):
    for name, header in (("a 1.csv", "x,y"), ("b.csv", "y,x"), ("c%20.csv", "x,y")):
        (tmp_path / name).write_text(header + "\n" + "1,2\n" * 20_000)
    (tmp_path / "empty.csv").write_text("")
    context, group = spark.sparkContext, uuid.uuid4().hex
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    context.setJobGroup(group, "headers")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        found = files_by_header(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        context.setLocalProperty("spark.jobGroup.id", None)
    assert [(h, [os.path.basename(f) for f in files]) for h, files in found] == [
        ("x,y", ["a 1.csv", "c%20.csv"]), ("y,x", ["b.csv"])]
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert sum(tracker.getStageInfo(s).numTasks for s in stages) == 3


def test_connections_of_repeated_and_incomplete_rows(spark):
    """Flights made up for the test: one arrives at BBB 20 minutes late, the others leave from there."""
    inbound = made_up_rows(spark, DEP_DELAY="0", ARR_DELAY="20")
    onward = {"ORIGIN": "BBB", "DEST": "CCC", "CRS_DEP_TIME": "1045", "CRS_ARR_TIME": "1300", "DEP_DELAY": "0", "ARR_DELAY": "0"}
    differences = [{"CRS_DEP_TIME": "1040"}, {"CRS_DEP_TIME": "1100"}, {"DEP_DELAY": None}, {"CRS_DEP_TIME": None},
                   {"DEST": None}, {"DEST": "AAA"}, {"CANCELLATION_CODE": "A"}, {"MKT_UNIQUE_CARRIER": "BB"}]
    outbound = [made_up_rows(spark, **onward | {"MKT_CARRIER_FL_NUM": str(n), "src_line": n} | d)
                for n, d in enumerate(differences, 2)]
    rows = reduce(DataFrame.unionByName, [inbound, *outbound, outbound[0]])
    found = missed_connections(current_flights(rows, ["DEP_DELAY", "ARR_DELAY"])).collect()
    assert [(r[0], str(r[1]), *r[2:]) for r in found] == [("BBB", "2020-02-01", 2, 1, 0.5)]

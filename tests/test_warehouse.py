import duckdb
import pytest
from pyspark.sql import functions as F
from dockflow.operators import dimensions_sql as DQ
from dockflow.operators import integrity_sql as Q
from dockflow.plans import warehouse as W
from tests import brute
from tests.helpers import as_counter, rows_of

TABLES = ["wh_contracts", "wh_stations", "wh_dates", "wh_facts", "contract_changes", "contract_docs", "station_docs"]


def sql_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return as_counter(con.execute(sql).fetchall())


CASES = [
    (W.check_not_null, Q.NULL_KEY_COUNTS_SQL),
    (W.check_unique, Q.REPEATED_KEYS_SQL),
    (W.check_foreign_key, Q.ORPHAN_REFERENCES_SQL),
    (W.check_predicate, Q.NON_POSITIVE_DATE_KEYS_SQL),
    (W.fact_history_dedup, Q.DEDUPLICATED_FACTS_SQL),
    (W.hour_of_week_profile, Q.HOUR_OF_WEEK_PROFILE_SQL),
    (W.restrict_change, Q.BLOCKED_CHANGES_SQL),
    (W.cascade_delete, Q.STATIONS_AFTER_DELETES_SQL),
    (W.date_key_audit, Q.MISMATCHED_DATE_KEYS_SQL),
    (W.cascade_update, Q.STATIONS_AFTER_RENAMES_SQL),
    (W.warehouse_integrity_report, Q.INTEGRITY_REPORT_SQL),
    (W.contract_dimension, DQ.CONTRACT_DIMENSION_SQL),
    (W.station_dimension, DQ.STATION_DIMENSION_SQL),
    (W.new_station_ids, DQ.NEW_STATION_IDS_SQL),
    (W.station_load_rejects, DQ.STATION_LOAD_REJECTS_SQL),
    (W.check_width, DQ.WIDTH_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_checks_match_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert rows_of(job(spark, d)) == sql_rows(d, sql)


def test_integrity_report_agrees_with_checks(spark, data_root):
    d = f"{data_root}/odd"
    rep = {(r.rule, r.table_name, r.column_name): r.violations for r in W.warehouse_integrity_report(spark, d).collect()}
    assert len(rep) == 6 + 5 + 4 + 1 + 8
    for r in W.check_not_null(spark, d).collect():
        assert rep[("not_null", r.table_name, r.column_name)] == r.violations
    fk = {}
    for r in W.check_foreign_key(spark, d).collect():
        fk[(r.child, r.column_name)] = fk.get((r.child, r.column_name), 0) + r.rows
    for (child, col), n in fk.items():
        assert rep[("foreign_key", child, col)] == n
    uniq = {}
    for r in W.check_unique(spark, d).collect():
        uniq[r.key_name] = uniq.get(r.key_name, 0) + r.copies - 1
    assert rep[("unique", "wh_stations", "cont_name,station_name")] == uniq.get("station_names", 0)
    assert rep[("unique", "wh_facts", "date_id,station_id,cont_name")] == uniq.get("facts", 0)
    widths = [("wh_contracts", "cont_name", 25), ("wh_contracts", "commercial_name", 25),
              ("wh_contracts", "country_code", 10), ("wh_stations", "cont_name", 25),
              ("wh_stations", "station_name", 100), ("wh_stations", "station_address", 200),
              ("wh_facts", "station_status", 25), ("wh_facts", "cont_name", 25)]
    for t, c, w in widths:
        n = sum(1 for r in brute.table(d, t) if r[c] is not None and len(r[c].rstrip(" ")) > w)
        assert rep[("width", t, c)] == n
    assert rep[("positive", "wh_dates", "date_id")] == sum(
        1 for r in brute.table(d, "wh_dates") if r["date_id"] is not None and r["date_id"] <= 0)


def test_cascade_update_follows_chains(spark):
    import datetime as dt
    stations = spark.createDataFrame(
        [(1, "a", "s1"), (2, "b", "s2"), (3, None, "s3"), (4, "x", "s4")],
        "station_id bigint, cont_name string, station_name string")
    t = dt.datetime(2026, 3, 2)
    changes = spark.createDataFrame(
        [(1, t, "rename", "a", "b"), (2, t + dt.timedelta(hours=1), "rename", "b", "c"),
         (3, t + dt.timedelta(hours=2), "delete", "c", None), (4, t + dt.timedelta(hours=3), "rename", "x", None),
         (5, t - dt.timedelta(hours=1), "rename", "c", "z")],
        "change_id bigint, requested_at timestamp, action string, cont_name string, new_name string")
    from dockflow.operators.integrity import cascade_update
    got = {r.station_id: r.cont_name for r in cascade_update(stations, changes).collect()}
    assert got == {1: "c", 2: "c", 3: None, 4: "x"}
    con = duckdb.connect()
    con.register("s_df", stations.toPandas())
    con.register("c_df", changes.toPandas())
    con.execute("CREATE VIEW wh_stations AS SELECT *, NULL::VARCHAR AS station_address, NULL::BOOLEAN AS banking, "
                "NULL::BOOLEAN AS bonus, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude FROM s_df")
    con.execute("CREATE VIEW contract_changes AS SELECT * FROM c_df")
    assert dict((r[0], r[1]) for r in con.execute(Q.STATIONS_AFTER_RENAMES_SQL).fetchall()) == got


def test_contract_and_station_dimensions_match_plain(spark, data_root):
    d = f"{data_root}/odd"
    assert rows_of(W.contract_dimension(spark, d)) == as_counter(brute.contract_dimension(d).values())
    assert rows_of(W.station_dimension(spark, d)) == as_counter(brute.station_dimension(d).values())


def test_new_station_ids_follow_key_order(spark, data_root):
    d = f"{data_root}/sf0.001"
    got = sorted((r.Station_ID, r.Cont_name, r.Station_name) for r in W.new_station_ids(spark, d).collect())
    stored = brute.table(d, "wh_stations")
    top = max(s["station_id"] for s in stored)
    known = {(s["cont_name"], s["station_name"]) for s in stored}
    new = sorted(k for k in brute.station_dimension(d) if k not in known)
    assert got == [(top + i + 1, c, s) for i, (c, s) in enumerate(new)]


def test_static_load_is_idempotent(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    first = rows_of(W.static_dimension_load(spark, d, scratch))
    second = rows_of(W.static_dimension_load(spark, d, scratch))
    assert first == second
    stored = rows_of(spark.read.parquet(f"{d}/wh_stations.parquet"))
    assert all(first[k] >= n for k, n in stored.items())
    ids = [k[0] for k in first.elements()]
    assert len(ids) == len(set(ids))


def test_upsert_keeps_ids_and_is_repeatable(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    first = rows_of(W.station_dimension_upsert(spark, d, scratch))
    second = rows_of(W.station_dimension_upsert(spark, d, scratch))
    assert first == second
    stored_ids = {r.station_id for r in spark.read.parquet(f"{d}/wh_stations.parquet").collect()}
    assert stored_ids <= {k[0] for k in first}


def test_contract_load_keeps_stored_rows(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    after = rows_of(W.contract_dimension_load(spark, d, scratch))
    again = rows_of(W.contract_dimension_load(spark, d, scratch))
    assert after == again
    for k in rows_of(spark.read.parquet(f"{d}/wh_contracts.parquet")):
        assert k in after


def test_daily_fact_load_rerun_and_rejects(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    day = "2026-03-02"
    first = rows_of(W.daily_fact_load(spark, d, day, scratch))
    second = rows_of(W.daily_fact_load(spark, d, day, scratch))
    assert first == second and sum(first.values()) > 0
    rejects = W.daily_fact_rejects(spark, d, day)
    keyed = W.attach_station_ids(W.day_activity(spark, d, day), spark.read.parquet(f"{d}/wh_stations.parquet"))
    assert sum(first.values()) + rejects.count() == keyed.count()
    facts = spark.read.parquet(f"{scratch}/facts")
    assert facts.select("day").distinct().count() > 1
    dates = spark.read.parquet(f"{scratch}/dates").groupBy("date_id").count().where(F.col("count") > 1)
    stored_dupes = spark.read.parquet(f"{d}/wh_dates.parquet").groupBy("date_id").count().where(F.col("count") > 1)
    assert dates.count() == stored_dupes.count()


def test_nearby_pairs_match_all_pairs(spark, data_root):
    d = f"{data_root}/sf0.001"
    pts = [v for v in brute.station_dimension(d).values() if v[5] is not None and v[6] is not None]
    want = set()
    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            x, y = sorted([a, b], key=lambda v: (v[0], v[1]))
            if brute.haversine(x[5], x[6], y[5], y[6]) <= 250:
                want.add((x[0], x[1], y[0], y[1]))
    got = {(r.contract_a, r.name_a, r.contract_b, r.name_b) for r in W.nearby_stations(spark, d).collect()}
    assert got == want and want


def test_a_chain_of_many_renames_ends_at_its_last_name(spark):
    import datetime as dt

    from dockflow.operators.integrity import cascade_update
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(k, t0 + dt.timedelta(seconds=k), "rename", f"n{k}", f"n{k + 1}") for k in range(1500)]
    changes = spark.createDataFrame(
        rows, "change_id long, requested_at timestamp, action string, cont_name string, new_name string")
    stations = spark.createDataFrame([(1, "n0"), (2, "n700"), (3, "other"), (4, None)], "station_id long, cont_name string")
    assert {r.station_id: r.cont_name for r in cascade_update(stations, changes).collect()} == {
        1: "n1500", 2: "n1500", 3: "other", 4: None}

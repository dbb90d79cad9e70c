"""Warehouse integrity rules as set-based checks, and the changes the rules govern.

Parquet enforces no keys, so every declared rule of the star schema (not null, unique,
foreign key, positive date key, column widths, restricted and cascading changes) is an
aggregate or a semi/anti join over the stored tables.  Each check reads a table once
and aggregates with a map-side partial step before shuffling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow import functions as DF

NOT_NULL = [
    ("wh_contracts", "cont_name"),
    ("wh_stations", "station_id"),
    ("wh_dates", "date_id"),
    ("wh_facts", "date_id"),
    ("wh_facts", "station_id"),
    ("wh_facts", "cont_name"),
]

UNIQUE = [
    ("contracts", "wh_contracts", ["cont_name"]),
    ("stations", "wh_stations", ["station_id"]),
    ("station_names", "wh_stations", ["cont_name", "station_name"]),
    ("dates", "wh_dates", ["date_id"]),
    ("facts", "wh_facts", ["date_id", "station_id", "cont_name"]),
]

FOREIGN_KEYS = [
    ("wh_stations", "cont_name", "wh_contracts", "cont_name"),
    ("wh_facts", "date_id", "wh_dates", "date_id"),
    ("wh_facts", "station_id", "wh_stations", "station_id"),
    ("wh_facts", "cont_name", "wh_contracts", "cont_name"),
]

STORED_WIDTHS = [
    ("wh_contracts", "cont_name", 25),
    ("wh_contracts", "commercial_name", 25),
    ("wh_contracts", "country_code", 10),
    ("wh_stations", "cont_name", 25),
    ("wh_stations", "station_name", 100),
    ("wh_stations", "station_address", 200),
    ("wh_facts", "station_status", 25),
    ("wh_facts", "cont_name", 25),
]

UNIQUE_KEY_COLUMNS = ["cont_name", "station_name", "station_id", "date_id"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count per declared key column; one aggregate per table, zero counts kept."""
    out = []
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        counts = tables[t].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        out.append(counts.selectExpr(f"'{t}' AS table_name", f"stack({len(cols)}, {stack}) AS (column_name, violations)"))
    return _union(out).select("table_name", "column_name", F.col("violations").cast("bigint").alias("violations"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values stored more than once, with their number of copies; null keys left out."""
    out = []
    for key_name, t, cols in UNIQUE:
        df = tables[t].where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        out.append(g.select(F.lit(key_name).alias("key_name"),
                            *[(F.col(c) if c in cols else F.lit(None)).cast(_key_type(c)).alias(c)
                              for c in UNIQUE_KEY_COLUMNS],
                            "copies"))
    return _union(out)


def _key_type(c: str) -> str:
    return "bigint" if c in ("station_id", "date_id") else "string"


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-null child values with no parent row, with the number of child rows holding each."""
    counts = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull()).distinct()
    return counts.join(keys, child_col, "left_anti")


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Child values that reference no parent row, per declared reference."""
    out = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        o = orphans(tables[child], ccol, tables[parent], pcol)
        out.append(o.select(F.lit(child).alias("child"), F.lit(ccol).alias("column_name"),
                            F.col(ccol).cast("string").alias("key_value"), "rows"))
    return _union(out)


def check_predicate(dates: DataFrame) -> DataFrame:
    """Date rows whose key is not positive; a null key is unknown and passes."""
    return dates.where(~(F.col("date_id") > 0))


def check_width(named_columns: list[tuple[str, DataFrame, str, int]]) -> DataFrame:
    """Distinct values longer than their column after trailing spaces are removed.

    ``named_columns`` lists (table label, rows, column, width).
    """
    out = []
    for label, df, col, width in named_columns:
        wide = df.where(DF.too_wide(F.col(col), width))
        g = wide.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        out.append(g.select(F.lit(label).alias("table_name"), F.lit(col).alias("column_name"), "value",
                            DF.trimmed_length("value").cast("int").alias("length"), "rows"))
    return _union(out)


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation count of every declared rule over the stored tables, zero counts included.

    Row-level rules (not null, positive key, widths) are counted in one aggregate per
    table, so each table is scanned once for them; unique keys and foreign keys need
    their own grouping.
    """
    per_row: dict[str, list[tuple[str, str, object]]] = {}
    for t, c in NOT_NULL:
        per_row.setdefault(t, []).append(("not_null", c, F.col(c).isNull()))
    per_row.setdefault("wh_dates", []).append(("positive", "date_id", F.col("date_id") <= 0))
    for t, c, width in STORED_WIDTHS:
        per_row.setdefault(t, []).append(("width", c, DF.too_wide(F.col(c), width)))
    rows = []
    for t, checks in per_row.items():
        counts = tables[t].agg(*[F.count(F.when(cond, 1)).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
        stack = ", ".join(f"'{rule}', '{col}', c{i}" for i, (rule, col, _) in enumerate(checks))
        rows.append(counts.selectExpr(f"stack({len(checks)}, {stack}) AS (rule, column_name, violations)")
                    .select("rule", F.lit(t).alias("table_name"), "column_name",
                            F.col("violations").cast("bigint").alias("violations")))
    for _, t, cols in UNIQUE:
        df = tables[t].where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        rows.append(g.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
                    .select(F.lit("unique").alias("rule"), F.lit(t).alias("table_name"),
                            F.lit(",".join(cols)).alias("column_name"), F.col("v").cast("bigint").alias("violations")))
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        o = orphans(tables[child], ccol, tables[parent], pcol)
        rows.append(o.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("v"))
                    .select(F.lit("foreign_key").alias("rule"), F.lit(child).alias("table_name"),
                            F.lit(ccol).alias("column_name"), F.col("v").cast("bigint").alias("violations")))
    return _union(rows)


def date_key_audit(dates: DataFrame) -> DataFrame:
    """Date rows whose key disagrees with their calendar parts or whose weekday is wrong."""
    day = F.try_make_timestamp(F.col("year_"), F.col("month_"), F.col("day_"), F.col("hour_"),
                               F.lit(0), F.lit(0), F.lit("UTC"))
    expected = F.unix_seconds(day)
    with_exp = dates.withColumn("expected_date_id", expected.cast("bigint"))
    weekday = F.dayofweek(DF.day_of_key(F.col("expected_date_id")))
    bad = (F.col("expected_date_id").isNull()
           | ~F.col("expected_date_id").eqNullSafe(F.col("date_id"))
           | ~F.col("dayname").eqNullSafe(weekday))
    return with_exp.where(bad)


def fact_history_dedup(facts: DataFrame) -> DataFrame:
    """One row per distinct fact row (nulls equal to nulls) with its number of copies."""
    cols = ["out_bikes", "in_bikes", "station_status", "capacity", "date_id", "station_id", "cont_name"]
    return facts.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def hour_of_week_profile(facts: DataFrame) -> DataFrame:
    """Mean bikes taken and returned per stored station, weekday and hour of the fact history."""
    cols = ["out_bikes", "in_bikes", "station_status", "capacity", "date_id", "station_id", "cont_name"]
    d = facts.select(*cols).distinct().where(F.col("station_id").isNotNull() & F.col("date_id").isNotNull())
    parts = DF.calendar_parts(F.col("date_id"))
    return (d.withColumn("weekday", parts["DayName"]).withColumn("hour", parts["Hour_"])
            .groupBy("cont_name", "station_id", "weekday", "hour")
            .agg(F.avg("out_bikes").alias("avg_out"), F.avg("in_bikes").alias("avg_in"),
                 F.count(F.lit(1)).alias("hours")))


def restrict_change(changes: DataFrame, facts: DataFrame) -> DataFrame:
    """Contract deletions and renames that stored facts block, with the blocking fact count."""
    per_contract = facts.where(F.col("cont_name").isNotNull()).groupBy("cont_name").agg(
        F.count(F.lit(1)).alias("fact_rows"))
    return changes.join(per_contract, "cont_name", "inner").select("change_id", "action", "cont_name", "fact_rows")


def cascade_delete(stations: DataFrame, changes: DataFrame, facts: DataFrame) -> DataFrame:
    """Stations left after removing those of contracts whose deletion no fact blocks."""
    deletes = changes.where(F.col("action") == "delete")
    blocked = restrict_change(deletes, facts).select("change_id")
    removed = deletes.join(blocked, "change_id", "left_anti").select("cont_name").where(
        F.col("cont_name").isNotNull()).distinct()
    return stations.join(removed, "cont_name", "left_anti").select(*stations.columns)


def rename_map(names: DataFrame, changes: DataFrame) -> DataFrame:
    """Final name of each name after applying the renames in (requested_at, change_id) order.

    Each rename is followed by the earliest later rename of its new name.  The links between
    renames are then doubled: after k passes every rename knows the one up to 2**k steps
    on, so a chain of a thousand renames takes ten passes.  Links only lead to later
    renames, so they always end.
    """
    renames = (changes.where((F.col("action") == "rename") & F.col("new_name").isNotNull()
                             & F.col("cont_name").isNotNull())
               .select(F.struct("requested_at", "change_id").alias("at"), F.col("cont_name").alias("old"),
                       F.col("new_name").alias("new")))
    after = renames.select(F.col("at").alias("next"), F.col("old").alias("new"))
    links = (renames.join(after, "new", "left").groupBy("at", "old", "new")
             .agg(F.min(F.when(F.col("next") > F.col("at"), F.col("next"))).alias("next")).checkpoint())
    while not links.where(F.col("next").isNotNull()).isEmpty():
        on = links.select(F.col("at").alias("next"), F.col("new").alias("new2"), F.col("next").alias("next2"))
        links = (links.join(on, "next", "left")
                 .select("at", "old", F.coalesce("new2", "new").alias("new"), F.col("next2").alias("next")).checkpoint())
    first = links.groupBy("old").agg(F.min_by("new", "at").alias("cur"))
    return names.select(F.col("cont_name").alias("orig")).join(first, F.col("orig") == F.col("old"), "left").select(
        "orig", F.coalesce("cur", "orig").alias("cur"))


def cascade_update(stations: DataFrame, changes: DataFrame) -> DataFrame:
    """Stations with each contract name replaced by its final name after all renames."""
    names = stations.select("cont_name").where(F.col("cont_name").isNotNull()).distinct()
    m = rename_map(names, changes)
    joined = stations.join(m, stations["cont_name"] == m["orig"], "left")
    return joined.select(*[(F.coalesce(F.col("cur"), stations["cont_name"]).alias("cont_name")
                            if c == "cont_name" else stations[c]) for c in stations.columns])


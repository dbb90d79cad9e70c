"""Reference SQL for the warehouse checks, written for any SQL engine over the stored tables.

Each constant states what one check returns, over tables registered under their stored
names (``wh_contracts``, ``wh_stations``, ``wh_dates``, ``wh_facts``, ``contract_changes``).
Tests run them and compare with the DataFrame operators.
"""

NULL_KEY_COUNTS_SQL = """
SELECT 'wh_contracts' AS table_name, 'cont_name' AS column_name,
       CAST(COUNT(*) FILTER (WHERE cont_name IS NULL) AS BIGINT) AS violations FROM wh_contracts
UNION ALL SELECT 'wh_stations', 'station_id', COUNT(*) FILTER (WHERE station_id IS NULL) FROM wh_stations
UNION ALL SELECT 'wh_dates', 'date_id', COUNT(*) FILTER (WHERE date_id IS NULL) FROM wh_dates
UNION ALL SELECT 'wh_facts', 'date_id', COUNT(*) FILTER (WHERE date_id IS NULL) FROM wh_facts
UNION ALL SELECT 'wh_facts', 'station_id', COUNT(*) FILTER (WHERE station_id IS NULL) FROM wh_facts
UNION ALL SELECT 'wh_facts', 'cont_name', COUNT(*) FILTER (WHERE cont_name IS NULL) FROM wh_facts
"""

REPEATED_KEYS_SQL = """
SELECT 'contracts' AS key_name, cont_name, CAST(NULL AS VARCHAR) AS station_name, CAST(NULL AS BIGINT) AS station_id,
       CAST(NULL AS BIGINT) AS date_id, COUNT(*) AS copies
FROM wh_contracts WHERE cont_name IS NOT NULL GROUP BY cont_name HAVING COUNT(*) > 1
UNION ALL
SELECT 'stations', NULL, NULL, station_id, NULL, COUNT(*)
FROM wh_stations WHERE station_id IS NOT NULL GROUP BY station_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'station_names', cont_name, station_name, NULL, NULL, COUNT(*)
FROM wh_stations WHERE cont_name IS NOT NULL AND station_name IS NOT NULL
GROUP BY cont_name, station_name HAVING COUNT(*) > 1
UNION ALL
SELECT 'dates', NULL, NULL, NULL, date_id, COUNT(*)
FROM wh_dates WHERE date_id IS NOT NULL GROUP BY date_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'facts', cont_name, NULL, station_id, date_id, COUNT(*)
FROM wh_facts WHERE date_id IS NOT NULL AND station_id IS NOT NULL AND cont_name IS NOT NULL
GROUP BY date_id, station_id, cont_name HAVING COUNT(*) > 1
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'wh_stations' AS child, 'cont_name' AS column_name, s.cont_name AS key_value, COUNT(*) AS rows
FROM wh_stations s WHERE s.cont_name IS NOT NULL
  AND s.cont_name NOT IN (SELECT cont_name FROM wh_contracts WHERE cont_name IS NOT NULL)
GROUP BY s.cont_name
UNION ALL
SELECT 'wh_facts', 'date_id', CAST(f.date_id AS VARCHAR), COUNT(*)
FROM wh_facts f WHERE f.date_id IS NOT NULL
  AND f.date_id NOT IN (SELECT date_id FROM wh_dates WHERE date_id IS NOT NULL)
GROUP BY f.date_id
UNION ALL
SELECT 'wh_facts', 'station_id', CAST(f.station_id AS VARCHAR), COUNT(*)
FROM wh_facts f WHERE f.station_id IS NOT NULL
  AND f.station_id NOT IN (SELECT station_id FROM wh_stations WHERE station_id IS NOT NULL)
GROUP BY f.station_id
UNION ALL
SELECT 'wh_facts', 'cont_name', f.cont_name, COUNT(*)
FROM wh_facts f WHERE f.cont_name IS NOT NULL
  AND f.cont_name NOT IN (SELECT cont_name FROM wh_contracts WHERE cont_name IS NOT NULL)
GROUP BY f.cont_name
"""

NON_POSITIVE_DATE_KEYS_SQL = """
SELECT * FROM wh_dates WHERE NOT (date_id > 0)
"""

DEDUPLICATED_FACTS_SQL = """
SELECT out_bikes, in_bikes, station_status, capacity, date_id, station_id, cont_name, COUNT(*) AS copies
FROM wh_facts GROUP BY out_bikes, in_bikes, station_status, capacity, date_id, station_id, cont_name
"""

HOUR_OF_WEEK_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM wh_facts WHERE station_id IS NOT NULL AND date_id IS NOT NULL)
SELECT cont_name, station_id,
       CAST(dayofweek(to_timestamp(date_id)) + 1 AS INTEGER) AS weekday,
       CAST(hour(to_timestamp(date_id)) AS INTEGER) AS hour,
       AVG(out_bikes) AS avg_out, AVG(in_bikes) AS avg_in, COUNT(*) AS hours
FROM d GROUP BY 1, 2, 3, 4
"""

BLOCKED_CHANGES_SQL = """
SELECT c.change_id, c.action, c.cont_name, f.n AS fact_rows
FROM contract_changes c
JOIN (SELECT cont_name, COUNT(*) AS n FROM wh_facts WHERE cont_name IS NOT NULL GROUP BY cont_name) f
  ON c.cont_name = f.cont_name
"""

STATIONS_AFTER_DELETES_SQL = """
WITH blocked AS (
  SELECT DISTINCT c.change_id FROM contract_changes c JOIN wh_facts f ON c.cont_name = f.cont_name
), removed AS (
  SELECT DISTINCT cont_name FROM contract_changes
  WHERE action = 'delete' AND cont_name IS NOT NULL AND change_id NOT IN (SELECT change_id FROM blocked)
)
SELECT * FROM wh_stations s
WHERE s.cont_name IS NULL OR s.cont_name NOT IN (SELECT cont_name FROM removed)
"""

MISMATCHED_DATE_KEYS_SQL = """
WITH e AS (
  SELECT *, CASE WHEN year_ IS NULL OR month_ IS NULL OR day_ IS NULL OR hour_ IS NULL
                   OR hour_ NOT BETWEEN 0 AND 23 OR try(make_date(year_, month_, day_)) IS NULL THEN NULL
                 ELSE epoch(make_timestamp(year_, month_, day_, hour_, 0, 0.0))::BIGINT END AS expected_date_id
  FROM wh_dates
)
SELECT * FROM e
WHERE expected_date_id IS NULL OR expected_date_id IS DISTINCT FROM date_id
   OR dayname IS DISTINCT FROM CAST(dayofweek(to_timestamp(expected_date_id)) + 1 AS INTEGER)
"""

INTEGRITY_REPORT_SQL = """
WITH nn AS (
  SELECT 'not_null' AS rule, 'wh_contracts' AS table_name, 'cont_name' AS column_name,
         COUNT(*) FILTER (WHERE cont_name IS NULL) AS violations FROM wh_contracts
  UNION ALL SELECT 'not_null', 'wh_stations', 'station_id', COUNT(*) FILTER (WHERE station_id IS NULL) FROM wh_stations
  UNION ALL SELECT 'not_null', 'wh_dates', 'date_id', COUNT(*) FILTER (WHERE date_id IS NULL) FROM wh_dates
  UNION ALL SELECT 'not_null', 'wh_facts', 'date_id', COUNT(*) FILTER (WHERE date_id IS NULL) FROM wh_facts
  UNION ALL SELECT 'not_null', 'wh_facts', 'station_id', COUNT(*) FILTER (WHERE station_id IS NULL) FROM wh_facts
  UNION ALL SELECT 'not_null', 'wh_facts', 'cont_name', COUNT(*) FILTER (WHERE cont_name IS NULL) FROM wh_facts
), uq AS (
  SELECT 'unique' AS rule, 'wh_contracts' AS table_name, 'cont_name' AS column_name,
         COALESCE(SUM(n - 1), 0) AS violations
  FROM (SELECT COUNT(*) AS n FROM wh_contracts WHERE cont_name IS NOT NULL GROUP BY cont_name)
  UNION ALL SELECT 'unique', 'wh_stations', 'station_id', COALESCE(SUM(n - 1), 0)
  FROM (SELECT COUNT(*) AS n FROM wh_stations WHERE station_id IS NOT NULL GROUP BY station_id)
  UNION ALL SELECT 'unique', 'wh_stations', 'cont_name,station_name', COALESCE(SUM(n - 1), 0)
  FROM (SELECT COUNT(*) AS n FROM wh_stations WHERE cont_name IS NOT NULL AND station_name IS NOT NULL
        GROUP BY cont_name, station_name)
  UNION ALL SELECT 'unique', 'wh_dates', 'date_id', COALESCE(SUM(n - 1), 0)
  FROM (SELECT COUNT(*) AS n FROM wh_dates WHERE date_id IS NOT NULL GROUP BY date_id)
  UNION ALL SELECT 'unique', 'wh_facts', 'date_id,station_id,cont_name', COALESCE(SUM(n - 1), 0)
  FROM (SELECT COUNT(*) AS n FROM wh_facts
        WHERE date_id IS NOT NULL AND station_id IS NOT NULL AND cont_name IS NOT NULL
        GROUP BY date_id, station_id, cont_name)
), fk AS (
  SELECT 'foreign_key' AS rule, 'wh_stations' AS table_name, 'cont_name' AS column_name,
         COUNT(*) FILTER (WHERE cont_name IS NOT NULL
                          AND cont_name NOT IN (SELECT cont_name FROM wh_contracts WHERE cont_name IS NOT NULL))
         AS violations FROM wh_stations
  UNION ALL SELECT 'foreign_key', 'wh_facts', 'date_id',
         COUNT(*) FILTER (WHERE date_id IS NOT NULL
                          AND date_id NOT IN (SELECT date_id FROM wh_dates WHERE date_id IS NOT NULL)) FROM wh_facts
  UNION ALL SELECT 'foreign_key', 'wh_facts', 'station_id',
         COUNT(*) FILTER (WHERE station_id IS NOT NULL
                          AND station_id NOT IN (SELECT station_id FROM wh_stations WHERE station_id IS NOT NULL))
         FROM wh_facts
  UNION ALL SELECT 'foreign_key', 'wh_facts', 'cont_name',
         COUNT(*) FILTER (WHERE cont_name IS NOT NULL
                          AND cont_name NOT IN (SELECT cont_name FROM wh_contracts WHERE cont_name IS NOT NULL))
         FROM wh_facts
), other AS (
  SELECT 'positive' AS rule, 'wh_dates' AS table_name, 'date_id' AS column_name,
         COUNT(*) FILTER (WHERE date_id <= 0) AS violations FROM wh_dates
  UNION ALL SELECT 'width', 'wh_contracts', 'cont_name', COUNT(*) FILTER (WHERE length(rtrim(cont_name, ' ')) > 25) FROM wh_contracts
  UNION ALL SELECT 'width', 'wh_contracts', 'commercial_name',
         COUNT(*) FILTER (WHERE length(rtrim(commercial_name, ' ')) > 25) FROM wh_contracts
  UNION ALL SELECT 'width', 'wh_contracts', 'country_code',
         COUNT(*) FILTER (WHERE length(rtrim(country_code, ' ')) > 10) FROM wh_contracts
  UNION ALL SELECT 'width', 'wh_stations', 'cont_name', COUNT(*) FILTER (WHERE length(rtrim(cont_name, ' ')) > 25) FROM wh_stations
  UNION ALL SELECT 'width', 'wh_stations', 'station_name',
         COUNT(*) FILTER (WHERE length(rtrim(station_name, ' ')) > 100) FROM wh_stations
  UNION ALL SELECT 'width', 'wh_stations', 'station_address',
         COUNT(*) FILTER (WHERE length(rtrim(station_address, ' ')) > 200) FROM wh_stations
  UNION ALL SELECT 'width', 'wh_facts', 'station_status',
         COUNT(*) FILTER (WHERE length(rtrim(station_status, ' ')) > 25) FROM wh_facts
  UNION ALL SELECT 'width', 'wh_facts', 'cont_name', COUNT(*) FILTER (WHERE length(rtrim(cont_name, ' ')) > 25) FROM wh_facts
)
SELECT rule, table_name, column_name, CAST(violations AS BIGINT) AS violations FROM nn
UNION ALL SELECT rule, table_name, column_name, CAST(violations AS BIGINT) FROM uq
UNION ALL SELECT rule, table_name, column_name, CAST(violations AS BIGINT) FROM fk
UNION ALL SELECT rule, table_name, column_name, CAST(violations AS BIGINT) FROM other
"""

STATIONS_AFTER_RENAMES_SQL = """
WITH RECURSIVE r AS (
  SELECT change_id, requested_at, cont_name AS f, new_name AS t FROM contract_changes
  WHERE action = 'rename' AND new_name IS NOT NULL AND cont_name IS NOT NULL
), nxt AS (
  SELECT a.change_id AS from_id,
         (SELECT b.change_id FROM r b
          WHERE b.f = a.t AND (b.requested_at > a.requested_at
                               OR (b.requested_at = a.requested_at AND b.change_id > a.change_id))
          ORDER BY b.requested_at, b.change_id LIMIT 1) AS to_id
  FROM r a
), first_step AS (
  SELECT n.cont_name AS orig,
         (SELECT change_id FROM r WHERE r.f = n.cont_name ORDER BY requested_at, change_id LIMIT 1) AS cid
  FROM (SELECT DISTINCT cont_name FROM wh_stations WHERE cont_name IS NOT NULL) n
), walk(orig, cid) AS (
  SELECT orig, cid FROM first_step WHERE cid IS NOT NULL
  UNION ALL
  SELECT w.orig, x.to_id FROM walk w JOIN nxt x ON x.from_id = w.cid WHERE x.to_id IS NOT NULL
), final_name AS (
  SELECT w.orig, r.t AS final FROM walk w JOIN r ON r.change_id = w.cid JOIN nxt x ON x.from_id = w.cid
  WHERE x.to_id IS NULL
)
SELECT s.station_id, COALESCE(f.final, s.cont_name) AS cont_name, s.station_name, s.station_address,
       s.banking, s.bonus, s.latitude, s.longitude
FROM wh_stations s LEFT JOIN final_name f ON s.cont_name = f.orig
"""

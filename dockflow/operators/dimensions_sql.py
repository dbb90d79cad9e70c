"""Reference SQL (DuckDB dialect) for the dimensions built from landed documents.

Tables are registered under their stored names (``contract_docs``, ``station_docs``,
``wh_contracts``, ``wh_stations``, ``wh_facts``).  Tests run these and compare with the
DataFrame operators.
"""

_CONTRACT_ROWS = """
WITH docs AS (
  SELECT doc_id, fetched_at, json_extract(body, '$[*]') AS els
  FROM contract_docs WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), el AS (
  SELECT doc_id, fetched_at, unnest(els) AS e, generate_subscripts(els, 1) AS pos FROM docs
), rec AS (
  SELECT doc_id, fetched_at, pos,
         CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e ->> '$.name' END AS name,
         CASE WHEN json_type(e, '$.commercial_name') = 'VARCHAR' THEN e ->> '$.commercial_name' END AS commercial_name,
         CASE WHEN json_type(e, '$.country_code') = 'VARCHAR' THEN e ->> '$.country_code' END AS country_code
  FROM el WHERE json_type(e) = 'OBJECT'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, doc_id DESC, pos) AS rn
  FROM rec WHERE name IS NOT NULL
)
SELECT name AS Cont_name, commercial_name AS Commercial_name, country_code AS Country_code
FROM ranked WHERE rn = 1
"""

_STATION_ROWS = """
WITH docs AS (
  SELECT doc_id, fetched_at, json_extract(body, '$[*]') AS els
  FROM station_docs WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), el AS (
  SELECT doc_id, fetched_at, unnest(els) AS e, generate_subscripts(els, 1) AS pos FROM docs
), rec AS (
  SELECT doc_id, fetched_at, pos,
         CASE WHEN json_type(e, '$.number') IN ('BIGINT', 'UBIGINT')
                   AND CAST(e ->> '$.number' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(e ->> '$.number' AS INTEGER) END AS number,
         CASE WHEN json_type(e, '$.contract_name') = 'VARCHAR' THEN e ->> '$.contract_name' END AS contract_name,
         CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e ->> '$.name' END AS name,
         CASE WHEN json_type(e, '$.address') = 'VARCHAR' THEN e ->> '$.address' END AS address,
         CASE WHEN json_type(e, '$.banking') = 'BOOLEAN' THEN CAST(e ->> '$.banking' AS BOOLEAN) END AS banking,
         CASE WHEN json_type(e, '$.bonus') = 'BOOLEAN' THEN CAST(e ->> '$.bonus' AS BOOLEAN) END AS bonus,
         CASE WHEN json_type(e, '$.position') = 'OBJECT'
                   AND json_type(e, '$.position.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(e ->> '$.position.lat' AS DOUBLE) END AS lat,
         CASE WHEN json_type(e, '$.position') = 'OBJECT'
                   AND json_type(e, '$.position.lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(e ->> '$.position.lng' AS DOUBLE) END AS lng
  FROM el WHERE json_type(e) = 'OBJECT'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contract_name, name
                               ORDER BY fetched_at DESC, doc_id DESC, number IS NULL, number, pos) AS rn
  FROM rec WHERE contract_name IS NOT NULL AND name IS NOT NULL
)
SELECT contract_name AS Cont_name, name AS Station_name, address AS Station_address, banking AS Banking,
       bonus AS Bonus, lat AS Latitude, lng AS Longitude
FROM ranked WHERE rn = 1
"""

CONTRACT_DIMENSION_SQL = _CONTRACT_ROWS

STATION_DIMENSION_SQL = _STATION_ROWS

NEW_STATION_IDS_SQL = f"""
WITH s AS ({_STATION_ROWS}), new AS (
  SELECT Cont_name, Station_name FROM s
  WHERE NOT EXISTS (SELECT 1 FROM wh_stations w WHERE w.cont_name = s.Cont_name AND w.station_name = s.Station_name)
)
SELECT (SELECT COALESCE(MAX(station_id), 0) FROM wh_stations)
       + row_number() OVER (ORDER BY Cont_name COLLATE "C", Station_name COLLATE "C") AS Station_ID,
       Cont_name, Station_name
FROM new
"""

STATION_LOAD_REJECTS_SQL = f"""
WITH c AS ({_CONTRACT_ROWS}), accepted AS (
  SELECT Cont_name FROM c
  WHERE coalesce(length(rtrim(Cont_name, ' ')), 0) <= 25 AND coalesce(length(rtrim(Commercial_name, ' ')), 0) <= 25
    AND coalesce(length(rtrim(Country_code, ' ')), 0) <= 10
), contracts_after AS (
  SELECT cont_name FROM wh_contracts UNION SELECT Cont_name FROM accepted
), s AS ({_STATION_ROWS})
SELECT Cont_name, Station_name, Station_address,
       CASE WHEN coalesce(length(rtrim(Cont_name, ' ')), 0) > 25 OR coalesce(length(rtrim(Station_name, ' ')), 0) > 100
                 OR coalesce(length(rtrim(Station_address, ' ')), 0) > 200 THEN 'too_wide'
            WHEN Cont_name NOT IN (SELECT cont_name FROM contracts_after WHERE cont_name IS NOT NULL)
                 THEN 'unknown_contract' END AS rule
FROM s
WHERE coalesce(length(rtrim(Cont_name, ' ')), 0) > 25 OR coalesce(length(rtrim(Station_name, ' ')), 0) > 100
   OR coalesce(length(rtrim(Station_address, ' ')), 0) > 200
   OR Cont_name NOT IN (SELECT cont_name FROM contracts_after WHERE cont_name IS NOT NULL)
"""

WIDTH_VIOLATIONS_SQL = f"""
WITH c AS ({_CONTRACT_ROWS}), s AS ({_STATION_ROWS}), v AS (
  SELECT 'contract_dimension' AS table_name, 'Cont_name' AS column_name, Cont_name AS value, 25 AS w FROM c
  UNION ALL SELECT 'contract_dimension', 'Commercial_name', Commercial_name, 25 FROM c
  UNION ALL SELECT 'contract_dimension', 'Country_code', Country_code, 10 FROM c
  UNION ALL SELECT 'station_dimension', 'Cont_name', Cont_name, 25 FROM s
  UNION ALL SELECT 'station_dimension', 'Station_name', Station_name, 100 FROM s
  UNION ALL SELECT 'station_dimension', 'Station_address', Station_address, 200 FROM s
  UNION ALL SELECT 'wh_facts', 'station_status', station_status, 25 FROM wh_facts
  UNION ALL SELECT 'wh_facts', 'cont_name', cont_name, 25 FROM wh_facts
)
SELECT table_name, column_name, value, CAST(length(rtrim(value, ' ')) AS INTEGER) AS length, COUNT(*) AS rows
FROM v WHERE value IS NOT NULL AND length(rtrim(value, ' ')) > w
GROUP BY table_name, column_name, value
"""

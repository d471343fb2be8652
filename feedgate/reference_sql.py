"""Reference SQL (DuckDB dialect) stating what some jobs return, for testing them.

The SQL reads the input tables registered as views under their own names. The field
split is written with a pattern that DuckDB's regular expressions can express: it
reads a quoted field as running to the next quote, which equals the job's rule for
quoted fields that hold no quote inside.
"""

from __future__ import annotations

N_FIELDS = 25
KEY_FIELDS = ["_c4", "_c5", "_c6", "_c7", "_c8", "_c9", "_c10", "_c11", "_c14", "_c17", "_c18", "_c19", "_c24"]
FIELD_LIST = ", ".join(f"_c{i}" for i in range(N_FIELDS))

_FIELD_EXPRS = ",\n    ".join(
    f"nullif(CASE WHEN t[{i + 1}] LIKE '\"%\"' AND length(t[{i + 1}]) >= 2 "
    f"THEN substr(t[{i + 1}], 2, length(t[{i + 1}]) - 2) ELSE t[{i + 1}] END, '') AS _c{i}"
    for i in range(N_FIELDS))

# Lines of .dat files, one trailing carriage return removed, with their source.
LANDED_LINES_SQL = """
landed AS (
  SELECT l.file_id, l.line_no, f.system || '_' || f.feed AS source, l.line AS raw_line,
         CASE WHEN ends_with(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS line
  FROM landing_lines l JOIN landing_files f USING (file_id)
  WHERE ends_with(f.file_name, '.dat')
)"""

# Every non-blank landed line split into fields (scan_feed).
SCANNED_SQL = LANDED_LINES_SQL + f""",
tokens AS (
  SELECT file_id, line_no, source, raw_line,
         regexp_extract_all('|' || line, '\\|("[^"]*"|[^|]*)', 1) AS t
  FROM landed WHERE NOT regexp_matches(line, '^\\s*$')
),
scanned AS (
  SELECT file_id, line_no, source, raw_line, len(t) AS n_fields,
    {_FIELD_EXPRS}
  FROM tokens
)"""

# Batch rows: 25 fields, a date, and a partition key of at least a day's width.
BATCH_CTE = f"""
batch AS (
  SELECT file_id, line_no, source, coalesce(_c3, '') || coalesce(_c4, '') AS part_key, {FIELD_LIST}
  FROM scanned
  WHERE n_fields = 25 AND _c3 IS NOT NULL AND length(coalesce(_c3, '') || coalesce(_c4, '')) >= 8
)"""
BATCH_SQL = SCANNED_SQL + "," + BATCH_CTE

# Stored rows with the source and partition key of their file path.
STORED_SQL = f"""
stored AS (
  SELECT file_path,
         regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), 'Incoming_(.*?)_merge_', 1) AS source,
         split_part(file_path, '/', 2) AS part_key, split_part(file_path, '/', 3) AS part_day, {FIELD_LIST}
  FROM cdr_store
)"""

MATCH_CONDITION = " AND ".join(
    ["s.source = b.source", "s.part_key = b.part_key"]
    + [f"coalesce(s.{c}, '') = coalesce(b.{c}, '')" for c in KEY_FIELDS])

RECORD_KEY = " || ".join(f"coalesce({c}, '')" for c in KEY_FIELDS)

SCAN_FEED_SQL = f"WITH {SCANNED_SQL}\nSELECT file_id, line_no, source, n_fields, {FIELD_LIST} FROM scanned"

SCAN_DROP_MALFORMED_SQL = (f"WITH {SCANNED_SQL}\nSELECT file_id, line_no, source, {FIELD_LIST} "
                           f"FROM scanned WHERE n_fields = 25")

ADD_RECORD_KEY_SQL = (f"WITH {SCANNED_SQL}\nSELECT {RECORD_KEY} AS record_key, file_id, line_no, {FIELD_LIST} "
                      f"FROM scanned WHERE n_fields = 25")

ADD_PARTITION_KEY_SQL = (f"WITH {SCANNED_SQL}\nSELECT coalesce(_c3, '') || coalesce(_c4, '') AS part_key, "
                         f"file_id, line_no, {FIELD_LIST} FROM scanned WHERE n_fields = 25")

NEW_RECORDS_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}
SELECT b.* FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE {MATCH_CONDITION})"""

FLAG_EXISTING_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}
SELECT b.file_id, b.line_no, EXISTS (SELECT 1 FROM stored s WHERE {MATCH_CONDITION}) AS is_duplicate
FROM batch b"""

DUPLICATE_REPORT_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}
SELECT b.file_id, b.line_no, s.file_path, s.source, s.part_key, {", ".join(f"s._c{i}" for i in range(N_FIELDS))}
FROM batch b JOIN stored s ON {MATCH_CONDITION}"""

ROWS_IN_NEW_PARTITIONS_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}
SELECT b.* FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.source = b.source AND s.part_key = b.part_key)"""

NEW_RECORDS_CONCAT_KEY_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}
SELECT b.* FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.source = b.source AND s.part_key = b.part_key
                  AND {RECORD_KEY.replace("coalesce(", "coalesce(s.")} = {RECORD_KEY.replace("coalesce(", "coalesce(b.")})"""

DUPLICATE_RATE_BY_DAY_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL},
flags AS (SELECT b.source, substr(b.part_key, 1, 8) AS part_day,
                 EXISTS (SELECT 1 FROM stored s WHERE {MATCH_CONDITION}) AS dup FROM batch b)
SELECT source, part_day, count(*) AS n_batch, count(*) FILTER (WHERE dup) AS n_duplicate,
       (count(*) FILTER (WHERE dup))::DOUBLE / count(*) AS share
FROM flags GROUP BY source, part_day"""

UNION_RECORDS_SQL = f"""WITH {SCANNED_SQL}
SELECT 'stored' AS origin, {FIELD_LIST} FROM cdr_store
UNION ALL SELECT 'batch', {FIELD_LIST} FROM scanned WHERE n_fields = 25"""

SCAN_TEXT_FIELDS_SQL = f"""WITH {LANDED_LINES_SQL},
parts AS (SELECT file_id, line_no, string_split(line, '|') AS p FROM landed)
SELECT file_id, line_no, p[1] AS attr1, p[2] AS attr2 FROM parts WHERE len(p) >= 2"""

SCAN_SKIP_MARKERS_SQL = """
SELECT l.file_id, f.file_name, l.line_no,
       CASE WHEN ends_with(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS value
FROM landing_lines l JOIN landing_files f USING (file_id)
WHERE NOT starts_with(f.file_name, '_') AND NOT starts_with(f.file_name, '.')"""

LANDING_VALIDATION_SQL = f"""WITH {SCANNED_SQL},
status AS (
  SELECT l.file_id,
         CASE WHEN regexp_matches(l.line, '^\\s*$') THEN 'blank'
              WHEN s.n_fields < 25 THEN 'short' WHEN s.n_fields > 25 THEN 'long'
              WHEN s._c3 IS NULL OR length(coalesce(s._c3, '') || coalesce(s._c4, '')) < 8 THEN 'no_date'
              ELSE 'good' END AS status
  FROM landed l LEFT JOIN scanned s USING (file_id, line_no)
),
files AS (
  SELECT f.*, EXISTS (SELECT 1 FROM landing_files e WHERE e.system = f.system AND e.feed = f.feed
                      AND e.file_name = f.file_name
                      AND (e.landed_at < f.landed_at OR (e.landed_at = f.landed_at AND e.file_id < f.file_id)))
         AS relanded
  FROM landing_files f WHERE ends_with(f.file_name, '.dat')
)
SELECT f.file_id, f.system || '_' || f.feed AS source,
       count(s.status) AS n_lines,
       count(*) FILTER (WHERE s.status = 'blank') AS n_blank,
       count(*) FILTER (WHERE s.status = 'short') AS n_short,
       count(*) FILTER (WHERE s.status = 'long') AS n_long,
       count(*) FILTER (WHERE s.status = 'no_date') AS n_no_date,
       count(*) FILTER (WHERE s.status = 'good') AS n_good, f.relanded
FROM files f LEFT JOIN status s USING (file_id)
GROUP BY f.file_id, f.system, f.feed, f.relanded"""

FILE_INVENTORY_SQL = f"""WITH {STORED_SQL}
SELECT file_path, any_value(source) AS source, any_value(part_key) AS part_key,
       any_value(part_day) AS part_day, count(*) AS n_rows
FROM stored GROUP BY file_path"""

PARTITION_INVENTORY_SQL = """
SELECT split_part(file_path, '/', 3) AS part_day, count(DISTINCT split_part(file_path, '/', 2)) AS n_part_keys,
       count(DISTINCT file_path) AS n_files, count(*) AS n_rows
FROM cdr_store GROUP BY 1"""

MISFILED_STORE_ROWS_SQL = """
SELECT file_path, _c0, _c3, _c4, split_part(file_path, '/', 2) AS path_part_key FROM cdr_store
WHERE split_part(file_path, '/', 2) <> coalesce(_c3, '') || coalesce(_c4, '')"""

LEGACY_TIME_ROWS_SQL = """
SELECT file_path, _c0, _c3, _c4, coalesce(_c3, '') || lpad(_c4, 6, '0') AS fixed_part_key FROM cdr_store
WHERE regexp_matches(_c4, '^[0-9]{1,5}$')"""

STORE_INTERNAL_DUPLICATES_SQL = f"""WITH {STORED_SQL}
SELECT source, part_key, {", ".join(f"coalesce({c}, '') AS {c}" for c in KEY_FIELDS)},
       count(*) AS n_rows, count(DISTINCT (file_path, {FIELD_LIST})) AS n_distinct
FROM stored GROUP BY source, part_key, {", ".join(f"coalesce({c}, '')" for c in KEY_FIELDS)}
HAVING count(*) >= 2"""

# Typed subscriber records split from .csv lines.
TYPED_SQL = """
typed_split AS (
  SELECT l.file_id, l.line_no, l.line, string_split(l.line, ',') AS f
  FROM subscriber_lines l JOIN landing_files lf USING (file_id) WHERE ends_with(lf.file_name, '.csv')
),
typed AS (
  SELECT file_id, line_no, line, len(f) AS n_fields,
         CASE WHEN regexp_matches(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
         f[2] AS name,
         CASE WHEN regexp_matches(f[3], '^-?[0-9]+$') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
         f[4] AS date,
         CASE WHEN length(f[4]) >= 10 THEN substr(f[4], 1, 10) END AS day
  FROM typed_split
),
typed_batch AS (
  SELECT file_id, line_no, id, name, age, date, day FROM typed
  WHERE n_fields >= 4 AND id IS NOT NULL AND age IS NOT NULL
),
typed_store AS (
  SELECT day_dir AS day,
         CASE WHEN regexp_matches(string_split(line, ',')[1], '^-?[0-9]+$')
              THEN TRY_CAST(string_split(line, ',')[1] AS INTEGER) END AS id,
         string_split(line, ',')[2] AS name,
         CASE WHEN regexp_matches(string_split(line, ',')[3], '^-?[0-9]+$')
              THEN TRY_CAST(string_split(line, ',')[3] AS INTEGER) END AS age
  FROM subscriber_store
)"""

SCAN_TYPED_RECORDS_SQL = f"WITH {TYPED_SQL}\nSELECT * FROM typed_batch"

DUPLICATES_BY_COLUMNS_SQL = f"""WITH {TYPED_SQL}
SELECT b.file_id, b.line_no, b.day, b.id::VARCHAR || b.name || b.age::VARCHAR AS record_key
FROM typed_batch b JOIN typed_store s ON b.day = s.day AND b.id = s.id AND b.name = s.name AND b.age = s.age"""

ROWS_IN_KNOWN_PARTITIONS_SQL = f"""WITH {TYPED_SQL}
SELECT * FROM typed_batch WHERE day IN (SELECT day_dir FROM subscriber_days)"""

TYPED_NEW_RECORDS_SQL = f"""WITH {TYPED_SQL}
SELECT * FROM typed_batch b WHERE day IN (SELECT day_dir FROM subscriber_days)
AND NOT EXISTS (SELECT 1 FROM typed_store s WHERE b.day = s.day AND b.id = s.id AND b.name = s.name
                AND b.age = s.age)"""

COUNT_RECORDS_SQL = f"""WITH {TYPED_SQL}
SELECT (SELECT count(*) FROM typed_batch) AS n_rows, (SELECT count(*) FROM typed_split) AS n_lines"""

QUARANTINE_TYPED_LINES_SQL = f"""WITH {TYPED_SQL}
SELECT file_id, line_no, line,
       CASE WHEN n_fields < 4 THEN 'short' WHEN id IS NULL THEN 'bad_id' WHEN age IS NULL THEN 'bad_age'
            WHEN day IS NULL THEN 'no_day' ELSE 'unknown_day' END AS reason
FROM typed
WHERE n_fields < 4 OR id IS NULL OR age IS NULL OR day IS NULL
   OR day NOT IN (SELECT day_dir FROM subscriber_days)"""

TYPED_PARTITION_INVENTORY_SQL = """
SELECT coalesce(d.day_dir, s.day_dir) AS day_dir, coalesce(s.n, 0) AS n_files, d.day_dir IS NOT NULL AS listed
FROM subscriber_days d FULL JOIN (SELECT day_dir, count(*) AS n FROM subscriber_store GROUP BY 1) s
  ON d.day_dir = s.day_dir"""

INGEST_FEED_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}
SELECT 'stored' AS origin, source, substr(part_key, 1, 8) AS part_day, part_key, {FIELD_LIST} FROM stored
UNION ALL
SELECT 'added', b.source, substr(b.part_key, 1, 8), b.part_key, {", ".join(f"b._c{i}" for i in range(N_FIELDS))}
FROM batch b WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE {MATCH_CONDITION})"""

SCAN_TOUCHED_PARTITIONS_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}
SELECT s.file_path, s.source, substr(s.part_key, 1, 8) AS part_day, s.part_key, {", ".join(f"s._c{i}" for i in range(N_FIELDS))}
FROM stored s WHERE EXISTS (SELECT 1 FROM batch b WHERE b.source = s.source
                            AND substr(b.part_key, 1, 8) = substr(s.part_key, 1, 8))"""

PREVIEW_SQL = f"""WITH {BATCH_SQL}
SELECT * FROM batch ORDER BY _c0 ASC NULLS LAST, file_id, line_no LIMIT 20"""

CONCAT_KEY_COLLISIONS_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}
SELECT b.file_id, b.line_no, s.file_path, s._c0 AS stored_c0, {RECORD_KEY.replace("coalesce(", "coalesce(b.")} AS record_key
FROM batch b JOIN stored s ON s.source = b.source AND s.part_key = b.part_key
 AND {RECORD_KEY.replace("coalesce(", "coalesce(s.")} = {RECORD_KEY.replace("coalesce(", "coalesce(b.")}
WHERE NOT ({" AND ".join(f"coalesce(s.{c}, '') = coalesce(b.{c}, '')" for c in KEY_FIELDS)})"""

EXPAND_KEY_GROUPS_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL},
fresh AS (SELECT b.* FROM batch b WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE {MATCH_CONDITION})),
groups AS (SELECT DISTINCT source, part_key AS target_part_key, {RECORD_KEY} AS record_key FROM fresh)
SELECT g.target_part_key, b.file_id, b.line_no, b.part_key, b.source
FROM groups g JOIN batch b ON b.source = g.source AND {RECORD_KEY.replace("coalesce(", "coalesce(b.")} = g.record_key"""

DEDUPE_WITHIN_BATCH_SQL = f"""WITH {BATCH_SQL},
ranked AS (
  SELECT b.*, row_number() OVER (
           PARTITION BY b.source, b.part_key, {", ".join(f"coalesce(b.{c}, '')" for c in KEY_FIELDS)}
           ORDER BY f.landed_at, b.file_id, b.line_no) AS rn
  FROM batch b JOIN landing_files f USING (file_id)
)
SELECT file_id, line_no, source, part_key, {FIELD_LIST} FROM ranked WHERE rn = 1"""

REPLAYED_FILES_SQL = """
WITH data AS (SELECT * FROM landing_files WHERE ends_with(file_name, '.dat')),
firsts AS (
  SELECT system, feed, file_name, arg_min(file_id, (landed_at, file_id)) AS first_file_id
  FROM data GROUP BY system, feed, file_name
),
replays AS (
  SELECT d.file_id, d.file_name, f.first_file_id FROM data d JOIN firsts f USING (system, feed, file_name)
  WHERE d.file_id <> f.first_file_id
),
texts AS (
  SELECT file_id, count(*) AS n_lines, string_agg(line_no::VARCHAR || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM landing_lines GROUP BY file_id
)
SELECT r.file_id, r.file_name, r.first_file_id, coalesce(t.n_lines, 0) AS n_lines,
       coalesce(t.body, '') = coalesce(ft.body, '') AS same_lines
FROM replays r LEFT JOIN texts t ON t.file_id = r.file_id LEFT JOIN texts ft ON ft.file_id = r.first_file_id"""

LATE_ARRIVALS_SQL = f"""WITH {BATCH_SQL},
dated AS (
  SELECT b.file_id, b.line_no, substr(b.part_key, 1, 8) AS part_day,
         try_strptime(substr(b.part_key, 1, 8), '%Y%m%d')::DATE AS call_day, f.landed_at::DATE AS landed
  FROM batch b JOIN landing_files f USING (file_id)
)
SELECT file_id, line_no, part_day, strftime(landed, '%Y%m%d') AS landed_day,
       (landed - call_day)::INTEGER AS days_late
FROM dated WHERE call_day IS NOT NULL AND (landed - call_day) > 3"""

ADD_TARGET_PATH_SQL = f"""WITH {BATCH_SQL}
SELECT file_id, line_no, 'cdrstore/' || part_key || '/' || substr(part_key, 1, 8) || '/Incoming_' || source
       || '_merge_' || part_key || '.dat' AS target_path FROM batch"""

DROP_HELPER_COLUMNS_SQL = f"WITH {SCANNED_SQL}\nSELECT {FIELD_LIST} FROM scanned WHERE n_fields = 25"

ADD_DAY_PARTITION_SQL = f"""WITH {TYPED_SQL}
SELECT day AS part_day, file_id, line_no, id, name, age, date FROM typed_batch"""

QUARANTINE_BAD_LINES_SQL = f"""WITH {SCANNED_SQL}
SELECT file_id, line_no, raw_line AS line,
       CASE WHEN n_fields < 25 THEN 'short' WHEN n_fields > 25 THEN 'long'
            WHEN _c3 IS NULL THEN 'no_date' ELSE 'short_partition' END AS reason
FROM scanned
WHERE n_fields <> 25 OR _c3 IS NULL OR length(coalesce(_c3, '') || coalesce(_c4, '')) < 8"""

FRESH_SQL = f"""fresh AS (SELECT b.* FROM batch b WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE {MATCH_CONDITION}))"""

MATCH_KEYS = ", ".join(f"coalesce({c}, '')" for c in KEY_FIELDS)

INGESTED_SQL = f"""ingested AS (
  SELECT 'stored' AS origin, source, substr(part_key, 1, 8) AS part_day, part_key, {FIELD_LIST} FROM stored
  UNION ALL
  SELECT 'added', source, substr(part_key, 1, 8), part_key, {FIELD_LIST} FROM fresh
)"""

INGEST_WITH_REPORT_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}, {FRESH_SQL}
SELECT 'duplicate' AS status, b.file_id, b.line_no, s.source, s.part_key, {", ".join(f"s._c{i}" for i in range(N_FIELDS))}
FROM batch b JOIN stored s ON {MATCH_CONDITION}
UNION ALL
SELECT 'new', file_id, line_no, source, part_key, {FIELD_LIST} FROM fresh"""

PARTITION_STATS_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}, {FRESH_SQL}, {INGESTED_SQL}
SELECT source, part_day, count(*) AS n_rows, count(*) FILTER (WHERE origin = 'added') AS n_added,
       count(DISTINCT part_key) AS n_part_keys, count(DISTINCT (part_key, {MATCH_KEYS})) AS n_keys
FROM ingested GROUP BY source, part_day"""

TOP_CALLERS_PER_DAY_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}, {FRESH_SQL}, {INGESTED_SQL},
counts AS (SELECT part_day, _c5, count(*) AS n_rows FROM ingested WHERE _c5 IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY part_day ORDER BY n_rows DESC, _c5) AS rank FROM counts)
SELECT part_day, rank::INTEGER AS rank, _c5 AS calling_number, n_rows FROM ranked WHERE rank <= 5"""

# Rows added when the batch arrives in steps: not stored, and in the earliest step that
# holds their key (repeats within that step all count).
STEPPED_SQL = """stepped AS (
  SELECT b.*, rank() OVER (PARTITION BY b.source, b.part_key, {keys} ORDER BY {order}) AS step_rank
  FROM batch_steps b
),
added AS (
  SELECT * FROM stepped b WHERE step_rank = 1 AND NOT EXISTS (SELECT 1 FROM stored s WHERE {cond})
)"""

RUN_STEPS_SQL = ("batch_steps AS (SELECT b.*, f.run_id FROM batch b JOIN landing_files f USING (file_id)), "
                 + STEPPED_SQL.format(keys=", ".join(f"coalesce(b.{c}, '')" for c in KEY_FIELDS),
                                      order="b.run_id", cond=MATCH_CONDITION))

INGEST_ALL_RUNS_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}, {RUN_STEPS_SQL}
SELECT NULL::INTEGER AS added_run, source, part_key, {FIELD_LIST} FROM stored
UNION ALL SELECT run_id, source, part_key, {FIELD_LIST} FROM added"""

LINE_STATUS_SQL = SCANNED_SQL + """,
status AS (
  SELECT l.file_id, l.source,
         CASE WHEN regexp_matches(l.line, '^\\s*$') THEN 'blank'
              WHEN s.n_fields <> 25 OR s._c3 IS NULL OR length(coalesce(s._c3, '') || coalesce(s._c4, '')) < 8
              THEN 'rejected' ELSE 'good' END AS status
  FROM landed l LEFT JOIN scanned s USING (file_id, line_no)
)"""

INGEST_SUMMARY_BY_RUN_SQL = f"""WITH {LINE_STATUS_SQL}, {BATCH_CTE.strip()}, {STORED_SQL}, {RUN_STEPS_SQL},
lines_per_run AS (
  SELECT f.run_id, st.source, count(*) AS n_lines, count(*) FILTER (WHERE st.status = 'rejected') AS n_rejected,
         count(*) FILTER (WHERE st.status = 'good') AS n_batch
  FROM status st JOIN landing_files f USING (file_id) WHERE st.status <> 'blank' GROUP BY 1, 2
),
new_per_run AS (SELECT run_id, source, count(*) AS n_new FROM added GROUP BY 1, 2)
SELECT l.run_id, l.source, l.n_lines, l.n_rejected, l.n_batch - coalesce(n.n_new, 0) AS n_duplicate,
       coalesce(n.n_new, 0) AS n_new
FROM lines_per_run l LEFT JOIN new_per_run n USING (run_id, source)"""

NEW_PARTITIONS_BY_RUN_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}, {RUN_STEPS_SQL},
per_run AS (SELECT run_id, source, substr(part_key, 1, 8) AS part_day, count(*) AS n_added FROM added GROUP BY 1, 2, 3),
firsts AS (SELECT source, part_day, min(run_id) AS run_id FROM per_run GROUP BY 1, 2)
SELECT p.run_id, p.source, p.part_day, p.n_added FROM per_run p JOIN firsts f USING (source, part_day, run_id)
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.source = p.source AND substr(s.part_key, 1, 8) = p.part_day)"""

WRITE_DELIMITED_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}, {FRESH_SQL}
SELECT {FIELD_LIST} FROM fresh"""

WRITE_PARTITIONED_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}, {FRESH_SQL}
SELECT substr(part_key, 1, 8) AS part_day, part_key, source, {FIELD_LIST} FROM fresh"""

WRITE_NAMED_RECORDS_SQL = f"""WITH {TYPED_SQL}
SELECT day AS part_day, id::VARCHAR || name || age::VARCHAR || date AS record_name,
       id::VARCHAR || ',' || name || ',' || age::VARCHAR || ',' || date AS line
FROM typed_batch WHERE day IS NOT NULL"""

COMPACT_STORE_SQL = f"""WITH {STORED_SQL}
SELECT source, substr(part_key, 1, 8) AS part_day, part_key, {FIELD_LIST} FROM stored"""

RELOCATE_MISFILED_ROWS_SQL = f"""WITH {STORED_SQL}
SELECT source, substr(coalesce(_c3, '') || coalesce(_c4, ''), 1, 8) AS part_day,
       coalesce(_c3, '') || coalesce(_c4, '') AS part_key, {FIELD_LIST} FROM stored"""

MERGE_PARTITIONS_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL}, {FRESH_SQL},
new_parts AS (SELECT source, substr(part_key, 1, 8) AS part_day, count(*) AS n FROM fresh GROUP BY 1, 2),
old_parts AS (SELECT source, part_day, count(*) AS n, count(DISTINCT file_path) AS n_files FROM stored GROUP BY 1, 2)
SELECT coalesce(o.source, n.source) AS source, coalesce(o.part_day, n.part_day) AS part_day,
       coalesce(o.n, 0) + coalesce(n.n, 0) AS n_rows,
       CASE WHEN n.n IS NOT NULL THEN 1 ELSE o.n_files END AS n_files, n.n IS NOT NULL AS touched
FROM old_parts o FULL JOIN new_parts n ON o.source = n.source AND o.part_day = n.part_day"""

INGEST_TYPED_RECORDS_SQL = f"""WITH {TYPED_SQL},
stored_full AS (
  SELECT day_dir AS day,
         CASE WHEN regexp_matches(string_split(line, ',')[1], '^-?[0-9]+$')
              THEN TRY_CAST(string_split(line, ',')[1] AS INTEGER) END AS id,
         string_split(line, ',')[2] AS name,
         CASE WHEN regexp_matches(string_split(line, ',')[3], '^-?[0-9]+$')
              THEN TRY_CAST(string_split(line, ',')[3] AS INTEGER) END AS age,
         string_split(line, ',')[4] AS date
  FROM subscriber_store
)
SELECT 'stored' AS origin, day, id, name, age, date FROM stored_full
UNION ALL
SELECT 'added', day, id, name, age, date FROM typed_batch b WHERE day IN (SELECT day_dir FROM subscriber_days)
AND NOT EXISTS (SELECT 1 FROM typed_store s WHERE b.day = s.day AND b.id = s.id AND b.name = s.name
                AND b.age = s.age)"""

# The date rule as a pattern: the letters become digit classes for the shape test, and
# year, month and day, taken from the letters' positions, must name a calendar date.
DATE_REGEX = ("'^' || replace(replace(replace({p}, 'yyyy', '[0-9]{{4}}'), 'MM', '[0-9]{{2}}'), "
              "'dd', '[0-9]{{2}}') || '$'")
DATE_PARTS = ("substr({v}, strpos({p}, 'yyyy'), 4) || '-' || substr({v}, strpos({p}, 'MM'), 2) || '-' || "
              "substr({v}, strpos({p}, 'dd'), 2)")
NORMALIZED_DAY = ("CASE WHEN regexp_matches({v}, " + DATE_REGEX + ") THEN strftime(try_strptime("
                  + DATE_PARTS + ", '%Y-%m-%d'), '%Y%m%d') END")

NORMALIZE_DATES_SQL = f"""WITH {BATCH_SQL}
SELECT file_id, line_no, {NORMALIZED_DAY.format(v="_c15", p="'dd/MM/yyyy'")} AS day FROM batch"""

REGISTER_DATE_FUNCTION_SQL = f"""WITH {BATCH_SQL}
SELECT b.file_id, b.line_no, {NORMALIZED_DAY.format(v="b._c15", p="fs.bill_date_pattern")} AS bill_day
FROM batch b LEFT JOIN feed_specs fs ON b.source = fs.system || '_' || fs.feed"""

ROWS_TO_LINES_SQL = f"""WITH {BATCH_SQL}
SELECT file_id, line_no, concat_ws(',', part_key, {RECORD_KEY}, {", ".join(f"coalesce(_c{i}, 'null')" for i in range(N_FIELDS))}) AS line
FROM batch"""

EXTRACT_FIELDS_SQL = f"""WITH {BATCH_SQL},
rendered AS (
  SELECT file_id, line_no,
         string_split(concat_ws(',', part_key, {RECORD_KEY}, {", ".join(f"coalesce(_c{i}, 'null')" for i in range(N_FIELDS))}), ',') AS f
  FROM batch
)
SELECT file_id, line_no, trim(f[1], ' ') AS part_key, trim(f[2], ' ') AS record_key FROM rendered"""

FILTER_BY_KEY_SQL = f"""WITH {SCANNED_SQL},
keyed AS (SELECT {RECORD_KEY} AS record_key, file_id, line_no, {FIELD_LIST} FROM scanned WHERE n_fields = 25)
SELECT * FROM keyed WHERE record_key = (SELECT min(record_key) FROM keyed)"""

SCAN_STORED_FILE_SQL = f"""
SELECT {RECORD_KEY} AS record_key, {FIELD_LIST} FROM cdr_store
WHERE file_path = (SELECT min(file_path) FROM cdr_store)"""

_INFER_PARTS = "\nUNION ALL ".join(
    f"""SELECT '_c{i}' AS field, count(_c{i}) AS n_values,
  CASE WHEN count(_c{i}) = 0 THEN 'STRING'
       WHEN bool_and(_c{i} IS NULL OR (regexp_matches(_c{i}, '^-?[0-9]+$') AND TRY_CAST(_c{i} AS INTEGER) IS NOT NULL)) THEN 'INT'
       WHEN bool_and(_c{i} IS NULL OR (regexp_matches(_c{i}, '^-?[0-9]+$') AND TRY_CAST(_c{i} AS BIGINT) IS NOT NULL)) THEN 'BIGINT'
       WHEN bool_and(_c{i} IS NULL OR regexp_matches(_c{i}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')) THEN 'DOUBLE'
       ELSE 'STRING' END AS inferred_type
FROM good"""
    for i in range(N_FIELDS))

SCAN_INFER_SCHEMA_SQL = f"""WITH {SCANNED_SQL},
good AS (SELECT * FROM scanned WHERE n_fields = 25)
{_INFER_PARTS}"""

LOAD_LEDGER_SQL = f"""WITH {LINE_STATUS_SQL}, {BATCH_CTE.strip()}, {STORED_SQL}, {RUN_STEPS_SQL},
per_run AS (
  SELECT f.run_id, count(*) FILTER (WHERE st.status = 'rejected') AS n_rejected,
         count(*) FILTER (WHERE st.status = 'good') AS n_batch
  FROM status st JOIN landing_files f USING (file_id) GROUP BY 1
),
new_per_run AS (SELECT run_id, count(*) AS n_new FROM added GROUP BY 1)
SELECT 'run-' || p.run_id AS load_id, coalesce(n.n_new, 0) AS n_new, p.n_batch - coalesce(n.n_new, 0) AS n_duplicate,
       p.n_rejected, coalesce(n.n_new, 0) AS n_in_store
FROM per_run p LEFT JOIN new_per_run n USING (run_id)"""

LATE_ROWS_BY_LAG_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL},
dated AS (
  SELECT b.source, (f.landed_at::DATE - try_strptime(substr(b.part_key, 1, 8), '%Y%m%d')::DATE)::INTEGER AS days_late,
         EXISTS (SELECT 1 FROM stored s WHERE {MATCH_CONDITION}) AS dup
  FROM batch b JOIN landing_files f USING (file_id)
),
counts AS (SELECT source, days_late, count(*) AS n_rows, count(*) FILTER (WHERE NOT dup) AS n_new
           FROM dated WHERE days_late IS NOT NULL GROUP BY ALL)
SELECT source, days_late, n_rows, n_new,
       (sum(n_rows) OVER (PARTITION BY source ORDER BY days_late))::DOUBLE / sum(n_rows) OVER (PARTITION BY source) AS share_within
FROM counts"""

INGEST_STORE_AUDIT_SQL = """
WITH entries AS (SELECT * FROM store_loads QUALIFY row_number() OVER (
  PARTITION BY load_id ORDER BY committed_at DESC, entry_id DESC) = 1),
present AS (SELECT load_id, count(*) AS n FROM loaded_rows GROUP BY load_id)
SELECT load_id, n_new, n_duplicate, n_rejected, coalesce(n, 0) AS n_present,
       CASE WHEN entry_id IS NULL THEN 'not_in_ledger' WHEN n_new IS NULL THEN 'no_count'
            WHEN coalesce(n, 0) < n_new THEN 'rows_missing' WHEN coalesce(n, 0) > n_new THEN 'rows_extra' ELSE 'ok' END AS status
FROM entries FULL JOIN present USING (load_id)"""

_PAYLOAD = [i for i in range(N_FIELDS) if f"_c{i}" not in KEY_FIELDS]
SKIPPED_UPDATES_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL},
pairs AS (SELECT b.file_id, b.line_no, b.source, b.part_key,
  {", ".join(f"coalesce(b._c{i}, '') = coalesce(s._c{i}, '') AS e{i}" for i in _PAYLOAD)}
  FROM batch b JOIN stored s ON {MATCH_CONDITION})
SELECT file_id, line_no, source, part_key, count(*) AS n_stored,
       list_filter([{", ".join(f"CASE WHEN NOT bool_or(e{i}) THEN {i} END" for i in _PAYLOAD)}], lambda x: x IS NOT NULL) AS changed
FROM pairs GROUP BY ALL HAVING NOT bool_or({" AND ".join(f"e{i}" for i in _PAYLOAD)})"""

# The run-by-run store as if run 5 had never landed.
WITHDRAW_RUN_SQL = INGEST_ALL_RUNS_SQL.replace("landing_files", "kept_files").replace(
    "WITH ", "WITH kept_files AS (SELECT * FROM landing_files WHERE run_id <> 5), ", 1)

_BATCH_STEPS = STEPPED_SQL.format(keys=", ".join(f"coalesce(b.{c}, '')" for c in KEY_FIELDS), order="b.batch_no", cond=MATCH_CONDITION)
INGEST_BACKLOG_SQL = f"""WITH RECURSIVE sized AS (
  SELECT file_id, n_bytes, row_number() OVER (ORDER BY landed_at, file_id) AS place,
         floor(sum(n_bytes) OVER () / 5) AS bound
  FROM backlog_files WHERE ends_with(file_name, '.dat')
),
cuts AS (
  SELECT place, file_id, n_bytes, n_bytes AS held, 1 AS batch_no FROM sized WHERE place = 1
  UNION ALL
  SELECT s.place, s.file_id, s.n_bytes, CASE WHEN held + s.n_bytes > bound THEN s.n_bytes ELSE held + s.n_bytes END,
         CASE WHEN held + s.n_bytes > bound THEN batch_no + 1 ELSE batch_no END
  FROM cuts c JOIN sized s ON s.place = c.place + 1
),
{BATCH_SQL.replace("landing_", "backlog_")}, {STORED_SQL},
batch_steps AS (SELECT b.*, c.batch_no FROM batch b JOIN cuts c USING (file_id)),
{_BATCH_STEPS}
SELECT batch_no, count(*) AS n_files, sum(n_bytes)::BIGINT AS n_bytes,
       (SELECT count(*) FROM batch_steps b WHERE b.batch_no = c.batch_no) AS n_rows,
       (SELECT count(*) FROM added a WHERE a.batch_no = c.batch_no) AS n_added
FROM cuts c GROUP BY batch_no"""

# Call records compare by their key fields run together; subscriber lines by id, name and age.
INGEST_BY_FEED_SPECS_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL},
registered AS (
  SELECT f.feed, l.file_id, l.line_no,
         list_transform(string_split(regexp_replace(l.line, chr(13) || '$', ''), ','), lambda x: nullif(x, '')) AS fields
  FROM subscriber_lines l JOIN landing_files f USING (file_id) JOIN feed_specs USING (feed)
  WHERE ends_with(f.file_name, '.csv') AND NOT regexp_matches(l.line, '^\\s*$')
),
people AS (SELECT *, substr(fields[4], 1, 10) AS partition, coalesce(fields[1], '') || coalesce(fields[2], '') || coalesce(fields[3], '') AS k
           FROM registered WHERE len(fields) = 4 AND length(substr(fields[4], 1, 10)) >= 10),
known AS (SELECT DISTINCT day_dir, array_to_string(string_split(line, ',')[1:3], '') AS k FROM subscriber_store)
SELECT f.feed, b.file_id, b.line_no, b.part_key AS partition, [{", ".join(f"b._c{i}" for i in range(N_FIELDS))}] AS fields
FROM batch b JOIN landing_files f USING (file_id) JOIN feed_specs USING (feed)
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.source = b.source AND s.part_key = b.part_key
                  AND {RECORD_KEY.replace("coalesce(", "coalesce(s.")} = {RECORD_KEY.replace("coalesce(", "coalesce(b.")})
UNION ALL
SELECT feed, file_id, line_no, partition, fields FROM people p
WHERE NOT EXISTS (SELECT 1 FROM known n WHERE n.day_dir = p.partition AND n.k = p.k)"""

_B_KEYS = ", ".join(f"coalesce(b.{c}, '')" for c in KEY_FIELDS)
UPSERT_FEED_SQL = f"""WITH {BATCH_SQL}, {STORED_SQL},
latest AS (
  SELECT b.* FROM batch b JOIN landing_files f USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY b.source, b.part_key, {_B_KEYS}
                             ORDER BY f.landed_at DESC, b.file_id DESC, b.line_no DESC) = 1
),
known AS (
  SELECT b.file_id, b.line_no, bool_and({" AND ".join(f"coalesce(b._c{i}, '') = coalesce(s._c{i}, '')" for i in range(N_FIELDS))}) AS same
  FROM latest b JOIN stored s ON {MATCH_CONDITION} GROUP BY ALL
),
updated AS (SELECT b.* FROM latest b JOIN known k USING (file_id, line_no) WHERE NOT k.same)
SELECT 'stored' AS origin, NULL::BIGINT AS file_id, NULL::INTEGER AS line_no, source, substr(part_key, 1, 8) AS part_day, part_key, {FIELD_LIST}
FROM stored s WHERE NOT EXISTS (SELECT 1 FROM updated b WHERE {MATCH_CONDITION})
UNION ALL SELECT 'updated', file_id, line_no, source, substr(part_key, 1, 8), part_key, {FIELD_LIST} FROM updated
UNION ALL SELECT 'added', file_id, line_no, source, substr(part_key, 1, 8), part_key, {FIELD_LIST}
FROM latest ANTI JOIN known USING (file_id, line_no)"""

_VERSION_STEPS = STEPPED_SQL.format(keys=_B_KEYS, order="b.landed_at, b.file_id", cond=MATCH_CONDITION)
APPLY_RESENT_FILES_SQL = f"""WITH {BATCH_SQL.replace("landing_", "backlog_")}, {STORED_SQL},
last_versions AS (
  SELECT file_id, landed_at FROM backlog_files WHERE ends_with(file_name, '.dat')
  QUALIFY row_number() OVER (PARTITION BY system, feed, file_name ORDER BY landed_at DESC, file_id DESC) = 1
),
batch_steps AS (SELECT b.*, v.landed_at FROM batch b JOIN last_versions v USING (file_id)),
{_VERSION_STEPS}
SELECT NULL::BIGINT AS added_file_id, source, part_key, {FIELD_LIST} FROM stored
UNION ALL SELECT file_id, source, part_key, {FIELD_LIST} FROM added"""

# Every record of a table ``dirty`` (source, part_key, fields) once, with times and partitions repaired.
CLEAN_SQL = f"""padded AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(_c4, '[0-9]{{1,5}}') THEN lpad(_c4, 6, '0') ELSE _c4 END AS _c4) FROM dirty
),
repaired AS (
  SELECT source, CASE WHEN length(concat(_c3, _c4)) >= 8 THEN concat(_c3, _c4) ELSE part_key END AS part_key,
         {", ".join(f"nullif(_c{i}, '') AS _c{i}" for i in range(N_FIELDS))}
  FROM padded
),
clean AS (
  SELECT source, substr(part_key, 1, 8) AS part_day, part_key, {FIELD_LIST},
         count(*) OVER (PARTITION BY source, part_key, {", ".join(KEY_FIELDS)}) AS n_rows
  FROM repaired
  QUALIFY row_number() OVER (PARTITION BY source, part_key, {", ".join(KEY_FIELDS)}
                             ORDER BY {", ".join(f"_c{i} ASC NULLS LAST" for i in range(N_FIELDS))}) = 1
)"""
DEDUPLICATE_STORE_SQL = f"""WITH {STORED_SQL}, dirty AS (SELECT source, part_key, {FIELD_LIST} FROM stored), {CLEAN_SQL}
SELECT * FROM clean"""

MONTHLY_BILLS_SQL = f"""WITH ingested AS ({INGEST_FEED_SQL}),
dirty AS (SELECT source, part_key, {FIELD_LIST} FROM ingested), {CLEAN_SQL},
calls AS (
  SELECT nullif(trim(b._c5, ' '), '') AS calling_number, b._c23 AS currency,
         substr({NORMALIZED_DAY.format(v="b._c15", p="fs.bill_date_pattern")}, 1, 6) AS bill_month,
         CASE WHEN regexp_full_match(b._c12, '[0-9]{{1,18}}([.][0-9]{{1,6}})?') THEN b._c12::DECIMAL(24, 6) END AS charge
  FROM clean b LEFT JOIN feed_specs fs ON b.source = fs.system || '_' || fs.feed
)
SELECT calling_number, bill_month, currency, count(*) AS n_calls, count(*) - count(charge) AS n_unpriced,
       coalesce(sum(charge), 0)::DECIMAL(38, 6) AS total_charge
FROM calls GROUP BY ALL"""

SUBSCRIBER_HISTORY_SQL = """WITH lines AS (
  SELECT string_split(l.line, ',') AS f FROM subscriber_lines l JOIN landing_files USING (file_id) WHERE ends_with(file_name, '.csv')
  UNION ALL SELECT string_split(line, ',') FROM subscriber_store
),
records AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS age, f[4] AS date FROM lines
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
    AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(f[4] AS TIMESTAMP) IS NOT NULL
),
moments AS (SELECT * FROM records WHERE id IS NOT NULL AND age IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY name DESC, age DESC) = 1),
runs AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date)
                   - row_number() OVER (PARTITION BY id, name, age ORDER BY date) AS run FROM moments),
versions AS (SELECT id, name, age, min(date) AS valid_from, count(*) AS n_records FROM runs GROUP BY id, name, age, run)
SELECT id, row_number() OVER w::INTEGER AS version, name, age, valid_from, lead(valid_from) OVER w AS valid_to, n_records
FROM versions WINDOW w AS (PARTITION BY id ORDER BY valid_from)"""

STORE_AS_OF_SQL = """
WITH entries AS (SELECT * FROM store_loads QUALIFY row_number() OVER (
  PARTITION BY load_id ORDER BY committed_at DESC, entry_id DESC) = 1)
SELECT load_id, source, part_day, part_key, _c0 FROM loaded_rows JOIN entries USING (load_id)
WHERE committed_at <= TIMESTAMP '2026-03-16 00:00:00'"""

REFERENCE_SQL = {
    "upsert_feed": UPSERT_FEED_SQL,
    "apply_resent_files": APPLY_RESENT_FILES_SQL,
    "deduplicate_store": DEDUPLICATE_STORE_SQL,
    "monthly_bills": MONTHLY_BILLS_SQL,
    "subscriber_history": SUBSCRIBER_HISTORY_SQL,
    "store_as_of": STORE_AS_OF_SQL,
    "withdraw_run": WITHDRAW_RUN_SQL,
    "ingest_backlog": INGEST_BACKLOG_SQL,
    "ingest_by_feed_specs": INGEST_BY_FEED_SPECS_SQL,
    "scan_feed": SCAN_FEED_SQL,
    "scan_drop_malformed": SCAN_DROP_MALFORMED_SQL,
    "add_record_key": ADD_RECORD_KEY_SQL,
    "add_partition_key": ADD_PARTITION_KEY_SQL,
    "new_records": NEW_RECORDS_SQL,
    "flag_existing": FLAG_EXISTING_SQL,
    "duplicate_report": DUPLICATE_REPORT_SQL,
    "rows_in_new_partitions": ROWS_IN_NEW_PARTITIONS_SQL,
    "new_records_concat_key": NEW_RECORDS_CONCAT_KEY_SQL,
    "duplicate_rate_by_day": DUPLICATE_RATE_BY_DAY_SQL,
    "union_records": UNION_RECORDS_SQL,
    "scan_text_fields": SCAN_TEXT_FIELDS_SQL,
    "scan_skip_markers": SCAN_SKIP_MARKERS_SQL,
    "landing_validation": LANDING_VALIDATION_SQL,
    "file_inventory": FILE_INVENTORY_SQL,
    "partition_inventory": PARTITION_INVENTORY_SQL,
    "misfiled_store_rows": MISFILED_STORE_ROWS_SQL,
    "legacy_time_rows": LEGACY_TIME_ROWS_SQL,
    "store_internal_duplicates": STORE_INTERNAL_DUPLICATES_SQL,
    "scan_typed_records": SCAN_TYPED_RECORDS_SQL,
    "duplicates_by_columns": DUPLICATES_BY_COLUMNS_SQL,
    "rows_in_known_partitions": ROWS_IN_KNOWN_PARTITIONS_SQL,
    "typed_new_records": TYPED_NEW_RECORDS_SQL,
    "count_records": COUNT_RECORDS_SQL,
    "quarantine_typed_lines": QUARANTINE_TYPED_LINES_SQL,
    "typed_partition_inventory": TYPED_PARTITION_INVENTORY_SQL,
    "ingest_feed": INGEST_FEED_SQL,
    "scan_touched_partitions": SCAN_TOUCHED_PARTITIONS_SQL,
    "preview": PREVIEW_SQL,
    "concat_key_collisions": CONCAT_KEY_COLLISIONS_SQL,
    "expand_key_groups": EXPAND_KEY_GROUPS_SQL,
    "dedupe_within_batch": DEDUPE_WITHIN_BATCH_SQL,
    "replayed_files": REPLAYED_FILES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "add_target_path": ADD_TARGET_PATH_SQL,
    "drop_helper_columns": DROP_HELPER_COLUMNS_SQL,
    "add_day_partition": ADD_DAY_PARTITION_SQL,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
    "ingest_with_report": INGEST_WITH_REPORT_SQL,
    "resume_interrupted_ingest": INGEST_FEED_SQL,
    "concurrent_ingest": INGEST_FEED_SQL,
    "partition_stats": PARTITION_STATS_SQL,
    "top_callers_per_day": TOP_CALLERS_PER_DAY_SQL,
    "ingest_all_runs": INGEST_ALL_RUNS_SQL,
    "ingest_summary_by_run": INGEST_SUMMARY_BY_RUN_SQL,
    "new_partitions_by_run": NEW_PARTITIONS_BY_RUN_SQL,
    "write_delimited": WRITE_DELIMITED_SQL,
    "write_parquet": NEW_RECORDS_SQL,
    "write_partitioned": WRITE_PARTITIONED_SQL,
    "write_named_records": WRITE_NAMED_RECORDS_SQL,
    "compact_store": COMPACT_STORE_SQL,
    "relocate_misfiled_rows": RELOCATE_MISFILED_ROWS_SQL,
    "merge_partitions": MERGE_PARTITIONS_SQL,
    "ingest_typed_records": INGEST_TYPED_RECORDS_SQL,
    "normalize_dates": NORMALIZE_DATES_SQL,
    "register_date_function": REGISTER_DATE_FUNCTION_SQL,
    "rows_to_lines": ROWS_TO_LINES_SQL,
    "extract_fields": EXTRACT_FIELDS_SQL,
    "filter_by_key": FILTER_BY_KEY_SQL,
    "scan_stored_file": SCAN_STORED_FILE_SQL,
    "scan_infer_schema": SCAN_INFER_SCHEMA_SQL,
    "load_ledger": LOAD_LEDGER_SQL,
    "late_rows_by_lag": LATE_ROWS_BY_LAG_SQL,
    "ingest_store_audit": INGEST_STORE_AUDIT_SQL,
    "skipped_updates": SKIPPED_UPDATES_SQL,
}


def reference_sql() -> dict[str, str]:
    return dict(REFERENCE_SQL)

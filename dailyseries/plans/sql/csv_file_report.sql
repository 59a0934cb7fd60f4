-- Per CSV file: layout against the declared columns, and lines loaded or quarantined.
WITH hdr AS (
  SELECT file_path, regexp_replace(line, '^\x{FEFF}', '') AS header_line,
         list_transform(regexp_extract_all(',' || regexp_replace(line, '^\x{FEFF}', ''), ',((?:"(?:[^"]|"")*"|[^",]*))', 1), lambda x: CASE WHEN x IS NULL THEN NULL
              WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN nullif(replace(substr(x, 2, length(x) - 2), '""', '"'), '')
              ELSE nullif(x, '') END) AS names
  FROM station_csv_lines WHERE line_no = 1
),
body AS (
  SELECT l.file_path, l.line_no, l.line, h.header_line, h.names,
         regexp_extract_all(',' || l.line, ',((?:"(?:[^"]|"")*"|[^",]*))', 1) AS fields
  FROM station_csv_lines l LEFT JOIN hdr h USING (file_path)
  WHERE l.line_no > 1
),
classified AS (
  SELECT *,
         CASE WHEN names IS NULL THEN 'no_header'
              WHEN trim(line) = '' THEN 'blank'
              WHEN regexp_replace(line, '^\x{FEFF}', '') = header_line THEN 'header_repeat'
              WHEN NOT regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') THEN 'malformed_quotes'
              WHEN len(fields) <> len(names) THEN 'field_count' END AS reason
  FROM body
),
loaded AS (
  SELECT file_path AS source_file, line_no,
         CASE WHEN list_position(names, 'STATION') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'STATION')] AS f)) END AS station,
         CASE WHEN list_position(names, 'DATE') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'DATE')] AS f)) END AS date,
         CASE WHEN list_position(names, 'LATITUDE') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'LATITUDE')] AS f)) END AS latitude,
         CASE WHEN list_position(names, 'LONGITUDE') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'LONGITUDE')] AS f)) END AS longitude,
         CASE WHEN list_position(names, 'ELEVATION') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'ELEVATION')] AS f)) END AS elevation,
         CASE WHEN list_position(names, 'NAME') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'NAME')] AS f)) END AS name,
         CASE WHEN list_position(names, 'PRCP') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'PRCP')] AS f)) END AS prcp,
         CASE WHEN list_position(names, 'PRCP_ATTRIBUTES') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'PRCP_ATTRIBUTES')] AS f)) END AS prcp_attributes,
         CASE WHEN list_position(names, 'TMAX') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'TMAX')] AS f)) END AS tmax,
         CASE WHEN list_position(names, 'TMAX_ATTRIBUTES') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'TMAX_ATTRIBUTES')] AS f)) END AS tmax_attributes,
         CASE WHEN list_position(names, 'TMIN') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'TMIN')] AS f)) END AS tmin,
         CASE WHEN list_position(names, 'TMIN_ATTRIBUTES') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'TMIN_ATTRIBUTES')] AS f)) END AS tmin_attributes,
         CASE WHEN list_position(names, 'TAVG') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'TAVG')] AS f)) END AS tavg,
         CASE WHEN list_position(names, 'TAVG_ATTRIBUTES') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'TAVG_ATTRIBUTES')] AS f)) END AS tavg_attributes,
         CASE WHEN list_position(names, 'SNWD') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'SNWD')] AS f)) END AS snwd,
         CASE WHEN list_position(names, 'SNWD_ATTRIBUTES') > 0 THEN (SELECT CASE WHEN f IS NULL THEN NULL
              WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
              ELSE nullif(f, '') END FROM (SELECT fields[list_position(names, 'SNWD_ATTRIBUTES')] AS f)) END AS snwd_attributes
  FROM classified WHERE reason IS NULL
),
n_lines AS (SELECT file_path, count(*) AS n FROM station_csv_lines GROUP BY file_path),
n_loaded AS (SELECT source_file AS file_path, count(*) AS n FROM loaded GROUP BY source_file)
SELECT n_lines.file_path, CAST(n_lines.n AS BIGINT) AS n_lines, CAST(coalesce(n_loaded.n, 0) AS BIGINT) AS n_loaded,
       CAST(n_lines.n - 1 - coalesce(n_loaded.n, 0) AS BIGINT) AS n_quarantined,
       coalesce(list_filter(['STATION', 'DATE', 'LATITUDE', 'LONGITUDE', 'ELEVATION', 'NAME', 'PRCP', 'PRCP_ATTRIBUTES', 'TMAX', 'TMAX_ATTRIBUTES', 'TMIN', 'TMIN_ATTRIBUTES', 'TAVG', 'TAVG_ATTRIBUTES', 'SNWD', 'SNWD_ATTRIBUTES'], lambda d: NOT list_contains(hdr.names, d)), ['STATION', 'DATE', 'LATITUDE', 'LONGITUDE', 'ELEVATION', 'NAME', 'PRCP', 'PRCP_ATTRIBUTES', 'TMAX', 'TMAX_ATTRIBUTES', 'TMIN', 'TMIN_ATTRIBUTES', 'TAVG', 'TAVG_ATTRIBUTES', 'SNWD', 'SNWD_ATTRIBUTES']) AS missing_columns,
       coalesce(list_filter(hdr.names, lambda h: NOT list_contains(['STATION', 'DATE', 'LATITUDE', 'LONGITUDE', 'ELEVATION', 'NAME', 'PRCP', 'PRCP_ATTRIBUTES', 'TMAX', 'TMAX_ATTRIBUTES', 'TMIN', 'TMIN_ATTRIBUTES', 'TAVG', 'TAVG_ATTRIBUTES', 'SNWD', 'SNWD_ATTRIBUTES'], h)), CAST([] AS VARCHAR[])) AS extra_columns
FROM n_lines LEFT JOIN n_loaded USING (file_path) LEFT JOIN hdr USING (file_path)

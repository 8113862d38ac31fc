-- Queue rows for every campaign whose contact file passes validation.
WITH
cr AS (SELECT DISTINCT ON (file_key, line_no) * FROM contact_rows),
hd AS (SELECT file_key, list_transform(cells, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS headers
       FROM cr WHERE line_no = 1),
hp AS (SELECT file_key, headers, list_position(headers, 'phone_number') AS idx FROM hd),
dl AS (SELECT cr.file_key, cr.line_no, cr.cells, hp.headers, hp.idx,
              CASE WHEN hp.idx > 0 THEN regexp_replace(COALESCE(cr.cells[hp.idx], ''), '^\s+|\s+$', '', 'g') END AS phone
       FROM cr LEFT JOIN hp ON hp.file_key = cr.file_key WHERE cr.line_no > 1),
fl AS (SELECT file_key, line_no,
              phone <> '' AND NOT starts_with(phone, '+') AS missing_plus,
              phone <> '' AND row_number() OVER (PARTITION BY file_key, phone ORDER BY line_no) > 1 AS dup
       FROM dl),
files AS (SELECT DISTINCT file_key FROM cr),
st AS (
  SELECT f.file_key,
         CASE WHEN (SELECT count(*) FROM dl WHERE dl.file_key = f.file_key) = 0 THEN 'no_data_rows'
              WHEN COALESCE((SELECT idx FROM hp WHERE hp.file_key = f.file_key), 0) = 0 THEN 'missing_phone_column'
              WHEN (SELECT count(*) FROM fl WHERE fl.file_key = f.file_key AND fl.missing_plus) > 0 THEN 'missing_plus'
              WHEN (SELECT count(*) FROM fl WHERE fl.file_key = f.file_key AND fl.dup) > 0 THEN 'duplicate_phone' END AS rule
  FROM files f)
, ok AS (SELECT dl.*, c.id AS campaign_id FROM dl JOIN campaigns c ON c.source_id = dl.file_key
         WHERE dl.file_key IN (SELECT file_key FROM st WHERE rule IS NULL) AND dl.phone <> '')
SELECT campaign_id, file_key, line_no - 1 AS row_no,
       'csv_' || substr(md5(file_key), 1, 8) || '_row_' || CAST(line_no - 1 AS VARCHAR) AS source_uuid,
       phone AS phone_number,
       map_from_entries(list_transform(range(1, len(headers) + 1), lambda i: {'k': headers[i], 'v': COALESCE(cells[i], '')})) AS context
FROM ok

-- Markdown sections of every document after stripping front matter.
WITH d AS (
  SELECT doc_id, COALESCE(text, '') AS text,
         regexp_extract(COALESCE(text, ''), '^---[ \t]*\n((?s:.*?))\n---[ \t]*(\n|$)', 1) AS fm,
         regexp_replace(COALESCE(text, ''), '^---[ \t]*\n(?s:.*?)\n---[ \t]*(\n|$)', '') AS body
  FROM documents),
l AS (
  SELECT doc_id, fm, unnest(generate_series(1, len(string_split(body, chr(10))))) AS ln, string_split(body, chr(10)) AS parts FROM d),
x AS (SELECT doc_id, fm, ln, parts[ln] AS line, regexp_matches(parts[ln], '^#{1,6}\s+') AS is_head FROM l),
s AS (SELECT *, sum(CASE WHEN is_head THEN 1 ELSE 0 END) OVER (PARTITION BY doc_id ORDER BY ln) AS section_no FROM x),
g AS (
  SELECT doc_id, section_no, any_value(fm) AS fm,
         max(CASE WHEN is_head THEN regexp_extract(line, '^#{1,6}\s+(.*?)\s*$', 1) END) AS head,
         max(CASE WHEN is_head THEN length(regexp_extract(line, '^(#{1,6})', 1)) END) AS level,
         COALESCE(string_agg(CASE WHEN NOT is_head THEN line END, chr(10) ORDER BY ln), '') AS content
  FROM s GROUP BY 1, 2),
k AS (
  SELECT *, CASE WHEN section_no = 0 THEN 'Overview' ELSE head END AS title,
         regexp_replace(content, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS stripped
  FROM g)
SELECT doc_id, CAST(section_no AS INTEGER) AS section_no, title,
       regexp_replace(regexp_replace(lower(trim(title)), '[^a-z0-9\s-]', '', 'g'), '\s+', '-', 'g') AS slug,
       CAST(COALESCE(level, 0) AS INTEGER) AS level, stripped AS content,
       COALESCE(NULLIF(regexp_extract(fm, '(?m)^title:\s*["'']?(.*?)["'']?\s*$', 1), ''),
                min_by(head, CASE WHEN section_no > 0 THEN section_no END) OVER (PARTITION BY doc_id),
                CAST(doc_id AS VARCHAR)) AS page_title
FROM k WHERE section_no > 0 OR stripped <> ''

-- Windows of at most 128 white-space tokens per document text.
WITH t AS (
  SELECT doc_id, list_filter(regexp_split_to_array(text, '[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'),
                             lambda x: x <> '') AS toks
  FROM documents),
w AS (SELECT doc_id, toks, unnest(range(0, CAST(ceil(len(toks) / 128.0) AS BIGINT))) AS i FROM t WHERE len(toks) > 0)
SELECT doc_id, CAST(i AS INTEGER) AS chunk_index, array_to_string(toks[i * 128 + 1:(i + 1) * 128], ' ') AS chunk_text,
       CAST(len(toks[i * 128 + 1:(i + 1) * 128]) AS INTEGER) AS token_count
FROM w

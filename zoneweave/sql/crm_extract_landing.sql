-- One row per field of each record on every page of a run whose chain ends without a next link.
WITH facts AS (
  SELECT extract_id, entity, page_no,
    json_keys(body) = ['error'] AS is_error,
    list_contains(json_keys(body), '@odata.nextLink') AS has_next,
    CASE WHEN json_keys(body) = ['error'] THEN json_extract_string(body, '$.error.code') END AS error_code,
    CASE WHEN json_keys(body) <> ['error'] THEN CAST(json_array_length(body, '$.value') AS INT) END AS record_count
  FROM crm_pages
), ordered AS (
  SELECT *, page_no = row_number() OVER (PARTITION BY extract_id ORDER BY page_no) - 1 AS contiguous
  FROM facts
), ends AS (
  SELECT extract_id, min(page_no) FILTER (WHERE contiguous AND (is_error OR NOT has_next
           OR NOT EXISTS (SELECT 1 FROM facts f WHERE f.extract_id = o.extract_id AND f.page_no = o.page_no + 1))) AS chain_end
  FROM ordered o GROUP BY extract_id
), kinds AS (
  SELECT e.extract_id, e.chain_end,
    CASE WHEN f.is_error THEN 'error' WHEN NOT f.has_next THEN 'loaded' ELSE 'aborted' END AS kind
  FROM ends e LEFT JOIN facts f ON f.extract_id = e.extract_id AND f.page_no = e.chain_end
), audit AS (
  SELECT f.extract_id, f.entity, f.page_no,
    CASE WHEN k.chain_end IS NULL OR f.page_no > k.chain_end THEN 'stale'
         WHEN k.kind = 'loaded' THEN 'loaded'
         WHEN k.kind = 'error' AND f.page_no = k.chain_end THEN 'error'
         ELSE 'aborted' END AS status
  FROM facts f JOIN kinds k ON k.extract_id = f.extract_id), records AS (
  SELECT p.entity, p.extract_id, p.page_no, CAST(r.pos - 1 AS INT) AS position, r.rec
  FROM crm_pages p JOIN audit a ON a.extract_id = p.extract_id AND a.page_no = p.page_no AND a.status = 'loaded',
  LATERAL (SELECT unnest(json_extract(p.body, '$.value[*]')) AS rec, generate_subscripts(json_extract(p.body, '$.value[*]'), 1) AS pos) r),
fields AS (
  SELECT entity, extract_id, page_no, position, rec, unnest(json_keys(rec)) AS field FROM records)
SELECT entity, extract_id, page_no, position, field,
  CASE json_type(json_extract(rec, '$."' || field || '"'))
    WHEN 'NULL' THEN NULL
    WHEN 'VARCHAR' THEN json_extract_string(rec, '$."' || field || '"')
    ELSE CAST(json_extract(rec, '$."' || field || '"') AS VARCHAR) END AS value
FROM fields

-- Days from start to end of the newest record of each milestone, by milestone name.
WITH pages AS (
  SELECT * FROM crm_pages
  WHERE entity = 'dcp_projectmilestones' AND (extract_id, page_no) IN (
    SELECT (extract_id, page_no) FROM (
{page_chain_audit}
    ) WHERE status = 'loaded')
), records AS (
  SELECT extract_id, page_no, unnest(json_extract(body, '$.value[*]')) AS rec,
    generate_subscripts(json_extract(body, '$.value[*]'), 1) AS position
  FROM pages
), ranked AS (
  SELECT rec, row_number() OVER (
      PARTITION BY rec->>'$.dcp_projectmilestoneid'
      ORDER BY TRY_CAST(rec->>'$.versionnumber' AS BIGINT) DESC NULLS LAST, extract_id DESC, page_no DESC, position DESC
    ) AS newest
  FROM records WHERE rec->>'$.dcp_projectmilestoneid' IS NOT NULL
), dated AS (
  SELECT regexp_replace(rec->>'$.dcp_name', '^\s+|\s+$', '', 'g') AS milestone,
    CAST(TRY_CAST(rec->>'$.dcp_actualenddate' AS TIMESTAMP) AS DATE)
      - CAST(TRY_CAST(rec->>'$.dcp_actualstartdate' AS TIMESTAMP) AS DATE) AS days,
    TRY_CAST(rec->>'$.dcp_legalduration' AS DOUBLE) AS legal
  FROM ranked WHERE newest = 1
), spread AS (
  SELECT milestone, days, legal, count(*) OVER (PARTITION BY milestone ORDER BY days) AS up_to,
    count(*) OVER (PARTITION BY milestone) AS finished
  FROM dated WHERE days >= 0
), finished AS (
  SELECT milestone, count(*) AS finished_count, min(days) FILTER (WHERE 2 * up_to >= finished) AS median_days,
    min(days) FILTER (WHERE 10 * up_to >= 9 * finished) AS p90_days, count(*) FILTER (WHERE days > legal) AS over_legal_count
  FROM spread GROUP BY milestone
), totals AS (SELECT milestone, count(*) AS milestone_count FROM dated GROUP BY milestone)
SELECT t.milestone, t.milestone_count, coalesce(f.finished_count, 0) AS finished_count, f.median_days, f.p90_days,
  coalesce(f.over_legal_count, 0) AS over_legal_count
FROM totals t LEFT JOIN finished f ON f.milestone IS NOT DISTINCT FROM t.milestone

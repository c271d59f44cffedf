-- Each field's type after each page that has it, kept where the field is new or the type another one.
WITH landed AS (
  SELECT f.entity, f.field, f.value, p.landed_at, f.extract_id, f.page_no
  FROM (
{crm_extract_landing}
  ) f JOIN (SELECT DISTINCT extract_id, page_no, landed_at FROM crm_pages) p
    ON p.extract_id = f.extract_id AND p.page_no = f.page_no
), deliveries AS (
  SELECT entity, field, landed_at, extract_id, page_no, count(value) > 0 AS valued,
    coalesce(bool_and(lower(value) IN ('true', 'false')) FILTER (WHERE value IS NOT NULL), true) AS is_boolean,
    coalesce(bool_and(regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) FILTER (WHERE value IS NOT NULL), true) AS is_bigint,
    coalesce(bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) FILTER (WHERE value IS NOT NULL), true) AS is_double,
    coalesce(bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(value AS DATE) IS NOT NULL) FILTER (WHERE value IS NOT NULL), true) AS is_date,
    coalesce(bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      AND TRY_CAST(value AS TIMESTAMPTZ) IS NOT NULL) FILTER (WHERE value IS NOT NULL), true) AS is_timestamp
  FROM landed GROUP BY ALL
), typed AS (
  SELECT *, CASE
    WHEN NOT bool_or(valued) OVER so_far THEN NULL
    WHEN bool_and(is_boolean) OVER so_far THEN 'boolean'
    WHEN bool_and(is_bigint) OVER so_far THEN 'bigint'
    WHEN bool_and(is_double) OVER so_far THEN 'double'
    WHEN bool_and(is_date) OVER so_far THEN 'date'
    WHEN bool_and(is_timestamp) OVER so_far THEN 'timestamp'
    ELSE 'string' END AS data_type
  FROM deliveries
  WINDOW so_far AS (PARTITION BY entity, field ORDER BY landed_at, extract_id, page_no)
)
SELECT entity, field, extract_id, page_no, data_type FROM typed
WINDOW w AS (PARTITION BY entity, field ORDER BY landed_at, extract_id, page_no)
QUALIFY row_number() OVER w = 1 OR data_type IS DISTINCT FROM lag(data_type) OVER w

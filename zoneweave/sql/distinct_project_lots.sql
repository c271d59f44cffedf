-- Distinct project and lot-key pairs of named raw lots with a key.
WITH lots AS (
  SELECT DISTINCT _dcp_project_value AS project_id,
    CASE WHEN TRY_CAST(trim(dcp_bblnumber) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(dcp_bblnumber) AS DECIMAL(38,9)))
         THEN CAST(CAST(TRY_CAST(trim(dcp_bblnumber) AS DECIMAL(38,9)) AS BIGINT) AS VARCHAR) END AS project_bbl
  FROM crm_project_lots WHERE dcp_name IS NOT NULL AND dcp_bblnumber IS NOT NULL)
SELECT project_id, project_bbl FROM lots

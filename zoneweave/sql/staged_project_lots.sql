-- Raw lots matched to current project codes by the first nine characters of the lot name.
WITH current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dcp_projectid ORDER BY TRY_CAST(versionnumber AS HUGEINT) DESC NULLS LAST) AS _rn
    FROM crm_projects) WHERE _rn = 1)
SELECT l.dcp_name AS project_id, CASE WHEN TRY_CAST(trim(l.dcp_bblnumber) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(l.dcp_bblnumber) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(l.dcp_bblnumber) AS DECIMAL(38,9)) AS BIGINT) END AS bbl,
  l.dcp_validatedborough AS validated_borough, CASE WHEN TRY_CAST(trim(l.dcp_validatedblock) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(l.dcp_validatedblock) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(l.dcp_validatedblock) AS DECIMAL(38,9)) AS BIGINT) END AS validated_block, CASE WHEN TRY_CAST(trim(l.dcp_validatedlot) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(l.dcp_validatedlot) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(l.dcp_validatedlot) AS DECIMAL(38,9)) AS BIGINT) END AS validated_lot,
  CASE lower(trim(l.dcp_bblvalidated)) WHEN 'true' THEN true WHEN 'false' THEN false END AS validated,
  TRY_CAST(trim(l.dcp_bblvalidateddate) AS TIMESTAMPTZ) AS validated_date,
  l.dcp_userinputborough AS unverified_borough, CASE WHEN TRY_CAST(trim(l.dcp_userinputblock) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(l.dcp_userinputblock) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(l.dcp_userinputblock) AS DECIMAL(38,9)) AS BIGINT) END AS unverified_block, CASE WHEN TRY_CAST(trim(l.dcp_userinputlot) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(l.dcp_userinputlot) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(l.dcp_userinputlot) AS DECIMAL(38,9)) AS BIGINT) END AS unverified_lot
FROM crm_project_lots l JOIN current p ON p.dcp_name = substr(l.dcp_name, 1, 9)
WHERE l.dcp_name IS NOT NULL

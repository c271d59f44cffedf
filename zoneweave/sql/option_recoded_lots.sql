-- Staged lots with both borough codes replaced by borough labels.
WITH current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dcp_projectid ORDER BY TRY_CAST(versionnumber AS HUGEINT) DESC NULLS LAST) AS _rn
    FROM crm_projects) WHERE _rn = 1), labels AS (WITH defs AS (
  SELECT CASE feed WHEN 'picklists' THEN 1 WHEN 'statuses' THEN 2 END AS feed_rank,
         d.pos AS def_pos, d.def.LogicalName AS field, d.def.OptionSet.Options AS options
  FROM option_feeds,
       LATERAL (SELECT unnest(value) AS def, generate_subscripts(value, 1) AS pos) d
), latest AS (
  SELECT field, arg_max(options, feed_rank * 1000000 + def_pos) AS options FROM defs GROUP BY field
), opts AS (
  SELECT field, o.pos AS opt_pos, o.opt.Value AS code,
         o.opt.Label.LocalizedLabels[1].Label AS label
  FROM latest, LATERAL (SELECT unnest(options) AS opt, generate_subscripts(options, 1) AS pos) o
)
SELECT field, code, arg_max(label, opt_pos) AS label FROM opts GROUP BY field, code)
SELECT l.dcp_name AS project_id, CASE WHEN TRY_CAST(trim(l.dcp_bblnumber) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(l.dcp_bblnumber) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(l.dcp_bblnumber) AS DECIMAL(38,9)) AS BIGINT) END AS bbl,
  coalesce((SELECT label FROM labels WHERE field = 'dcp_borough' AND CAST(code AS VARCHAR) = split_part(l.dcp_validatedborough, '.', 1)), split_part(l.dcp_validatedborough, '.', 1)) AS validated_borough, CASE WHEN TRY_CAST(trim(l.dcp_validatedblock) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(l.dcp_validatedblock) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(l.dcp_validatedblock) AS DECIMAL(38,9)) AS BIGINT) END AS validated_block, CASE WHEN TRY_CAST(trim(l.dcp_validatedlot) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(l.dcp_validatedlot) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(l.dcp_validatedlot) AS DECIMAL(38,9)) AS BIGINT) END AS validated_lot,
  CASE lower(trim(l.dcp_bblvalidated)) WHEN 'true' THEN true WHEN 'false' THEN false END AS validated,
  TRY_CAST(trim(l.dcp_bblvalidateddate) AS TIMESTAMPTZ) AS validated_date,
  coalesce((SELECT label FROM labels WHERE field = 'dcp_borough' AND CAST(code AS VARCHAR) = split_part(l.dcp_userinputborough, '.', 1)), split_part(l.dcp_userinputborough, '.', 1)) AS unverified_borough, CASE WHEN TRY_CAST(trim(l.dcp_userinputblock) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(l.dcp_userinputblock) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(l.dcp_userinputblock) AS DECIMAL(38,9)) AS BIGINT) END AS unverified_block, CASE WHEN TRY_CAST(trim(l.dcp_userinputlot) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(l.dcp_userinputlot) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(l.dcp_userinputlot) AS DECIMAL(38,9)) AS BIGINT) END AS unverified_lot
FROM crm_project_lots l JOIN current p ON p.dcp_name = substr(l.dcp_name, 1, 9)
WHERE l.dcp_name IS NOT NULL

-- Per reference field, how the values of current records resolve.
WITH current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dcp_projectid ORDER BY TRY_CAST(versionnumber AS HUGEINT) DESC NULLS LAST) AS _rn
    FROM crm_projects) WHERE _rn = 1), docs AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY crm_project_id ORDER BY fetched_at DESC) AS _rn
    FROM project_expansions) WHERE _rn = 1),
refs AS (
  SELECT crm_project_id, 'primary_applicant' AS field,
    CASE WHEN dcp_applicant_customer_contact IS NOT NULL THEN dcp_applicant_customer_contact.contactid ELSE dcp_applicant_customer_account.accountid END AS ref_id,
    CASE WHEN dcp_applicant_customer_contact IS NOT NULL THEN dcp_applicant_customer_contact.fullname ELSE dcp_applicant_customer_account.name END AS ref_name
  FROM docs WHERE dcp_applicant_customer_contact IS NOT NULL OR dcp_applicant_customer_account IS NOT NULL
  UNION ALL SELECT crm_project_id, 'ceqr_leadagency', dcp_leadagencyforenvreview.accountid, dcp_leadagencyforenvreview.name
  FROM docs WHERE dcp_leadagencyforenvreview IS NOT NULL
  UNION ALL SELECT crm_project_id, 'current_milestone', dcp_CurrentMilestone.dcp_projectmilestoneid, dcp_CurrentMilestone.dcp_name
  FROM docs WHERE dcp_CurrentMilestone IS NOT NULL
  UNION ALL SELECT crm_project_id, 'current_envmilestone', dcp_currentenvironmentmilestone.dcp_projectmilestoneid, dcp_currentenvironmentmilestone.dcp_name
  FROM docs WHERE dcp_currentenvironmentmilestone IS NOT NULL), vals AS (
  SELECT dcp_projectid AS crm_project_id, 'primary_applicant' AS field, _dcp_applicant_customer_value AS value FROM current
  UNION ALL SELECT dcp_projectid, 'ceqr_leadagency', _dcp_leadagencyforenvreview_value FROM current
  UNION ALL SELECT dcp_projectid, 'current_milestone', _dcp_currentmilestone_value FROM current
  UNION ALL SELECT dcp_projectid, 'current_envmilestone', _dcp_currentenvironmentmilestone_value FROM current), dict AS (
  SELECT v.field, v.value AS id, arg_max(r.ref_name, v.crm_project_id) AS name
  FROM vals v JOIN refs r ON r.crm_project_id = v.crm_project_id AND r.field = v.field
  WHERE v.value IS NOT NULL AND r.ref_name IS NOT NULL GROUP BY v.field, v.value), res AS (
  SELECT v.crm_project_id, v.field, v.value, r.ref_name AS own_name, d.name AS dict_name,
    CASE WHEN v.value IS NOT NULL THEN coalesce(r.ref_name, d.name, v.value) END AS resolved,
    CASE WHEN v.value IS NULL THEN NULL WHEN r.ref_name IS NOT NULL THEN 'own'
         WHEN d.name IS NOT NULL THEN 'dictionary' ELSE 'raw' END AS how
  FROM vals v LEFT JOIN refs r ON r.crm_project_id = v.crm_project_id AND r.field = v.field
  LEFT JOIN dict d ON d.field = v.field AND d.id = v.value)
SELECT field, count(*) AS rows, count(value) AS non_null,
  count(*) FILTER (WHERE how = 'own') AS own_resolved,
  count(*) FILTER (WHERE how = 'dictionary') AS dictionary_resolved,
  count(*) FILTER (WHERE how = 'raw') AS unresolved,
  count(DISTINCT value) FILTER (WHERE how IN ('own', 'dictionary')) AS distinct_resolved_ids,
  count(*) FILTER (WHERE how IN ('own', 'dictionary')) - count(DISTINCT value) FILTER (WHERE how IN ('own', 'dictionary')) AS reuses
FROM res GROUP BY field

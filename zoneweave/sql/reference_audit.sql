-- Reference values whose expansion is missing, lacks the record, or names another id.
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
  UNION ALL SELECT dcp_projectid, 'current_envmilestone', _dcp_currentenvironmentmilestone_value FROM current)
SELECT v.crm_project_id, v.field, v.value,
  CASE WHEN NOT EXISTS (SELECT 1 FROM project_expansions e WHERE e.crm_project_id = v.crm_project_id) THEN 'unfetched'
       WHEN r.crm_project_id IS NULL THEN 'dangling'
       WHEN v.value IS DISTINCT FROM r.ref_id AND v.value IS DISTINCT FROM r.ref_name THEN 'mismatch' END AS kind
FROM vals v LEFT JOIN refs r ON r.crm_project_id = v.crm_project_id AND r.field = v.field
WHERE v.value IS NOT NULL AND (
  NOT EXISTS (SELECT 1 FROM project_expansions e WHERE e.crm_project_id = v.crm_project_id)
  OR r.crm_project_id IS NULL
  OR (v.value IS DISTINCT FROM r.ref_id AND v.value IS DISTINCT FROM r.ref_name))

-- Id and name per reference field from each project's latest expansion document.
WITH docs AS (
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
  FROM docs WHERE dcp_currentenvironmentmilestone IS NOT NULL)
SELECT * FROM refs

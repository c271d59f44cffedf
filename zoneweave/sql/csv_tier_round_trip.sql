-- The public project table as written to CSV and read back: equal to the public table.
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
SELECT field, code, arg_max(label, opt_pos) AS label FROM opts GROUP BY field, code), docs AS (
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
  LEFT JOIN dict d ON d.field = v.field AND d.id = v.value), full_table AS (SELECT   c.dcp_name AS project_id, c.dcp_projectname AS project_name, c.dcp_projectid AS crm_project_id,
  c.dcp_projectbrief AS project_brief, coalesce((SELECT label FROM labels WHERE field = 'dcp_visibility' AND CAST(code AS VARCHAR) = split_part(c.dcp_visibility, '.', 1)), split_part(c.dcp_visibility, '.', 1)) AS dcp_visibility, coalesce((SELECT label FROM labels WHERE field = 'dcp_leaddivision' AND CAST(code AS VARCHAR) = split_part(c.dcp_leaddivision, '.', 1)), split_part(c.dcp_leaddivision, '.', 1)) AS lead_division,
  c.dcp_femafloodzonev AS fema_flood_zone_v, c.dcp_femafloodzonecoastala AS fema_flood_zone_coastal,
  c.dcp_wrpreviewrequired AS wrp_review_required, c.dcp_currentzoningdistrict AS current_zoning_district,
  c.dcp_proposedzoningdistrict AS proposed_zoning_district, coalesce((SELECT label FROM labels WHERE field = 'statuscode' AND CAST(code AS VARCHAR) = split_part(c.statuscode, '.', 1)), split_part(c.statuscode, '.', 1)) AS project_status,
  coalesce((SELECT label FROM labels WHERE field = 'dcp_publicstatus' AND CAST(code AS VARCHAR) = split_part(c.dcp_publicstatus, '.', 1)), split_part(c.dcp_publicstatus, '.', 1)) AS public_status, coalesce((SELECT label FROM labels WHERE field = 'dcp_ulurp_nonulurp' AND CAST(code AS VARCHAR) = split_part(c.dcp_ulurp_nonulurp, '.', 1)), split_part(c.dcp_ulurp_nonulurp, '.', 1)) AS ulurp_non, c.dcp_actionnumbers AS actions,
  c.dcp_ulurpnumbers AS ulurp_numbers, coalesce((SELECT label FROM labels WHERE field = 'dcp_ceqrtype' AND CAST(code AS VARCHAR) = split_part(c.dcp_ceqrtype, '.', 1)), split_part(c.dcp_ceqrtype, '.', 1)) AS ceqr_type, c.dcp_ceqrnumber AS ceqr_number,
  coalesce((SELECT label FROM labels WHERE field = 'dcp_easeis' AND CAST(code AS VARCHAR) = split_part(c.dcp_easeis, '.', 1)), split_part(c.dcp_easeis, '.', 1)) AS eas_eis, (SELECT resolved FROM res WHERE res.crm_project_id = c.dcp_projectid AND res.field = 'ceqr_leadagency') AS ceqr_leadagency, (SELECT resolved FROM res WHERE res.crm_project_id = c.dcp_projectid AND res.field = 'primary_applicant') AS primary_applicant, coalesce((SELECT label FROM labels WHERE field = 'dcp_applicanttype' AND CAST(code AS VARCHAR) = split_part(c.dcp_applicanttype, '.', 1)), split_part(c.dcp_applicanttype, '.', 1)) AS applicant_type,
  coalesce((SELECT label FROM labels WHERE field = 'dcp_borough' AND CAST(code AS VARCHAR) = split_part(c.dcp_borough, '.', 1)), split_part(c.dcp_borough, '.', 1)) AS borough, c.dcp_validatedcommunitydistricts AS community_district,
  coalesce((SELECT label FROM labels WHERE field = 'dcp_citycouncildistrict' AND CAST(code AS VARCHAR) = split_part(c.dcp_citycouncildistrict, '.', 1)), split_part(c.dcp_citycouncildistrict, '.', 1)) AS cc_district, c.dcp_femafloodzonea AS flood_zone_a,
  c.dcp_femafloodzoneshadedx AS flood_zone_shadedx, CASE WHEN NOT coalesce(contains((SELECT resolved FROM res WHERE res.crm_project_id = c.dcp_projectid AND res.field = 'current_milestone'), 'MM - Project Readiness'), false) THEN (SELECT resolved FROM res WHERE res.crm_project_id = c.dcp_projectid AND res.field = 'current_milestone') END AS current_milestone,
  CASE WHEN NOT coalesce(contains((SELECT resolved FROM res WHERE res.crm_project_id = c.dcp_projectid AND res.field = 'current_milestone'), 'MM - Project Readiness'), false) THEN CASE WHEN regexp_matches(trim(c.dcp_currentmilestoneactualstartdate), '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(trim(c.dcp_currentmilestoneactualstartdate), 1, 10) AS DATE)
       WHEN regexp_matches(trim(c.dcp_currentmilestoneactualstartdate), '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(trim(c.dcp_currentmilestoneactualstartdate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(trim(c.dcp_currentmilestoneactualstartdate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(trim(c.dcp_currentmilestoneactualstartdate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(trim(c.dcp_currentmilestoneactualstartdate), '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(trim(c.dcp_currentmilestoneactualstartdate), '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END END AS current_milestone_date, (SELECT resolved FROM res WHERE res.crm_project_id = c.dcp_projectid AND res.field = 'current_envmilestone') AS current_envmilestone, CASE WHEN regexp_matches(trim(c.dcp_currentenvmilestoneactualstartdate), '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(trim(c.dcp_currentenvmilestoneactualstartdate), 1, 10) AS DATE)
       WHEN regexp_matches(trim(c.dcp_currentenvmilestoneactualstartdate), '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(trim(c.dcp_currentenvmilestoneactualstartdate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(trim(c.dcp_currentenvmilestoneactualstartdate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(trim(c.dcp_currentenvmilestoneactualstartdate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(trim(c.dcp_currentenvmilestoneactualstartdate), '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(trim(c.dcp_currentenvmilestoneactualstartdate), '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS current_envmilestone_date,
  CASE WHEN regexp_matches(trim(c.dcp_applicationfileddate), '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(trim(c.dcp_applicationfileddate), 1, 10) AS DATE)
       WHEN regexp_matches(trim(c.dcp_applicationfileddate), '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(trim(c.dcp_applicationfileddate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(trim(c.dcp_applicationfileddate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(trim(c.dcp_applicationfileddate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(trim(c.dcp_applicationfileddate), '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(trim(c.dcp_applicationfileddate), '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS app_filed_date, CASE WHEN regexp_matches(trim(c.dcp_noticeddate), '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(trim(c.dcp_noticeddate), 1, 10) AS DATE)
       WHEN regexp_matches(trim(c.dcp_noticeddate), '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(trim(c.dcp_noticeddate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(trim(c.dcp_noticeddate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(trim(c.dcp_noticeddate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(trim(c.dcp_noticeddate), '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(trim(c.dcp_noticeddate), '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS noticed_date, CASE WHEN regexp_matches(trim(c.dcp_certifiedreferred), '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(trim(c.dcp_certifiedreferred), 1, 10) AS DATE)
       WHEN regexp_matches(trim(c.dcp_certifiedreferred), '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(trim(c.dcp_certifiedreferred), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(trim(c.dcp_certifiedreferred), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(trim(c.dcp_certifiedreferred), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(trim(c.dcp_certifiedreferred), '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(trim(c.dcp_certifiedreferred), '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS certified_referred, CASE WHEN regexp_matches(trim(c.dcp_approvaldate), '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(trim(c.dcp_approvaldate), 1, 10) AS DATE)
       WHEN regexp_matches(trim(c.dcp_approvaldate), '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(trim(c.dcp_approvaldate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(trim(c.dcp_approvaldate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(trim(c.dcp_approvaldate), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(trim(c.dcp_approvaldate), '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(trim(c.dcp_approvaldate), '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS approval_date,
  CASE WHEN regexp_matches(trim(c.dcp_projectcompleted), '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(trim(c.dcp_projectcompleted), 1, 10) AS DATE)
       WHEN regexp_matches(trim(c.dcp_projectcompleted), '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(trim(c.dcp_projectcompleted), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(trim(c.dcp_projectcompleted), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(trim(c.dcp_projectcompleted), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(trim(c.dcp_projectcompleted), '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(trim(c.dcp_projectcompleted), '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS completed_date, c.dcp_createmodifymandatoryinclusionaryhousinga AS mih_flag,
  c.dcp_createmodifymihareaoption1 AS mih_option1, c.dcp_createmodifymihareaoption2 AS mih_option2,
  c.dcp_createmodifymihareaworkforceoption AS mih_workforce,
  c.dcp_createmodifymihareadeepaffordabilityoptio AS mih_deepaffordability, coalesce((SELECT label FROM labels WHERE field = 'dcp_mihmappedbutnotproposed' AND CAST(code AS VARCHAR) = split_part(c.dcp_mihmappedbutnotproposed, '.', 1)), split_part(c.dcp_mihmappedbutnotproposed, '.', 1)) AS mih_mapped_no_res
FROM current c)
SELECT project_id, project_name, project_brief, dcp_visibility, project_status, public_status, ulurp_non, actions, ulurp_numbers, ceqr_type, ceqr_number, eas_eis, ceqr_leadagency, primary_applicant, applicant_type, borough, community_district, cc_district, flood_zone_a, flood_zone_shadedx, current_milestone, current_milestone_date, current_envmilestone, current_envmilestone_date, app_filed_date, noticed_date, certified_referred, approval_date, completed_date, mih_flag, mih_option1, mih_option2, mih_workforce, mih_deepaffordability, mih_mapped_no_res FROM full_table WHERE dcp_visibility = 'General Public'

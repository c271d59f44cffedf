-- Staged projects with the eleven option columns replaced by labels.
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
SELECT   c.dcp_name AS project_id, c.dcp_projectname AS project_name, c.dcp_projectid AS crm_project_id,
  c.dcp_projectbrief AS project_brief, coalesce((SELECT label FROM labels WHERE field = 'dcp_visibility' AND CAST(code AS VARCHAR) = split_part(c.dcp_visibility, '.', 1)), split_part(c.dcp_visibility, '.', 1)) AS dcp_visibility, coalesce((SELECT label FROM labels WHERE field = 'dcp_leaddivision' AND CAST(code AS VARCHAR) = split_part(c.dcp_leaddivision, '.', 1)), split_part(c.dcp_leaddivision, '.', 1)) AS lead_division,
  c.dcp_femafloodzonev AS fema_flood_zone_v, c.dcp_femafloodzonecoastala AS fema_flood_zone_coastal,
  c.dcp_wrpreviewrequired AS wrp_review_required, c.dcp_currentzoningdistrict AS current_zoning_district,
  c.dcp_proposedzoningdistrict AS proposed_zoning_district, coalesce((SELECT label FROM labels WHERE field = 'statuscode' AND CAST(code AS VARCHAR) = split_part(c.statuscode, '.', 1)), split_part(c.statuscode, '.', 1)) AS project_status,
  coalesce((SELECT label FROM labels WHERE field = 'dcp_publicstatus' AND CAST(code AS VARCHAR) = split_part(c.dcp_publicstatus, '.', 1)), split_part(c.dcp_publicstatus, '.', 1)) AS public_status, coalesce((SELECT label FROM labels WHERE field = 'dcp_ulurp_nonulurp' AND CAST(code AS VARCHAR) = split_part(c.dcp_ulurp_nonulurp, '.', 1)), split_part(c.dcp_ulurp_nonulurp, '.', 1)) AS ulurp_non, c.dcp_actionnumbers AS actions,
  c.dcp_ulurpnumbers AS ulurp_numbers, coalesce((SELECT label FROM labels WHERE field = 'dcp_ceqrtype' AND CAST(code AS VARCHAR) = split_part(c.dcp_ceqrtype, '.', 1)), split_part(c.dcp_ceqrtype, '.', 1)) AS ceqr_type, c.dcp_ceqrnumber AS ceqr_number,
  coalesce((SELECT label FROM labels WHERE field = 'dcp_easeis' AND CAST(code AS VARCHAR) = split_part(c.dcp_easeis, '.', 1)), split_part(c.dcp_easeis, '.', 1)) AS eas_eis, c._dcp_leadagencyforenvreview_value AS ceqr_leadagency, c._dcp_applicant_customer_value AS primary_applicant, coalesce((SELECT label FROM labels WHERE field = 'dcp_applicanttype' AND CAST(code AS VARCHAR) = split_part(c.dcp_applicanttype, '.', 1)), split_part(c.dcp_applicanttype, '.', 1)) AS applicant_type,
  coalesce((SELECT label FROM labels WHERE field = 'dcp_borough' AND CAST(code AS VARCHAR) = split_part(c.dcp_borough, '.', 1)), split_part(c.dcp_borough, '.', 1)) AS borough, c.dcp_validatedcommunitydistricts AS community_district,
  coalesce((SELECT label FROM labels WHERE field = 'dcp_citycouncildistrict' AND CAST(code AS VARCHAR) = split_part(c.dcp_citycouncildistrict, '.', 1)), split_part(c.dcp_citycouncildistrict, '.', 1)) AS cc_district, c.dcp_femafloodzonea AS flood_zone_a,
  c.dcp_femafloodzoneshadedx AS flood_zone_shadedx, c._dcp_currentmilestone_value AS current_milestone,
  c.dcp_currentmilestoneactualstartdate AS current_milestone_date, c._dcp_currentenvironmentmilestone_value AS current_envmilestone, c.dcp_currentenvmilestoneactualstartdate AS current_envmilestone_date,
  c.dcp_applicationfileddate AS app_filed_date, c.dcp_noticeddate AS noticed_date, c.dcp_certifiedreferred AS certified_referred, c.dcp_approvaldate AS approval_date,
  c.dcp_projectcompleted AS completed_date, c.dcp_createmodifymandatoryinclusionaryhousinga AS mih_flag,
  c.dcp_createmodifymihareaoption1 AS mih_option1, c.dcp_createmodifymihareaoption2 AS mih_option2,
  c.dcp_createmodifymihareaworkforceoption AS mih_workforce,
  c.dcp_createmodifymihareadeepaffordabilityoptio AS mih_deepaffordability, coalesce((SELECT label FROM labels WHERE field = 'dcp_mihmappedbutnotproposed' AND CAST(code AS VARCHAR) = split_part(c.dcp_mihmappedbutnotproposed, '.', 1)), split_part(c.dcp_mihmappedbutnotproposed, '.', 1)) AS mih_mapped_no_res
FROM current c

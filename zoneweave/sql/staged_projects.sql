-- The 42 exported project columns of current records, raw text.
WITH current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dcp_projectid ORDER BY TRY_CAST(versionnumber AS HUGEINT) DESC NULLS LAST) AS _rn
    FROM crm_projects) WHERE _rn = 1)
SELECT dcp_name AS project_id, dcp_projectname AS project_name, dcp_projectid AS crm_project_id,
  dcp_projectbrief AS project_brief, dcp_visibility, dcp_leaddivision AS lead_division,
  dcp_femafloodzonev AS fema_flood_zone_v, dcp_femafloodzonecoastala AS fema_flood_zone_coastal,
  dcp_wrpreviewrequired AS wrp_review_required, dcp_currentzoningdistrict AS current_zoning_district,
  dcp_proposedzoningdistrict AS proposed_zoning_district, statuscode AS project_status,
  dcp_publicstatus AS public_status, dcp_ulurp_nonulurp AS ulurp_non, dcp_actionnumbers AS actions,
  dcp_ulurpnumbers AS ulurp_numbers, dcp_ceqrtype AS ceqr_type, dcp_ceqrnumber AS ceqr_number,
  dcp_easeis AS eas_eis, _dcp_leadagencyforenvreview_value AS ceqr_leadagency,
  _dcp_applicant_customer_value AS primary_applicant, dcp_applicanttype AS applicant_type,
  dcp_borough AS borough, dcp_validatedcommunitydistricts AS community_district,
  dcp_citycouncildistrict AS cc_district, dcp_femafloodzonea AS flood_zone_a,
  dcp_femafloodzoneshadedx AS flood_zone_shadedx, _dcp_currentmilestone_value AS current_milestone,
  dcp_currentmilestoneactualstartdate AS current_milestone_date,
  _dcp_currentenvironmentmilestone_value AS current_envmilestone,
  dcp_currentenvmilestoneactualstartdate AS current_envmilestone_date,
  dcp_applicationfileddate AS app_filed_date, dcp_noticeddate AS noticed_date,
  dcp_certifiedreferred AS certified_referred, dcp_approvaldate AS approval_date,
  dcp_projectcompleted AS completed_date, dcp_createmodifymandatoryinclusionaryhousinga AS mih_flag,
  dcp_createmodifymihareaoption1 AS mih_option1, dcp_createmodifymihareaoption2 AS mih_option2,
  dcp_createmodifymihareaworkforceoption AS mih_workforce,
  dcp_createmodifymihareadeepaffordabilityoptio AS mih_deepaffordability,
  dcp_mihmappedbutnotproposed AS mih_mapped_no_res
FROM current

-- Map projects whose ISO referral year differs from the calendar year.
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
SELECT field, code, arg_max(label, opt_pos) AS label FROM opts GROUP BY field, code), mapped AS (
  SELECT dcp_name, dcp_projectid AS project_id, dcp_projectname AS project_name,
    CASE WHEN regexp_matches(trim(dcp_certifiedreferred), '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(trim(dcp_certifiedreferred), 1, 10) AS DATE)
       WHEN regexp_matches(trim(dcp_certifiedreferred), '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(trim(dcp_certifiedreferred), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(trim(dcp_certifiedreferred), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(trim(dcp_certifiedreferred), '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(trim(dcp_certifiedreferred), '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(trim(dcp_certifiedreferred), '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS project_certified_referred_date,
    dcp_applicanttype AS applicant_type0, dcp_ulurpnumbers AS ulurp_numbers, dcp_ulurp_nonulurp AS ulurp_type0,
    dcp_ceqrnumber AS ceqr_number, dcp_ceqrtype AS ceqr_type0, statuscode AS project_status0,
    dcp_publicstatus AS public_status0, dcp_actionnumbers AS action_codes, dcp_leaddivision AS lead_division0,
    dcp_femafloodzonev AS fema_flood_zone_v, dcp_femafloodzonecoastala AS fema_flood_zone_coastal,
    dcp_wrpreviewrequired AS wrp_review_required, dcp_currentzoningdistrict AS current_zoning_district,
    dcp_proposedzoningdistrict AS proposed_zoning_district
  FROM current),
map_projects AS (
  SELECT dcp_name, project_id, project_name, project_certified_referred_date,
    CAST(isoyear(project_certified_referred_date) AS INT) AS project_certified_referred_year,
    coalesce((SELECT label FROM labels WHERE field = 'dcp_applicanttype' AND CAST(code AS VARCHAR) = split_part(applicant_type0, '.', 1)), split_part(applicant_type0, '.', 1)) AS applicant_type, ulurp_numbers,
    coalesce((SELECT label FROM labels WHERE field = 'dcp_ulurp_nonulurp' AND CAST(code AS VARCHAR) = split_part(ulurp_type0, '.', 1)), split_part(ulurp_type0, '.', 1)) AS ulurp_type, ceqr_number,
    coalesce((SELECT label FROM labels WHERE field = 'dcp_ceqrtype' AND CAST(code AS VARCHAR) = split_part(ceqr_type0, '.', 1)), split_part(ceqr_type0, '.', 1)) AS ceqr_type, coalesce((SELECT label FROM labels WHERE field = 'statuscode' AND CAST(code AS VARCHAR) = split_part(project_status0, '.', 1)), split_part(project_status0, '.', 1)) AS project_status,
    coalesce((SELECT label FROM labels WHERE field = 'dcp_publicstatus' AND CAST(code AS VARCHAR) = split_part(public_status0, '.', 1)), split_part(public_status0, '.', 1)) AS public_status, action_codes,
    coalesce((SELECT label FROM labels WHERE field = 'dcp_leaddivision' AND CAST(code AS VARCHAR) = split_part(lead_division0, '.', 1)), split_part(lead_division0, '.', 1)) AS lead_division, fema_flood_zone_v, fema_flood_zone_coastal,
    wrp_review_required, current_zoning_district, proposed_zoning_district
  FROM mapped)
SELECT project_id, project_certified_referred_date, project_certified_referred_year,
       CAST(year(project_certified_referred_date) AS INT) AS calendar_year
FROM map_projects WHERE project_certified_referred_year <> year(project_certified_referred_date)

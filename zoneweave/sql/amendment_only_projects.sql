-- Mart rows drawn from an amendment for projects without lots.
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
  FROM mapped), lots AS (
  SELECT DISTINCT _dcp_project_value AS project_id,
    CASE WHEN TRY_CAST(trim(dcp_bblnumber) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(dcp_bblnumber) AS DECIMAL(38,9)))
         THEN CAST(CAST(TRY_CAST(trim(dcp_bblnumber) AS DECIMAL(38,9)) AS BIGINT) AS VARCHAR) END AS project_bbl
  FROM crm_project_lots WHERE dcp_name IS NOT NULL AND dcp_bblnumber IS NOT NULL), keyed AS (
  SELECT p.pluto_version, CAST(p.bbl AS VARCHAR) AS bbl, p.wkt FROM parcel_releases p
  WHERE p.pluto_version IN (SELECT primary_pluto_version FROM release_years WHERE has_wkt_geometry AND has_bbl)), legacy AS (
  SELECT p.pluto_version, coalesce(CAST(p.borocode AS VARCHAR), '5') AS borocode,
         CAST(p.block AS VARCHAR) AS block, CAST(p.lot AS VARCHAR) AS lot, p.wkt
  FROM parcel_releases p
  WHERE p.pluto_version IN (SELECT primary_pluto_version FROM release_years WHERE has_wkt_geometry AND NOT has_bbl)), unified AS (
  SELECT s.pluto_version, y.year AS pluto_year, s.bbl, s.wkt FROM (
    SELECT pluto_version, bbl, wkt FROM keyed
    UNION ALL
    SELECT pluto_version,
      CASE WHEN length(block) > 5 THEN borocode || substr(block, 1, 5) ELSE borocode || lpad(block, 5, '0') END ||
      CASE WHEN length(lot) > 4 THEN substr(lot, 1, 4) ELSE lpad(lot, 4, '0') END, wkt FROM legacy) s
  LEFT JOIN release_years y ON y.primary_pluto_version = s.pluto_version),
releases AS (
  SELECT m.project_id, l.project_bbl, y.primary_pluto_version AS pluto_version
  FROM map_projects m LEFT JOIN lots l ON l.project_id = m.project_id
  LEFT JOIN release_years y ON y.year = m.project_certified_referred_year),
lot_geom AS (
  SELECT r.project_id, r.project_bbl, r.pluto_version, u.wkt
  FROM releases r LEFT JOIN unified u ON u.pluto_version = r.pluto_version AND u.bbl = r.project_bbl),
rollup AS (
  SELECT project_id, pluto_version, string_agg(project_bbl, '|' ORDER BY project_bbl) AS project_bbls,
         bool_or(wkt IS NOT NULL) AS has_lot_shape
  FROM lot_geom GROUP BY project_id, pluto_version),
merged AS (SELECT upper(ulurpno) AS ulurp_number, bool_or(wkt IS NOT NULL) AS has_shape FROM zoning_amendments GROUP BY 1),
tokens AS (
  SELECT project_id, upper(regexp_replace(tok, '^\s+|\s+$', '', 'g')) AS ulurp_number
  FROM map_projects, LATERAL (SELECT unnest(string_split(ulurp_numbers, ';')) AS tok)
  WHERE ulurp_numbers IS NOT NULL),
matches AS (SELECT t.project_id, t.ulurp_number, m.has_shape FROM tokens t JOIN merged m ON m.ulurp_number = t.ulurp_number),
mart AS (
  SELECT p.project_id, p.project_certified_referred_year, r.pluto_version, r.project_bbls,
    m.ulurp_number AS map_amendment_ulurp_numner,
    coalesce(m.has_shape, false) AS has_amend, coalesce(r.has_lot_shape, false) AS has_lots,
    CASE WHEN coalesce(m.has_shape, false) THEN 'zoning map amendment'
         WHEN coalesce(r.has_lot_shape, false) THEN 'pluto bbls' END AS geometry_source
  FROM map_projects p LEFT JOIN rollup r ON r.project_id = p.project_id
  LEFT JOIN matches m ON m.project_id = p.project_id)
SELECT project_id, map_amendment_ulurp_numner, pluto_version FROM mart
WHERE geometry_source = 'zoning map amendment' AND project_bbls IS NULL

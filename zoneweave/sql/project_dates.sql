-- Seven mixed-format date columns parsed to dates (ISO as written, slash dates month first).
WITH current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dcp_projectid ORDER BY TRY_CAST(versionnumber AS HUGEINT) DESC NULLS LAST) AS _rn
    FROM crm_projects) WHERE _rn = 1),
t AS (SELECT dcp_projectid AS crm_project_id,
  trim(dcp_currentmilestoneactualstartdate) AS d1, trim(dcp_currentenvmilestoneactualstartdate) AS d2,
  trim(dcp_applicationfileddate) AS d3, trim(dcp_noticeddate) AS d4, trim(dcp_certifiedreferred) AS d5,
  trim(dcp_approvaldate) AS d6, trim(dcp_projectcompleted) AS d7 FROM current)
SELECT crm_project_id,
  CASE WHEN regexp_matches(d1, '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(d1, 1, 10) AS DATE)
       WHEN regexp_matches(d1, '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(d1, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(d1, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(d1, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(d1, '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(d1, '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS current_milestone_date,
  CASE WHEN regexp_matches(d2, '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(d2, 1, 10) AS DATE)
       WHEN regexp_matches(d2, '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(d2, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(d2, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(d2, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(d2, '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(d2, '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS current_envmilestone_date,
  CASE WHEN regexp_matches(d3, '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(d3, 1, 10) AS DATE)
       WHEN regexp_matches(d3, '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(d3, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(d3, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(d3, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(d3, '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(d3, '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS app_filed_date,
  CASE WHEN regexp_matches(d4, '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(d4, 1, 10) AS DATE)
       WHEN regexp_matches(d4, '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(d4, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(d4, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(d4, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(d4, '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(d4, '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS noticed_date,
  CASE WHEN regexp_matches(d5, '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(d5, 1, 10) AS DATE)
       WHEN regexp_matches(d5, '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(d5, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(d5, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(d5, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(d5, '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(d5, '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS certified_referred,
  CASE WHEN regexp_matches(d6, '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(d6, 1, 10) AS DATE)
       WHEN regexp_matches(d6, '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(d6, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(d6, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(d6, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(d6, '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(d6, '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS approval_date,
  CASE WHEN regexp_matches(d7, '^\d{4}-\d{2}-\d{2}') THEN CAST(substr(d7, 1, 10) AS DATE)
       WHEN regexp_matches(d7, '^\d{1,2}/\d{1,2}/\d{2,4}') THEN make_date(
         CASE WHEN length(regexp_extract(d7, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1)) = 2
              THEN 2000 + CAST(regexp_extract(d7, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT)
              ELSE CAST(regexp_extract(d7, '^\d{1,2}/\d{1,2}/(\d{2,4})', 1) AS INT) END,
         CAST(regexp_extract(d7, '^(\d{1,2})/', 1) AS INT),
         CAST(regexp_extract(d7, '^\d{1,2}/(\d{1,2})/', 1) AS INT)) END AS completed_date
FROM t

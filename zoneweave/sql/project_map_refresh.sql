-- What an update of the map as of 2020 does to each project, and how many rows the project has afterwards.
WITH now_projects AS ({map_projects}), now_lots AS ({distinct_project_lots}), old_projects AS (
  SELECT * FROM (WITH crm_projects AS (SELECT * FROM main.crm_projects WHERE modifiedon < '2020-01-01') SELECT * FROM ({map_projects}))
), old_lots AS (
  SELECT * FROM (WITH crm_project_lots AS (SELECT * FROM main.crm_project_lots WHERE modifiedon < '2020-01-01') SELECT * FROM ({distinct_project_lots}))
), now_inputs AS (
  SELECT p.*, (SELECT list_sort(list(coalesce(project_bbl, 'NULL'))) FROM now_lots l WHERE l.project_id = p.project_id) AS lots FROM now_projects p
), old_inputs AS (
  SELECT p.*, (SELECT list_sort(list(coalesce(project_bbl, 'NULL'))) FROM old_lots l WHERE l.project_id = p.project_id) AS lots FROM old_projects p
), matches AS (
  SELECT u.project_id, count(*) AS amendments FROM ({project_ulurp_numbers}) u
  JOIN (SELECT DISTINCT upper(ulurpno) AS ulurp_number FROM zoning_amendments) a ON a.ulurp_number = u.ulurp_number GROUP BY u.project_id
)
SELECT new.project_id, CASE WHEN old.project_id IS NULL THEN 'added' WHEN new IS DISTINCT FROM old THEN 'rebuilt' ELSE 'kept' END AS outcome,
  coalesce(m.amendments, 1) AS mart_rows
FROM now_inputs new LEFT JOIN old_inputs old ON old.project_id = new.project_id LEFT JOIN matches m ON m.project_id = new.project_id

-- Public rows that differ in number between the records modified before 2020 and all records.
WITH later AS (
{public_projects}
), earlier AS (
  WITH crm_projects AS (SELECT * FROM main.crm_projects WHERE modifiedon < '2020-01-01')
  SELECT * FROM (
{public_projects}
  )
), net AS (
  SELECT COLUMNS(* EXCLUDE _n), CAST(sum(_n) AS BIGINT) AS net_copies
  FROM (SELECT *, 1 AS _n FROM later UNION ALL SELECT *, -1 AS _n FROM earlier) GROUP BY ALL
)
SELECT CASE WHEN net_copies > 0 THEN 'added' ELSE 'removed' END AS change, abs(net_copies) AS copies, * EXCLUDE net_copies
FROM net WHERE net_copies <> 0

-- Raw lot rows pointing to a project id that no landed project row carries.
SELECT dcp_projectbblid, _dcp_project_value, dcp_name FROM crm_project_lots l
WHERE _dcp_project_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crm_projects p WHERE p.dcp_projectid = l._dcp_project_value)

-- Time-zone rule version code cut before its first '.', and that text as an integer.
SELECT dcp_projectbblid,
       split_part(timezoneruleversionnumber, '.', 1) AS timezone_code,
       TRY_CAST(split_part(timezoneruleversionnumber, '.', 1) AS BIGINT) AS timezone_number
FROM crm_project_lots

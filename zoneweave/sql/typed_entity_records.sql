-- Raw lots typed by the declared lot schema; unconvertible text and undeclared inputs are NULL.
SELECT CASE WHEN TRY_CAST(trim(statecode) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(statecode) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(statecode) AS DECIMAL(38,9)) AS BIGINT) END AS statecode, CASE WHEN TRY_CAST(trim(statuscode) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(statuscode) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(statuscode) AS DECIMAL(38,9)) AS BIGINT) END AS statuscode, TRY_CAST(trim(createdon) AS TIMESTAMPTZ) AS createdon,
  dcp_name, CASE lower(trim(dcp_developmentsite)) WHEN 'true' THEN true WHEN 'false' THEN false END AS dcp_developmentsite,
  TRY_CAST(trim(dcp_userinputborough) AS DOUBLE) AS dcp_userinputborough, CASE WHEN TRY_CAST(trim(dcp_userinputlot) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(dcp_userinputlot) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(dcp_userinputlot) AS DECIMAL(38,9)) AS BIGINT) END AS dcp_userinputlot,
  TRY_CAST(trim(dcp_bblvalidateddate) AS TIMESTAMPTZ) AS dcp_bblvalidateddate, _ownerid_value, CASE WHEN TRY_CAST(trim(dcp_bblnumber) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(dcp_bblnumber) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(dcp_bblnumber) AS DECIMAL(38,9)) AS BIGINT) END AS dcp_bblnumber,
  TRY_CAST(trim(modifiedon) AS TIMESTAMPTZ) AS modifiedon, CASE WHEN TRY_CAST(trim(dcp_userinputblock) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(dcp_userinputblock) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(dcp_userinputblock) AS DECIMAL(38,9)) AS BIGINT) END AS dcp_userinputblock,
  CASE WHEN TRY_CAST(trim(versionnumber) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(versionnumber) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(versionnumber) AS DECIMAL(38,9)) AS BIGINT) END AS versionnumber, CASE WHEN TRY_CAST(trim(timezoneruleversionnumber) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(timezoneruleversionnumber) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(timezoneruleversionnumber) AS DECIMAL(38,9)) AS BIGINT) END AS timezoneruleversionnumber,
  TRY_CAST(trim(dcp_validatedborough) AS DOUBLE) AS dcp_validatedborough, _modifiedby_value, _dcp_project_value,
  CASE lower(trim(dcp_bblvalidated)) WHEN 'true' THEN true WHEN 'false' THEN false END AS dcp_bblvalidated, dcp_projectbblid, CASE lower(trim(dcp_partiallot)) WHEN 'true' THEN true WHEN 'false' THEN false END AS dcp_partiallot,
  CASE WHEN TRY_CAST(trim(dcp_validatedlot) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(dcp_validatedlot) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(dcp_validatedlot) AS DECIMAL(38,9)) AS BIGINT) END AS dcp_validatedlot, CASE WHEN TRY_CAST(trim(dcp_validatedblock) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(dcp_validatedblock) AS DECIMAL(38,9))) THEN CAST(TRY_CAST(trim(dcp_validatedblock) AS DECIMAL(38,9)) AS BIGINT) END AS dcp_validatedblock, _createdby_value,
  CAST(NULL AS VARCHAR) AS _owningbusinessunit_value, CAST(NULL AS VARCHAR) AS _owninguser_value,
  CAST(NULL AS VARCHAR) AS overriddencreatedon, CAST(NULL AS DOUBLE) AS importsequencenumber, dcp_responsewarning,
  CAST(NULL AS VARCHAR) AS _modifiedonbehalfby_value, CAST(NULL AS VARCHAR) AS dcp_bblgeometry,
  CAST(NULL AS VARCHAR) AS utcconversiontimezonecode, CAST(NULL AS VARCHAR) AS dcp_responseerror,
  CAST(NULL AS VARCHAR) AS _createdonbehalfby_value, CAST(NULL AS VARCHAR) AS dcp_dmsourceid,
  CAST(NULL AS VARCHAR) AS _owningteam_value
FROM crm_project_lots

-- Fields to recode that no metadata feed defines an option set for; a set may be empty.
WITH defined AS (
  SELECT d.LogicalName AS field FROM (SELECT unnest(value) AS d FROM option_feeds) WHERE d.OptionSet IS NOT NULL
)
SELECT field FROM (VALUES ('dcp_visibility'), ('dcp_leaddivision'), ('statuscode'), ('dcp_publicstatus'),
  ('dcp_ulurp_nonulurp'), ('dcp_ceqrtype'), ('dcp_easeis'), ('dcp_applicanttype'), ('dcp_borough'),
  ('dcp_citycouncildistrict'), ('dcp_mihmappedbutnotproposed')) AS f(field)
WHERE NOT EXISTS (SELECT 1 FROM defined d WHERE d.field = f.field)

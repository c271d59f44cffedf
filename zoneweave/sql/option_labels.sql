-- Code-to-label dictionary: latest definition of each field wins (picklists before
-- statuses, later position within a feed), then the last occurrence of each code.
WITH defs AS (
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
SELECT field, code, arg_max(label, opt_pos) AS label FROM opts GROUP BY field, code

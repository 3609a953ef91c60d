-- The valid earthquake features, with the state that their place names, if any.
-- Uses: quake_features
SELECT q.* EXCLUDE (failed_rules), s.state_abbr
FROM quake_features AS q
LEFT JOIN state_codes AS s ON s.state_abbr = upper(regexp_extract(q.place, ',\s*([A-Za-z]{2})$', 1))
WHERE failed_rules = ''

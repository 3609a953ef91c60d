-- The cleaned storms that lie in a state.
-- Uses: cleaned_storms
SELECT c.*, s.state_abbr
FROM cleaned_storms AS c
JOIN state_codes AS s ON upper(s.state_name) = c.state_name

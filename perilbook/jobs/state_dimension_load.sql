SELECT state_abbr, state_fips::INT AS state_fips, state_name FROM state_codes

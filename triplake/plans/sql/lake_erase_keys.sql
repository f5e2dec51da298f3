SELECT {{lake_columns}}
FROM lake_trips ANTI JOIN (FROM erasure_requests WHERE key NOT IN ('', '0')) USING (key)

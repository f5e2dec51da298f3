-- JSON has no number for infinity, so such a value reads back as null.
SELECT * REPLACE ({{finite_numbers}}) FROM ({{fill_missing}})

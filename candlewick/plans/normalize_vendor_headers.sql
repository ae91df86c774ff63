-- Every vendor header entry with its warehouse column name.
SELECT file_id, CAST(pos - 1 AS INTEGER) AS position, header[pos] AS raw_name, header_group[pos] AS name_group,
       CASE WHEN n = 'date' THEN 'price_date' ELSE n END AS name
FROM (SELECT *, generate_subscripts(header, 1) AS pos FROM vendor_files) h,
     LATERAL (SELECT replace(lower(regexp_replace(header[pos], '^\s+|\s+$', '', 'g')), ' ', '_') AS n)

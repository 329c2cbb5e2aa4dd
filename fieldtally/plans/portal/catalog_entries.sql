SELECT pos, rtrim(split_part(line, '##', 1), ' ') AS report_id, split_part(line, '##', 2) AS title
FROM report_catalog

-- The slices that a daytime run on 2 December 2016 writes.
WITH categories (category) AS (VALUES ('营销'), ('收展')),
months (kpi_mon) AS (SELECT * FROM generate_series(201601, 201612)),
production (kpi_name) AS (
    VALUES ('规模保费'), ('标准保费'), ('活动人力'), ('千P人力'), ('3千P人力'), ('1万P人力'),
           ('2万P人力'), ('3万P人力'), ('5万P人力'), ('10万P人力')
)
SELECT category, kpi_name, kpi_mon FROM categories, production, months
UNION ALL SELECT category, kpi_name, 20161202 FROM categories, production
UNION ALL SELECT category, '月初人力', kpi_mon FROM categories, months
UNION ALL SELECT '营销', '主管人力', kpi_mon FROM months

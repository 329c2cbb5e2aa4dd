WITH sums AS (
    SELECT branch, kpi_mon, kpi_name, sum(coalesce(this_mon, 0))::DECIMAL(28, 4) AS figure,
           CASE WHEN sum(last_mon) > 0
                THEN (figure - sum(last_mon))::DOUBLE / sum(last_mon)::DOUBLE END AS growth
    FROM ${stored_base_rows}
    WHERE kpi_mon BETWEEN 100000 AND 999999
    GROUP BY branch, kpi_mon, kpi_name
)
SELECT branch, kpi_mon,
       max(figure) FILTER (kpi_name = '规模保费') AS gross_premium,
       max(figure) FILTER (kpi_name = '标准保费') AS standard_premium,
       max(figure) FILTER (kpi_name = '活动人力') AS active_agents,
       max(figure) FILTER (kpi_name = '千P人力') AS agents_1k,
       max(figure) FILTER (kpi_name = '3千P人力') AS agents_3k,
       max(figure) FILTER (kpi_name = '1万P人力') AS agents_10k,
       max(figure) FILTER (kpi_name = '2万P人力') AS agents_20k,
       max(figure) FILTER (kpi_name = '3万P人力') AS agents_30k,
       max(figure) FILTER (kpi_name = '5万P人力') AS agents_50k,
       max(figure) FILTER (kpi_name = '10万P人力') AS agents_100k,
       max(figure) FILTER (kpi_name = '月初人力') AS opening_headcount,
       max(figure) FILTER (kpi_name = '主管人力') AS supervisors,
       max(growth) FILTER (kpi_name = '规模保费') AS gross_growth,
       max(growth) FILTER (kpi_name = '标准保费') AS standard_growth
FROM sums
GROUP BY branch, kpi_mon

SELECT category, kpi_name, kpi_mon::INT AS kpi_mon, count(processing_time) AS n_rows,
       count(DISTINCT processing_time) AS n_stamps, max(processing_time) AS last_stamp,
       CASE WHEN n_rows = 0 THEN 'missing'
            WHEN n_stamps > 1 THEN 'mixed'
            WHEN last_stamp < TIMESTAMP '2016-12-02 06:00:00' THEN 'stale'
            ELSE 'fresh' END AS status
FROM ${planned_slices} LEFT JOIN ${stored_base_rows} USING (category, kpi_name, kpi_mon)
GROUP BY category, kpi_name, kpi_mon

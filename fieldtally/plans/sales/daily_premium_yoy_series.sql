WITH days AS (
    SELECT strftime(moment, '%Y%m%d')::INT AS kpi_day
    FROM generate_series(DATE '2016-01-01', DATE '2016-12-02', INTERVAL 1 DAY) calendar (moment)
), totals AS (
    SELECT channel, branch, sale_day, sum(coalesce(gmbf, 0)) AS gross,
           sum(coalesce(bzbf, 0)) AS standard
    FROM premium_entries WHERE channel IN ('YX', 'SZ')
    GROUP BY channel, branch, aracde, partnum, teamnum, agntnum, sale_day
), figures AS (
    SELECT channel, branch, kpi_day, sale_day = kpi_day AS is_this,
           CASE WHEN abs(standard) <= 10000000 THEN gross END AS gmbf,
           CASE WHEN abs(standard) <= 10000000 THEN standard END AS bzbf
    FROM totals JOIN days ON sale_day IN (kpi_day, kpi_day - 10000)
)
SELECT channel, branch, kpi_day,
       coalesce(sum(gmbf) FILTER (is_this), 0)::DECIMAL(28, 4) AS gmbf_this,
       coalesce(sum(gmbf) FILTER (NOT is_this), 0)::DECIMAL(28, 4) AS gmbf_last,
       coalesce(sum(bzbf) FILTER (is_this), 0)::DECIMAL(28, 4) AS bzbf_this,
       coalesce(sum(bzbf) FILTER (NOT is_this), 0)::DECIMAL(28, 4) AS bzbf_last,
       count(*) FILTER (is_this AND bzbf >= 0) AS active_this,
       count(*) FILTER (NOT is_this AND bzbf >= 0) AS active_last
FROM figures
GROUP BY ALL

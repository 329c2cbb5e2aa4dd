-- The cells of the caller's `old_rows` and `new_rows`, with null sums on a side that lacks one.
WITH old_cells AS (
    SELECT {category: category, series: series, branch: branch, aracde: aracde, partname: partname,
            teamname: teamname, kpi_name: kpi_name, kpi_mon: kpi_mon} AS cell,
           sum(coalesce(this_mon, 0)) AS old_this, sum(coalesce(last_mon, 0)) AS old_last
    FROM old_rows GROUP BY ALL
), new_cells AS (
    SELECT {category: category, series: series, branch: branch, aracde: aracde, partname: partname,
            teamname: teamname, kpi_name: kpi_name, kpi_mon: kpi_mon} AS cell,
           sum(coalesce(this_mon, 0)) AS new_this, sum(coalesce(last_mon, 0)) AS new_last
    FROM new_rows GROUP BY ALL
)
SELECT unnest(coalesce(o.cell, n.cell)), old_this, new_this,
       old_this = new_this AND old_last = new_last AS agrees
FROM old_cells o FULL JOIN new_cells n ON o.cell IS NOT DISTINCT FROM n.cell

SELECT (y * 100 + m)::INT AS mon, (y - 2015) * 12 + m AS month_no,
       CASE WHEN m = 12 THEN (y + 1) * 100 + 1 ELSE y * 100 + m + 1 END AS next_mon
FROM generate_series(2015, 2016) years (y), generate_series(1, 12) months (m)

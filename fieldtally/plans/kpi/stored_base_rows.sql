SELECT * FROM kpi_store
WHERE series = '营业组' AND category != '个险' AND branch IS DISTINCT FROM '合计'

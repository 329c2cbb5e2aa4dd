SELECT unnest([0, 1000, 3000, 10000, 20000, 30000, 50000, 100000]) AS tier

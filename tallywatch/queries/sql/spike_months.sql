-- The spikes among the rows of `baselined`, with their rounded excess.
SELECT *, (2 * (cents * n - total) + n) // (2 * n) AS excess,
       sign(total) * ((200 * (cents * n - total) + abs(total)) // nullif(2 * abs(total), 0)) AS pct
FROM baselined
WHERE {{is_spike}}

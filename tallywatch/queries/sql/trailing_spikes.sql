-- The spikes over the 365-day baseline.
WITH baselined AS {{trailing_months}}
SELECT * FROM {{spike_months}}

SELECT vendor AS canonical_vendor_id, month_start, excess / 100 AS excess,
       pct::DOUBLE AS excess_percent
FROM {{trailing_spikes}}

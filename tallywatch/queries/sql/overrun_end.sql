-- The last alert day of `missed_month` under the as-written rule. The listed months are followed
-- by a shorter one.
(missed_month + INTERVAL (if(month(missed_month) IN (1, 3, 5, 8, 10), 2, 1)) MONTH)::DATE

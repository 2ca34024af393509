"""DataFrame transformations for alert rules, their shared helpers and reports.

Ids are always compared exactly. Invoices with a null vendor are grouped as one vendor, while a
null invoice id never matches another row.
"""

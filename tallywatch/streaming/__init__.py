"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Invoices arrive months late and some are dated decades ahead, so no job uses a watermark: it
would drop valid rows. State is keyed by vendor and period, or by id, and never kept per raw row.
"""

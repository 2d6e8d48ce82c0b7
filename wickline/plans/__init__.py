"""Multi-step plans: the alert rule with its ledger and outbox, the poll
cycle, backfill planning and data-quality reports."""

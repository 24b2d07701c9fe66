"""Whole jobs and plan-level building blocks: ordering, storage layouts, retention, upserts."""

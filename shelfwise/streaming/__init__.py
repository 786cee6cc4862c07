"""Incremental versions of the transaction summaries over a line stream."""

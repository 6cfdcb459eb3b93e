"""Data quality audits of the feed: rejected rows, their causes, and issues in rows that pass."""

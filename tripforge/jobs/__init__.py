"""Batch jobs that load and maintain a lake: daily runs, reruns, backfills and table maintenance."""

"""Run reporting and pipeline health monitoring across sites."""

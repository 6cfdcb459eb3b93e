"""Trip history across batches: current versions, change tracking and revenue restatements."""

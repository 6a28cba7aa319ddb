"""Streaming jobs that update tables incrementally as email events, contacts and transactions arrive.

Each job processes the data that has arrived since its last run and returns its table. Given a trigger
interval `every`, such as '5 minutes', it keeps running instead. `files_per_batch` limits the batch size.

The feeds deliver duplicates and rows that are weeks late, and the metrics must not lose any data, so no
job uses a watermark and streaming state could never be evicted. Aggregates are instead merged into
partitioned tables, and events that must be retained go to a Parquet log (`batches.EventLog`). Each batch
reads and writes only the affected partitions.
"""

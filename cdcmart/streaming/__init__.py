"""Structured Streaming versions of the jobs.

Arbitrarily late data is accepted, so a watermark cannot bound the state store. State is kept in
warehouse tables instead. Each micro-batch is one transaction identified by its batch ID, so a
committed batch is skipped if it is replayed after a restart.

Each job processes the available files and stops. Rerunning it with the same `warehouse_dir`
processes only new files. `files_per_batch` limits the size of a micro-batch.
"""

"""Structured Streaming jobs over the article feed and sentence sightings.

Each job reads its feed with ``readStream`` and an explicit schema and does
its work in ``foreachBatch``. Every output is written into a folder
partitioned by micro-batch id with dynamic partition overwrite, and each
batch reads earlier state only from batches with a smaller id. A batch that
is replayed after a restart from the checkpoint therefore rewrites exactly
its own output: no item is lost or written twice.
"""

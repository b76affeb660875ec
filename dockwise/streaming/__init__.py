"""Structured Streaming jobs that keep derived tables current as exports arrive.

Every job writes through ``foreachBatch`` into a table partitioned by the
micro-batch id with dynamic partition overwrite: when a batch is replayed
after a failure it rewrites exactly its own partition, so outputs are never
doubled.  Together with the stream's checkpoint (offsets and operator
state) this gives restart without loss or duplicates.
"""

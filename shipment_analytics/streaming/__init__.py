"""Structured Streaming jobs over landed files.

Every stream reads a checkpointed file source and runs with an
``availableNow`` trigger: it processes everything that has landed, in
bounded micro-batches, then stops, and a later start resumes from the
checkpoint at the first file not yet processed. Writes made in
``foreachBatch`` replace their own partitions, so a batch replayed after a
crash leaves the same result as one run.
"""

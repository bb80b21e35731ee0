"""Incremental jobs on Structured Streaming.

Both streams keep their progress in a checkpoint folder and write each
micro-batch's result as a new version of their output table, numbered by
batch id.  A restarted stream resumes after the last committed batch; a
batch that is replayed writes the same content again as another attempt of
its version, so nothing is counted twice and nothing is deleted.
"""

"""Incremental processing of extract files as they land.

Landed extract files are read as a file stream; each micro-batch is merged
into a deduplicated record table (the first landing of a record wins, later
copies are skipped), and only the release years that the batch touched are
recomputed and rewritten downstream.  The stream's checkpoint tracks which
files were processed, and every batch step is idempotent -- a batch run
again after a stop skips the records it already loaded and rewrites the same
years -- so a restarted job neither loses nor double-counts records.
"""

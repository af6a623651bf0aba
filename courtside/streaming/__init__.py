"""Structured Streaming jobs: change feeds and landed pages applied per micro-batch.

Each job reads its source as a file stream with a fixed schema and a
checkpoint, and applies every micro-batch with ``foreachBatch``. State that
must outlive a batch (the keyed table, pages of unfinished fetches) lives in
a :class:`~courtside.sources.store.TableStore`, and batch ``b`` reads
version ``b`` and writes version ``b + 1``. A replayed batch finds its
version committed and writes nothing; a restart resumes after the last
committed batch. Results therefore do not depend on how the input is split
into batches.
"""

"""Structured Streaming jobs.

Each job has two entry points. ``start_...`` takes explicit paths and returns the running query,
which processes the available input and stops, or keeps running when given a trigger interval such
as ``every="10 seconds"``. Extra keyword arguments, such as ``maxFilesPerTrigger``, are passed to
the file source. The function named after the job processes a table in ``data_dir`` and returns
the result; calling it again with the same directories resumes from the checkpoint. It appends
``*`` to the table path, because a file stream accepts a single Parquet file only as a glob.

Jobs that align several topics or keep per-zone state run in two stages: a time-ordered merge
(``operators.merging``), whose finalized rows feed a keyed query. Their ``start_...`` returns both
as ``Stages``, which can be awaited and stopped like a single query.

Three conventions make restarts safe:

* Append output uses Spark's file sink, or a per-batch directory that a replay of the batch skips
  or overwrites.
* Tables are change logs resolved by taking the minimum or maximum row, so replays are idempotent.
* State not managed by Spark alternates between two directories. A batch reads the previous
  batch's state from one and writes to the other, so a replay sees the same state.

A job keeps its latest windows open, and buffers rows that are ahead of its slowest topic, until
later input finalizes them. It returns only published output. ``finish=True`` signals the end of
input and flushes the rest; any rows that arrive afterwards are rejected or quarantined as late.
The two jobs in ``delivery`` that only order a single topic buffer just the rows at its latest
timestamp. For those jobs ``finish`` is enabled by default and does not end the input: it adds a
heartbeat that flushes those rows.
"""

"""Structured Streaming jobs that keep stored tables up to date between nightly loads.

No job sets a watermark, because late-arriving rows must never be dropped. State is stored in the
published tables rather than in executor memory. It is partitioned by key block, so a micro-batch
reads only the blocks it affects. Results are independent of arrival order, batch boundaries and
restarts.
"""

"""Default reference times for the built-in queries: the close of the 2014 business year.

Queries that depend on the current date take it as a parameter, so results are reproducible.
"""

from __future__ import annotations

from datetime import datetime

LOAD_TIME = datetime(2014, 12, 31, 23, 30)
AS_OF = LOAD_TIME.date()

# In queries that demonstrate a reload, lines modified at or after this cutoff arrive later.
ARRIVALS_FROM = datetime(2014, 1, 1)

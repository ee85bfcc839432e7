"""The run date and load timestamp that the tests pass to the jobs."""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2026, 1, 1)
LOADED_AT = dt.datetime(2026, 1, 2, 3, 4, 5)

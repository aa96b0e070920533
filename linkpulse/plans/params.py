"""Default parameters of the packaged jobs.

Reports are computed "as of" a fixed instant instead of the wall clock so that
reruns are reproducible; pass another instant to the operators directly.
"""

import datetime as dt

UTC = dt.timezone.utc

# Instant the packaged reports describe (whole second, off every bucket boundary).
AS_OF = dt.datetime(2025, 3, 30, 23, 59, 30, tzinfo=UTC)
# Instant of the historical owner series.
HISTORICAL_AS_OF = dt.datetime(2025, 3, 15, 12, 0, 0, tzinfo=UTC)
# Public short-link domain and front-end address used to build full URLs and locations.
SHORT_DOMAIN = "https://s.example"
FRONTEND_URL = "https://app.example"
# Secret mixed into generated codes: code = base62(id XOR secret).
CODE_SECRET = 12345
# Number of top links per owner and period.
TOP_K = 5
# Listing page size.
PAGE_SIZE = 10
# Days treated as closed (complete) for rollup reconciliation and repair.
CLOSED_DAYS = (dt.date(2025, 3, 1), dt.date(2025, 3, 29))
# Raw click retention.
RETENTION_DAYS = 30
# Entries of the redirect service's cache, and the longest time that one is kept.
CACHE_SIZE = 50_000
CACHE_TTL_MS = 3_600_000

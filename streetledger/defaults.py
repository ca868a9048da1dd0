"""Default dates for the named queries."""

from datetime import date

# Runs are scheduled on Sundays at this hour (UTC).
RUN_HOUR = 19

# The weekly extract fetches every request created on or after this date.
START_DATE = date(2025, 1, 1)

# Date of the run that last wrote the history table.
HISTORY_DATE = date(2025, 2, 2)

# Date of the run that fetched the current batch.
RUN_DATE = date(2025, 11, 2)

# Date of the last weekly delivery of changes.
LAST_DELIVERY_DATE = date(2025, 12, 28)

# Date of the first run of the next year, when the oldest year of history expires.
NEW_YEAR_RUN_DATE = date(2026, 1, 4)

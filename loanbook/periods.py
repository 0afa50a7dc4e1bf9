"""Default dates for jobs that take only a folder.

Only the ``jobs`` modules use them. The underlying functions take their dates as arguments.
"""

from datetime import UTC, date, datetime

# The first month end of the reporting period.
FIRST_MONTH_END = date(2023, 4, 30)

# As-of date and run timestamp of the initial delivery.
BOOK_DATE = date(2025, 9, 30)
FIRST_RUN = datetime(2025, 10, 1, tzinfo=UTC)

# As-of date and run timestamp of the next delivery.
NEXT_BOOK_DATE = date(2025, 10, 31)
NEXT_RUN = datetime(2025, 11, 1, tzinfo=UTC)

# Train/test split dates: models are trained on earlier data and evaluated on later data.
CREDIT_SCORE_SPLIT = date(2024, 10, 1)
LATE_SCORE_SPLIT = date(2025, 6, 1)
FORECAST_BACKTEST = date(2025, 7, 31)

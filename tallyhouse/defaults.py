"""Default reporting dates for the predefined queries, covering Q1 2018.

Only the `queries` modules use these defaults. Jobs and reports take their dates as arguments.
"""

from datetime import date

from tallyhouse.days import DayRange

REPORT_DATE = date(2018, 2, 1)
JANUARY = DayRange.month_before(REPORT_DATE)
OPENING_DAY = JANUARY.eve
FIRST_BUSINESS_DAY = date(2018, 1, 9)

MARCH = DayRange(date(2018, 3, 1), date(2018, 3, 31))
QUARTER = DayRange(JANUARY.first, MARCH.last)
MONTHLY_REPORT_DATES = (REPORT_DATE, date(2018, 3, 1), date(2018, 4, 1))
QUARTER_REPORT_DATES = (
    REPORT_DATE,
    date(2018, 2, 15),
    date(2018, 3, 1),
    date(2018, 4, 1),
)

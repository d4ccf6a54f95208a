"""Default job parameters, based on the ranking experiment of June 2022.

Jobs never read the system clock, so every run is reproducible. The CLI passes the current date
and time to the scheduled jobs.
"""

from datetime import date, datetime

from feedpulse.functions.periods import DateRange
from feedpulse.operators.units import Pair

RUN_DATE = date(2022, 6, 27)
RUN_TIME = datetime(2022, 6, 27, 19, 7)
DROP_DAY = date(2022, 6, 23)

UNTREATED_WEEK = DateRange(date(2022, 6, 6), date(2022, 6, 12))
EXPERIMENT_WEEK = DateRange(date(2022, 6, 13), date(2022, 6, 19))

UNTREATED_PAIR = Pair(2, 3)
EXPERIMENT_PAIR = Pair(1, 2)
EXPERIMENT_PAIRS = (Pair(0, 3), Pair(1, 2))

SEED = 42
SIGNIFICANCE_LEVEL = 0.05

"""Default parameters of the parameterised jobs.

They pick a block, a day or thresholds inside the school year covered by the
tables (2023-09-01 to 2024-08-31); callers can pass their own.
"""

import datetime as dt

BLOCK = "CPP"
FINISH_BLOCK = "C"
BLOCK_PAIR = ("CPP", "DO")
DAY = dt.date(2024, 3, 12)
TASK_TRIPLE = ("C1_shell_basics", "C2_string_library", "C3_text_filter")
LUCKY_RUN = 3
EARLY_BEFORE_US = 9 * 3600 * 1_000_000
EARLY_TIMES = 3
LEAVE_TIMES = 3
LEAVE_DAYS = 30
LEAVE_TIMES_SPEC = 1
AS_OF = dt.date(2024, 3, 31)

# The day new checks are dated when review commands are applied ("today").
COMMANDS_AS_OF = dt.date(2024, 9, 1)

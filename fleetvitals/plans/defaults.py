"""Example defaults for the time and statement parameters of the built-in jobs.

The values match the sample fleet, so every job can be run on it as `job(spark, data_dir)`. For any
other fleet, pass explicit values; the CLI requires them. Jobs never default to the current system time.
"""

from datetime import datetime

AS_OF = datetime(2025, 3, 11, 12)
YESTERDAY = datetime(2025, 3, 10, 12)
PURGE_TIME = datetime(2025, 3, 18)
RESTORE_TARGET = datetime(2025, 3, 11)

SCHEDULE_START = datetime(2025, 3, 8)
JOB_TRAINING_END = datetime(2025, 3, 8, 12)
BACKUP_TRAINING_END = datetime(2025, 3, 8)

# The standard reports cover one working day and compare it with the previous day.
WORKING_DAY = "2025/03/10 08.00"
WORKING_DAY_END = "2025/03/10 16.00"
WORKING_DAY_SNAPSHOTS = 8
AFTERNOON = "2025/03/10 14.00"
AFTERNOON_SNAPSHOTS = 4
DAY_BEFORE = "2025/03/09 08.00"
SERVICE_BEGIN = "2025/03/10 06.00"
SERVICE_END = "2025/03/10 22.00"
THREE_DAYS_AGO = "2025/03/08 12.00"
NOW = "2025/03/11 12.00"
WATCHED_STATEMENT = "21fyzwpj6gkjm"

# A match-all search, plus two that would misbehave if arguments were interpolated into the query (SQL injection).
SEARCH_FRAGMENTS = ("", "o''clock", "%' OR 'a'='a")
SEARCH_SINCE = datetime(2025, 3, 10)

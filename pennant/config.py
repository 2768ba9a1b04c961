"""Settings of the recap: slot codes, thresholds and the texts of the message.

Every value here is a default; the functions that use one take it as a parameter.
"""

from dataclasses import dataclass

# Lineup slots that hold pitchers; every other slot is a hitting slot.
PITCHER_SLOTS = (13, 14, 15)

# Lineup slots that do not score: 16 is the bench, 17 the injured list.
INACTIVE_SLOTS = (16, 17)

# A week is complete once its league has scores on this many distinct days.
MIN_DAYS = 7

# Number of best players listed per team and position.
TOP_K = 3

# Width of the wide day table: the longest week of the calendar has 14 days.
DAY_COLUMNS = 14

# Position labels.
HITTER = "hitter"
PITCHER = "pitcher"

# Score grains of the fact tables.
DAILY = "daily"
WEEKLY = "weekly"



@dataclass(frozen=True)
class Texts:
    """Texts of the recap message; {week} becomes the week number."""

    subject: str = "Week {week} Fantasy Recap"
    heading: str = "Week {week} Summary \U0001f986⚾"
    greeting: str = "Good morning,"
    introduction: str = "Week {week} is in the books: first who got lucky so far, then every game."


TEXTS = Texts()
DEFAULT_SENDER = "recap@localhost"

# Longest address the subscriber table accepts.
MAX_EMAIL_LENGTH = 255

# Rows per chunk when a long ordered document is folded in two levels.
FOLD_CHUNK = 512

# Id range per bucket when a large group is numbered without one task holding all of it.
ORDINAL_BUCKET = 4096

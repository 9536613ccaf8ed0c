"""Default business dates and settings for the predefined queries."""

from datetime import date, timedelta

from regulars.catalogue import FeatureSettings

# End date of the order log. Its labels were observed after this date.
LOG_END = date(2017, 2, 28)
# End date of the order feed.
FEED_END = date(2017, 5, 31)

SETTINGS = FeatureSettings(as_of=LOG_END)

SNAPSHOT_CUTOFFS = (date(2016, 5, 31), date(2016, 8, 31), date(2016, 11, 30))
DRIFT_BASELINE = date(2016, 8, 31)
# Month ends from January 2015 to November 2016. The last is followed by 90 days of log data.
LABEL_CUTOFFS = tuple(
    date(2015 + month // 12, month % 12 + 1, 1) - timedelta(1) for month in range(1, 24)
)

# Number of batches a stored feed is split into when it is merged or replayed as a stream.
FEED_BATCHES = 3
MODEL_NAME = "random_forest"

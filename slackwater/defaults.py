"""Default window, session and replay settings for jobs and reports."""

from slackwater.functions.event_time import HOUR, SECOND

# Room temperatures are averaged over tumbling windows of this size.
ROOM_WINDOW_MS = 3 * SECOND

# Window size and slide interval for the record feed.
FEED_WINDOW_MS = 10
FEED_SLIDE_MS = 5

# Session gaps for the unkeyed record feed, the keyed record feed and user events.
FEED_GAP_MS = 3
KEY_GAP_MS = 5
USER_GAP_MS = 6 * HOUR

# Allowed lateness for record feed windows that accept late records.
FEED_LATENESS_MS = 20

# A replay splits the stored table into this many micro-batches so that windows close mid-stream.
NUM_MICRO_BATCHES = 2

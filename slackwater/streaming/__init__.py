"""Windowed stream processing: jobs, replays, and the two kinds of streaming state."""

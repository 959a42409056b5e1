"""Composable DataFrame operators. Most take ``posts``: any DataFrame with ``text`` and ``event_time``."""

"""Reports built on the marts, for dashboards and for the data collection and moderation teams."""

"""Business reports on current and historical policy holdings."""

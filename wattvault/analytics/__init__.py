"""Analytics on archived telemetry. ``history`` always refers to raw, uncleaned archive rows."""

"""Column names shared by the readings table and its derived tables."""

# The thirteen measure columns of every feed, in feed order.
MEASURES = [
    "pm2_5", "pm10", "no", "no2", "nox", "nh3", "co", "so2", "o3",
    "benzene", "toluene", "xylene", "aqi",
]

# Columns of the readings table, in order.
READING_COLUMNS = ["timestamp", "source", "stationid", "city", *MEASURES, "aqi_bucket"]

# Text columns of the readings table that the column profile covers.
TEXT_COLUMNS = ["source", "stationid", "city", "aqi_bucket"]

# The label that stands in for a missing station or city in calibration.
UNKNOWN = "unknown"

"""Default settings for the ingestion and serving jobs."""

from placefeed.functions.geo import BoundingBox

TOPIC = "tweets"
RESULTS_TOPIC = "tweets_results"
CONSUMER_GROUP = "serving"
VIEWER_GROUP = "viewer"
VIEW_SECONDS = 100.0
RETENTION_DAYS = 14

# Target country and its bounding box in degrees.
HOME_COUNTRY = "UA"
HOME_BBOX = BoundingBox(
    west=22.0856083513, south=44.3614785833, east=40.0807890155, north=52.3350745713
)

# Keywords to track, as comma-separated words and hashtags.
TRACK_TERMS = "btc,#eth,ada"

# Zero-based index of each field in a delimited line.
DELIMITED_POSITIONS = {
    "created_at": 0,
    "screen_name": 15,
    "text": 3,
    "hashtags": 55,
    "coordinates": 36,
    "country": 40,
    "country_code": 41,
    "location": 18,
}

# Geographic aggregates are suppressed for groups with fewer accounts than this.
MIN_AUTHORS = 3

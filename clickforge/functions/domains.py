"""The value domains of a generated event, in draw order.

A choice draw takes item ``h % k`` of its list, so the order here is part
of the output and must not change.
"""

# Device makers, operating systems and navigation kinds an event may report.
MANUFACTURERS = ("Apple", "Samsung", "Google", "OnePlus")
SYSTEM_NAMES = ("iOS", "Android")
NAV_TYPES = ("menu", "button", "swipe")
# Interaction kinds: event type and interaction subtype.
EVENT_TYPES = ("click", "view", "scroll")
GH_SUB_TYPES = ("navigation", "gesture", "tap")
# Content kinds, categories, media formats and languages.
CONTENT_TYPES = ("video", "article", "image")
CATEGORIES = ("news", "sports", "entertainment")
FORMATS = ("mp4", "jpg", "png")
LANGUAGES = ("en", "fr", "es")

# The one constant interaction type every event carries.
GH_TYPE = "userInteraction"

# Text prefixes of generated identifiers and labels.
USER_PREFIX = "user"
SESSION_PREFIX = "session-"
EVENT_PREFIX = "event-"
PROJECT_PREFIX = "proj-"
NAV_PREFIX = "nav-"
TEST_PREFIX = "test-"
URL_PREFIX = "https://example.com/resource/"
PROJECT_NAME_PREFIX = "Project_"
DEVICE_PREFIX = "Device_"
PAGE_PREFIX = "Page_"
TITLE_PREFIX = "Title_"
TAG_PREFIX = "tag"
DESCRIPTION_PREFIX = "Description for event "

# Inclusive integer ranges of the drawn numbers.
PROJECT_NAME_RANGE = (1, 100)
APP_VERSION_RANGES = ((1, 5), (0, 9), (0, 9))
API_VERSION_RANGES = ((1, 5), (0, 9))
SYSTEM_VERSION_RANGES = ((9, 16), (0, 9))
INSTALL_OFFSET_RANGE = (10000, 50000)
UPDATE_OFFSET_RANGE = (1000, 5000)
DEVICE_MODEL_RANGE = (100, 999)
TITLE_RANGE = (1, 100)
TAG_COUNT_RANGE = (1, 3)
TAG_RANGE = (1, 5)
SIZE_RANGE = (500, 5000)
# Real ranges and their decimal places: rating, latitude, longitude.
RATING_RANGE = (1, 5, 1)
LATITUDE_RANGE = (-90, 90, 6)
LONGITUDE_RANGE = (-180, 180, 6)

# Fixed-width identifiers other than session and event ids use 6 hex digits.
SHORT_ID_WIDTH = 6
# Screens are 5 seconds long and start 10 seconds apart from the run clock.
STEP_SECONDS = 10
SCREEN_SECONDS = 5

"""Rule lists and patterns shared by the directory jobs.

Every list here is a default: operators take it as a keyword argument so a
team can tune a run without editing code.
"""

from __future__ import annotations

# Listing columns in the order the directory is written (website before phone).
LISTING_COLUMNS = ("name", "street", "city", "state", "zip", "website", "phone", "source")
# The stored listing table adds input order and the adult-use/medical tag.
STORED_COLUMNS = ("ord",) + LISTING_COLUMNS + ("category",)

# Columns where the texts "nan" and "none" also mean "no value".
NAN_AWARE_COLUMNS = ("website", "phone")

DEFAULT_STATE = "NJ"

# Address patterns. "loose" is matched from the start of a line and allows
# commas in the street; "strict" must match the whole line and needs a digit
# in the street. Both run in Unicode mode so \s, \w and \d behave alike on
# every engine.
ADDRESS_LOOSE = r"^(.+?)\s*,\s*([A-Za-z'.\-\s]+)\s*,\s*(NJ)\s*(\d{5})?"
ADDRESS_STRICT = r"^\s*([\w.\-#&' ]+\d[\w.\-#&' ]*),\s*([A-Za-z.\- &'()]+),\s*(NJ)\s*(\d{5})?\s*$"

# A phone-shaped run of text: optional country code, area code, exchange, line.
PHONE_PATTERN = r"(?:\+?1[\s\-.)]*)?\(?\d{3}\)?[\s\-.)]*\d{3}[\s\-.)]*\d{4}"

# Labels on map cards that are controls, not business names (whole line, any case).
BUTTON_LABELS = ("get directions", "directions", "website", "view website")

# Substrings that make a link unusable as a business website, per harvest style.
BLOCK_IFRAME = ("nj.gov", "facebook.com", "instagram.com", "twitter.com", "x.com")
BLOCK_TEXT = BLOCK_IFRAME + ("youtube.com",)
BLOCK_CARD = ("facebook.com", "instagram.com", "twitter.com", "x.com", "youtube.com",
              "nj.gov", "my.atlist.com")
BLOCK_PANEL = BLOCK_CARD + ("tiktok.com",)

# Host lists used to classify websites.
SOCIAL_HOSTS = ("facebook.com", "instagram.com", "twitter.com", "x.com", "youtube.com",
                "tiktok.com", "linktr.ee")
DIRECTORY_HOSTS = ("weedmaps.com", "leafly.com", "iheartjane.com", "dutchie.com")
BANNED_CRAWL = SOCIAL_HOSTS + ("nj.gov", "my.atlist.com", "google.com", "maps.google.",
                               "bing.com", "mapquest.com", "apple.com", "waze.com",
                               "yelp.com", "tripadvisor.com", "square.site")
BANNED_SEARCH = BANNED_CRAWL + DIRECTORY_HOSTS + ("menus.", "menufy.com", "doordash.com",
                                                  "grubhub.com", "uber.com", "lyft.com",
                                                  "postmates.com")

# Contact pages tried after a landing page, per crawl profile, in order.
CONTACT_PATHS_ORIGIN_FIRST = ("/contact", "/contact-us", "/contactus", "/locations",
                              "/location", "/about", "/about-us")
CONTACT_PATHS_URL_FIRST = ("/contact", "/contact-us", "/contactus", "/locations",
                           "/location", "/store", "/stores", "/about", "/about-us")

# Domain suffixes tried when guessing a website from a business name.
GUESS_SUFFIXES = (".com", ".org", ".net")

# Web-search query templates: name, then city.
SEARCH_TEMPLATES = ("{name} {city} NJ dispensary", "{name} {city} New Jersey cannabis")
SEARCH_TOP_K = 10

# Section headings that tag the listing cards after them.
CATEGORY_LABELS = {
    "R": ("adult-use cannabis", "adult use cannabis", "adult-use", "adult use", "recreational"),
    "M": ("medicinal cannabis", "medical cannabis", "medicinal", "medical",
          "alternative treatment", "atc", "atcs"),
}

# Embedded map iframes hold the listing cards.
EMBED_MARKER = "my.atlist.com/map"
EMBED_FALLBACK = "https://my.atlist.com/map/default"

# Open-data feed field aliases, in priority order, then the nested location key.
FEED_ALIASES = {
    "name": (("name", "business_name", "retailer_name", "dispensary_name"), None),
    "street": (("address", "street_address", "location_address", "site_address"), "address"),
    "city": (("city", "municipality", "town"), "city"),
    "state": (("state", "st"), None),
    "zip": (("zip", "zipcode", "postal_code"), "zip"),
    "phone": (("phone", "phone_number", "telephone"), None),
    "website": (("website", "website_url", "url"), None),
}
FEED_SOURCE = "open data feed"

# Menu platforms, matched on a host or a host suffix, in priority order.
PLATFORM_SIGNATURES = (("dutchie.com", "Dutchie"), ("iheartjane.com", "Jane"),
                       ("weedmaps.com", "Weedmaps"), ("leafly.com", "Leafly"))

# Finder harvests add iframe rows when the top document yields fewer than this.
FINDER_MIN_ROWS = 10
# Progress is saved at least this often, in rows, by the restartable jobs.
SEARCH_SAVE_EVERY = 20
CRAWL_SAVE_EVERY = 25

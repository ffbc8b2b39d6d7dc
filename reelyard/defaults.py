"""Default settings shared by the analyses. Each can be overridden through a function parameter."""

# Title types classified as films and series.
FILM_AND_SERIES_TYPES = ("movie", "tvSeries")

# Inclusive year ranges whose title counts are compared to measure growth.
BASE_PERIOD = (1990, 2000)
TARGET_PERIOD = (2010, 2020)

# Inclusive year ranges used to count titles per person.
CREW_PERIODS = ((1995, 2000), (2005, 2010), (2015, 2020))

# Year range of the analyses: FROM_YEAR <= year < UNTIL_YEAR.
FROM_YEAR = 1900
UNTIL_YEAR = 2030

# A highly rated title has a rating strictly above RATING_THRESHOLD and at least MIN_VOTES votes.
RATING_THRESHOLD = 8.5
MIN_VOTES = 10_000

# Train/test split: models are trained on titles before this year and evaluated on the rest.
CUTOFF_YEAR = 2020

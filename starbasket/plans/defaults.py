"""Default parameters shared across jobs."""

DEFAULT_YEAR = 2018
DEFAULT_STATE = "NV"

# Number of entries in a top-N ranking.
TOP_N = 10

# A business is popular if it has strictly more reviews than this.
POPULARITY_THRESHOLD = 10

# A user qualifies if they reviewed strictly more distinct businesses than this.
BASKET_SIZE_THRESHOLD = 10

# Minimum support (basket count) of a frequent itemset, for all users and for qualified users respectively.
SUPPORT = 8
QUALIFIED_SUPPORT = 20

# A chunk key that is easy to verify by hand.
CHUNK_BY_LAST_CHARACTER = "ascii(right(basket, 1))"

MIN_CONFIDENCE = 0.5
N_PARTITIONS = 15

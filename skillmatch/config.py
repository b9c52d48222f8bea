"""Fixed parameters of the matching service.

These values define the service's answers, so they are kept in one place.
"""

# Blend of the two scores used for ranking: 0.7 x similarity + 0.3 x match ratio,
# written as integer tenths so the blended score is one exact division.
SIMILARITY_WEIGHT_TENTHS = 7
RATIO_WEIGHT_TENTHS = 3

# Candidates kept per request, by similarity, before the eligibility filters.
CANDIDATES_K = 500
# Results returned per request, by blended score.
TOP_N = 10
# Inclusive floor on the match ratio; the request cannot change it.
MIN_MATCH_RATIO = 0.5
# Inclusive similarity floor when the request gives none.
DEFAULT_MIN_SIMILARITY = 0.70

# Slots of the binary hashed feature vector.
NUM_FEATURES = 1 << 18
# Min-hash tables used for approximate candidate search.
NUM_HASH_TABLES = 10
MINHASH_SEED = 2024

# Rows per publish batch.
PUBLISH_BATCH_SIZE = 500
# Largest accepted upload, in bytes (15 MiB).
MAX_UPLOAD_BYTES = 15 * 1024 * 1024

# Scores closer than this are treated as equal when compared with a threshold.
SCORE_EPSILON = 1e-12

# Columns that identify a person but are not needed by the store.
PERSONAL_COLUMNS = ("gender", "address", "birth_date")

# Token family prefixes.
SKILL_PREFIX = "skill:"
COURSE_PREFIX = "course:"
MAJOR_PREFIX = "major:"
TRAINING_PREFIX = "training:"

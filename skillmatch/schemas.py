"""Schemas of the tables the service reads and writes."""

from pyspark.sql import types as T

PROFILE_FIELDS = (
    "id", "full_name", "email", "gender", "address", "birth_date", "gpa", "major",
    "skills", "courses", "studying_hours", "training", "created_at", "updated_at",
)

# The raw profile CSV: every cell is text.
RAW_PROFILE = T.StructType([T.StructField(name, T.StringType()) for name in PROFILE_FIELDS])

# A profile as typed from the CSV.
TYPED_PROFILE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("gpa", T.StringType()),
    T.StructField("major", T.StringType()),
    T.StructField("skills", T.ArrayType(T.StringType())),
    T.StructField("courses", T.ArrayType(T.StringType())),
    T.StructField("studying_hours", T.IntegerType()),
    T.StructField("training", T.IntegerType()),
    T.StructField("created_at", T.DateType()),
    T.StructField("updated_at", T.DateType()),
])

# The JSON value of a topic message: the 14 profile fields, dates as text.
MESSAGE_VALUE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("gpa", T.StringType()),
    T.StructField("major", T.StringType()),
    T.StructField("skills", T.ArrayType(T.StringType())),
    T.StructField("courses", T.ArrayType(T.StringType())),
    T.StructField("studying_hours", T.IntegerType()),
    T.StructField("training", T.IntegerType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])

# Envelope columns of the profile topic as a stream source gives them.
MESSAGE_ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One row of the profile store.
STORED_PROFILE = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gpa", T.StringType()),
    T.StructField("major", T.StringType()),
    T.StructField("skills", T.ArrayType(T.StringType())),
    T.StructField("courses", T.ArrayType(T.StringType())),
    T.StructField("studying_hours", T.IntegerType()),
    T.StructField("training", T.IntegerType()),
    T.StructField("created_at", T.DateType()),
    T.StructField("updated_at", T.DateType()),
])

STORED_COLUMNS = tuple(f.name for f in STORED_PROFILE.fields)

# A received request.
RECEIVED_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# A typed request, keyed by its id column.
REQUEST_FIELDS = (
    "skills", "courses", "major", "min_gpa", "min_similarity", "training", "min_studying_hours",
)

UPLOAD_FIELD = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

UPLOAD_FILE = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Columns of one ranked match.
MATCH_COLUMNS = (
    "request_id", "rank", "id", "full_name", "email", "major", "gpa_d", "skills_arr",
    "courses_arr", "training", "studying_hours", "similarity", "match_ratio", "final_score",
)

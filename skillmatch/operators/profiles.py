"""Profile rows: typing, publishing increments, topic messages and the profile store.

The flow of one profile: a raw CSV row is typed, selected above the publish cursor,
encoded as a topic message, decoded and cleaned by the consumer, and upserted into
the store by ``_id``. Every step here is a DataFrame-to-DataFrame function that works
the same on a batch or a streaming DataFrame (except the ordered ones).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.exact_json import int_value, is_json, string_list, text_value, with_json_object
from ..functions.text import DECIMAL_PATTERN, empty_to_null, is_blank, strip, truncated_int32
from ..schemas import MESSAGE_VALUE, PROFILE_FIELDS, STORED_COLUMNS
from .skew import key_offsets, number_rows

# A date typed as M/d/yyyy: month and day of one or two digits, a four-digit year.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# An ISO date at the start of the text, alone or followed by a space or 'T' and anything.
ISO_DATE_PREFIX_PATTERN = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T].*)?$"

# A whole text that is a JSON array of double-quoted strings and nulls. Quantifiers are
# possessive, so long lists are matched without backtracking.
_JSON_ITEM = r'(?>"[^"\\]*+(?>\\.[^"\\]*+)*+"|null)'
JSON_STRING_ARRAY_PATTERN = rf"(?s)^[ \t\r\n]*+\[[ \t\r\n]*+(?>{_JSON_ITEM}[ \t\r\n]*+(?>,[ \t\r\n]*+{_JSON_ITEM}[ \t\r\n]*+)*+)?+\][ \t\r\n]*+$"

_INT_COLUMNS = ("id", "studying_hours", "training")
_LIST_COLUMNS = ("skills", "courses")
_DATE_COLUMNS = ("created_at", "updated_at")


# ---------------------------------------------------------------- small steps

def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is present."""
    return df.filter(F.col(key).isNotNull())


def drop_personal(df: DataFrame, columns: tuple[str, ...] = config.PERSONAL_COLUMNS) -> DataFrame:
    """The rows without the personal columns (full name and email stay)."""
    return df.drop(*columns)


# ---------------------------------------------------------------- typing the CSV

def _json_string_list(c: Column) -> Column:
    """Text read as a JSON array of strings (or nulls); anything else is null."""
    return F.when(c.rlike(JSON_STRING_ARRAY_PATTERN), F.from_json(c, "array<string>"))


def _us_date(c: Column) -> Column:
    """The part before the first space read as M/d/yyyy; impossible dates give null."""
    head = F.substring_index(c, " ", 1)
    return F.when(head.rlike(US_DATE_PATTERN), F.try_to_date(head, "M/d/yyyy"))


def type_profile_rows(raw: DataFrame) -> DataFrame:
    """Type raw CSV profile rows; rows whose id does not parse are dropped.

    Numbers are truncated toward zero, lists are JSON arrays of strings, dates are
    M/d/yyyy; a bad value becomes null. Repeated rows and ids stay.
    """
    return drop_null_keys(_typed(raw), "id")


def _typed_columns() -> dict[str, Column]:
    out = {}
    for name in PROFILE_FIELDS:
        c = empty_to_null(F.col(name))
        if name in _INT_COLUMNS:
            c = truncated_int32(c)
        elif name in _LIST_COLUMNS:
            c = _json_string_list(c)
        elif name in _DATE_COLUMNS:
            c = _us_date(c)
        out[name] = c
    return out


def _typed(raw: DataFrame) -> DataFrame:
    return raw.select(*[c.alias(name) for name, c in _typed_columns().items()])


def profile_row_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that are dropped or lose a value while typing, with every reason.

    ``bad_id`` means the row is dropped; ``bad_<column>`` means a non-blank cell became null.
    """
    typed = _typed_columns()
    checks = {"bad_id": typed["id"].isNull()}
    for name in ("studying_hours", "training", "skills", "courses", "created_at", "updated_at"):
        checks["bad_" + name] = ~is_blank(F.col(name)) & typed[name].isNull()
    reasons = F.filter(F.array(*[F.when(checks[label], F.lit(label)) for label in sorted(checks)]),
                       lambda x: x.isNotNull())
    return (raw.select(*PROFILE_FIELDS, reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


# ---------------------------------------------------------------- publishing

def rows_after(typed: DataFrame, cursor: int = 0) -> DataFrame:
    """Typed rows with id strictly above the cursor (pushed down as a plain filter)."""
    return typed.filter(F.col("id") > F.lit(cursor))


def profiles_after_cursor(typed: DataFrame, cursor: int = 0) -> DataFrame:
    """Rows to publish with ``seq``, their position from 1 in ascending id order."""
    return number_rows(rows_after(typed, cursor), "id", "seq")


def publish_batches(selected: DataFrame, size: int = config.PUBLISH_BATCH_SIZE) -> DataFrame:
    """Batches of ``size`` rows in id order: batch_id, rows, first_id and last_id.

    Works from per-id counts and their start positions: an id spanning several batches
    is expanded once per batch it touches, never once per row.
    """
    keys = key_offsets(selected.select("id"), "id")
    end = F.col("start") + F.col("n")
    first_batch = F.floor(F.col("start") / size) + 1
    last_batch = F.floor((end - 1) / size) + 1
    touched = keys.select("id", "start", "n",
                          F.explode(F.sequence(first_batch.cast("long"), last_batch.cast("long"))).alias("batch_id"))
    overlap = (F.least(end, F.col("batch_id") * size)
               - F.greatest(F.col("start"), (F.col("batch_id") - 1) * size))
    return (touched.groupBy("batch_id")
            .agg(F.sum(overlap).cast("long").alias("rows"), F.min("id").alias("first_id"), F.max("id").alias("last_id")))


def high_water_mark(typed: DataFrame, previous: int = 0) -> DataFrame:
    """The next cursor: the greatest id above ``previous`` (or ``previous``) and the rows published."""
    above = rows_after(typed, previous)
    return above.agg(
        F.lit(previous).cast("int").alias("previous"),
        F.coalesce(F.max("id"), F.lit(previous)).cast("int").alias("new_cursor"),
        F.count(F.lit(1)).cast("long").alias("published"),
    )


def encode_messages(typed: DataFrame, drop_columns: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic messages: key is the id as text, value the row as a JSON object (nulls left out).

    ``drop_columns`` are left out of the value; ``keep`` columns are passed through.
    """
    fields = [c for c in PROFILE_FIELDS if c not in drop_columns]
    value = F.to_json(F.struct(*[F.col(c) for c in fields]), {"dateFormat": "yyyy-MM-dd"})
    return typed.select(
        F.col("id"), *keep,
        F.col("id").cast("string").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def changed_profiles(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Typed rows to publish because the store differs: one per id, with ``change`` 'new' or 'edited'.

    An id's latest rows are those with its greatest ``updated_at``, null counting as lowest. The id is left out
    when one of them equals its stored row in all stored columns; personal columns don't count. Ids up to 0 are
    ignored. Rows with equal content are merged before any id comes together in one task, so neither
    step holds all rows of a much edited id.
    """
    content = [c for c in STORED_COLUMNS if c != "_id"]
    personal = F.struct(*config.PERSONAL_COLUMNS)
    new = rows_after(typed).select("id", *content, personal.alias("_personal"), F.lit(True).alias("_sent"), F.lit(False).alias("_kept"))
    old = stored.select(F.col("_id").alias("id"), *content, F.lit(None).cast(new.schema["_personal"].dataType).alias("_personal"),
                        F.lit(False).alias("_sent"), F.lit(True).alias("_kept"))
    contents = (new.unionByName(old).groupBy("id", *content)
                .agg(F.max("_personal").alias("_personal"), F.max("_sent").alias("_sent"), F.max("_kept").alias("_kept")))
    order = F.struct("_sent", "updated_at", "_kept")
    latest = contents.groupBy("id").agg(F.max_by(F.struct(*content, "_personal", "_sent", "_kept"), order).alias("_row"),
                                        F.max("_kept").alias("_known"))
    return (latest.filter(F.col("_row._sent") & ~F.col("_row._kept"))
            .select(F.col("id").cast("int").alias("id"), "_row.*", "_row._personal.*", F.when(F.col("_known"), "edited").otherwise("new").alias("change"))
            .select(*PROFILE_FIELDS, "change"))


# ---------------------------------------------------------------- consuming the topic

def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded fields as ``profile`` and ``reason``, which is null for a usable message.

    Both the decoded and the dropped messages can be taken from the result, so they cost one parse.
    """
    text = F.col("value").cast("string")
    value = F.col("_value")
    readers = {"int": int_value, "array<string>": string_list, "string": text_value}
    fields = [readers[f.dataType.simpleString()](value["s" + f.name]).alias(f.name) for f in MESSAGE_VALUE.fields]
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.is_valid_utf8(text), F.lit("bad_utf8"))
              .when(value.isNull(), F.when(is_json(text), F.lit("not_object")).otherwise(F.lit("bad_json")))
              .when(value["sid"].isNull(), F.lit("no_id"))
              .when(F.col("profile.id").isNull(), F.lit("bad_id")))
    return (with_json_object(messages, "_value", F.when(F.is_valid_utf8(text), text), PROFILE_FIELDS)
            .withColumn("profile", F.struct(*fields)).withColumn("reason", reason).drop("_value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """The 14 profile fields of each message with a usable 32-bit integer id.

    A field of the wrong type is null on its own; a number in a text field keeps the text it was
    written with. The message is dropped only when the value is null, not UTF-8, not exactly one
    JSON object, or its id is missing or bad.
    """
    return decoded(parse_messages(messages))


def decoded(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fields of the usable messages among parsed ones, and the messages' ``keep`` columns."""
    return parsed.filter(F.col("reason").isNull()).select("partition", "offset", *keep, "profile.*")


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that decoding drops, copied unchanged, with the first reason that applies."""
    return rejected(parse_messages(messages))


def rejected(parsed: DataFrame) -> DataFrame:
    """The unusable messages among parsed ones, with their reasons."""
    return parsed.filter(F.col("reason").isNotNull()).select("partition", "offset", "key", "value", "reason")


def _iso_date(c: Column) -> Column:
    head = F.regexp_extract(c, ISO_DATE_PREFIX_PATTERN, 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-MM-dd"))


def clean_messages(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Storable profile changes: personal columns dropped, id renamed to _id, ISO dates parsed.

    ``keep`` columns are passed through.
    """
    fields = [c for c in PROFILE_FIELDS if c not in config.PERSONAL_COLUMNS and c != "id"]
    cols = []
    for c in fields:
        col = F.col(c)
        if c in _DATE_COLUMNS:
            col = _iso_date(col)
        cols.append(col.alias(c))
    return decoded.select("partition", "offset", *keep, *cols, F.col("id").alias("_id"))


# ---------------------------------------------------------------- the profile store

def _payload() -> Column:
    return F.struct(*[F.col(c) for c in STORED_COLUMNS if c != "_id"])


def upsert_profiles(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Current profiles: each _id takes its change with the greatest (offset, partition).

    A change replaces the stored row whole, nulls included; ids without changes keep
    their stored row; nothing is deleted. The latest change per id is found with a
    map-side partial aggregation, so a hot id costs one row per task before the shuffle.
    Applying the same changes again gives the same result.
    """
    base = stored.select(F.col("_id").cast("long").alias("_id"), F.lit(-1).cast("long").alias("offset"),
                         F.lit(-1).alias("partition"), _payload().alias("_p"))
    delta = changes.select(F.col("_id").cast("long").alias("_id"), F.col("offset").cast("long"),
                           F.col("partition").cast("int"), _payload().alias("_p"))
    latest = (base.unionByName(delta)
              .groupBy("_id")
              .agg(F.max_by("_p", F.struct("offset", "partition")).alias("_p")))
    return latest.select("_id", "_p.*")


def latest_changes(changes: DataFrame) -> DataFrame:
    """One change per _id, the one with the greatest (offset, partition), with that position."""
    return (changes.groupBy(F.col("_id").cast("long").alias("_id"))
            .agg(F.max_by(F.struct("offset", "partition", _payload().alias("_p")),
                          F.struct("offset", "partition")).alias("_c"))
            .select("_id", "_c.offset", "_c.partition", "_c._p.*"))


# Offsets per range when looking up the versions before or after a message.
OFFSET_RANGE_BITS = 20


def stale_overwrites(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Messages that replaced a version with a later ``updated_at``.

    Versions of an id: its stored row, then its messages by (offset, partition). The
    previous version is found inside fixed offset ranges first, and across ranges from
    one summary row per range, so a hot id is spread over many tasks.
    """
    base = stored.select(F.col("_id").cast("long").alias("_id"), F.lit(-1).cast("long").alias("offset"),
                         F.lit(-1).alias("partition"), F.col("updated_at"), F.lit(True).alias("_stored"))
    delta = changes.select(F.col("_id").cast("long").alias("_id"), F.col("offset").cast("long"),
                           F.col("partition").cast("int"), F.col("updated_at"), F.lit(False).alias("_stored"))
    versions = base.unionByName(delta).withColumn(
        "_range", F.when(F.col("_stored"), F.lit(-1).cast("long")).otherwise(F.shiftright("offset", OFFSET_RANGE_BITS)))
    order = Window.partitionBy("_id", "_range").orderBy("offset", "partition")
    versions = versions.withColumn("_prev", F.lag(F.struct(F.col("updated_at").alias("d")), 1).over(order))
    ranges = (versions.groupBy("_id", "_range")
              .agg(F.max_by(F.struct(F.col("updated_at").alias("d")), F.struct("offset", "partition")).alias("_last")))
    by_range = Window.partitionBy("_id").orderBy("_range")
    ranges = ranges.withColumn("_range_prev", F.lag("_last", 1).over(by_range)).drop("_last")
    joined = versions.filter(~F.col("_stored")).join(ranges, ["_id", "_range"])
    previous = F.coalesce(F.col("_prev"), F.col("_range_prev")).getField("d")
    return (joined.select("_id", "partition", "offset", "updated_at", previous.alias("previous_updated_at"))
            .filter(F.col("updated_at") < F.col("previous_updated_at"))
            .dropDuplicates(["partition", "offset"]))


def profile_versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of a profile that was the current one for some time, with that time.

    ``changes`` has the ``timestamp`` at which each message became known. A version holds from ``since`` until
    just before ``until``, when a message with a greater (offset, partition) became known. Messages known
    only after such a one never held and are left out. Stored rows hold from the start: their ``since``,
    ``partition`` and ``offset`` are null. ``until`` is null where a version still holds.

    The next time is found inside fixed offset ranges first, and across ranges from one row per range, so
    an id with many messages is spread over many tasks.
    """
    delta = changes.select(F.col("_id").cast("long").alias("_id"), F.col("offset").cast("long"), F.col("partition").cast("int"),
                           F.col("timestamp").alias("since"), _payload().alias("_p")).dropDuplicates(["_id", "offset", "partition"])
    base = stored.select(F.col("_id").cast("long").alias("_id"), F.lit(None).cast("long").alias("offset"),
                         F.lit(None).cast("int").alias("partition"), F.lit(None).cast("timestamp").alias("since"), _payload().alias("_p"))
    versions = base.unionByName(delta).withColumn("_range", F.coalesce(F.shiftright("offset", OFFSET_RANGE_BITS), F.lit(-1)))
    after = lambda part, *order: Window.partitionBy(*part).orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (versions.groupBy("_id", "_range").agg(F.min("since").alias("_first"))
              .select("_id", "_range", F.min("_first").over(after(["_id"], "_range")).alias("_next_range")))
    nearest = F.min("since").over(after(["_id", "_range"], "offset", "partition"))
    timed = versions.withColumn("_next", nearest).join(ranges, ["_id", "_range"]).withColumn("until", F.least("_next", "_next_range"))
    held = F.col("since").isNull() | F.col("until").isNull() | (F.col("since") < F.col("until"))
    return timed.filter(held).select("_id", "partition", "offset", "since", "until", "_p.*")


# ---------------------------------------------------------------- serving and tokens

def gpa_value(gpa: Column) -> Column:
    """A typed GPA as a double: commas become dots, the text is stripped and must be a
    plain decimal number ('3,45' gives 3.45, '78' gives 78.0; 'n/a', 'NaN', '3.10/4' null)."""
    text = strip(F.regexp_replace(gpa, ",", "."))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def serving_profiles(stored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Profiles as the matcher reads them: text id, numeric GPA, lists under serving names.

    ``keep`` columns are passed through.
    """
    return stored.select(
        F.col("_id").cast("long").alias("_id"),
        F.col("_id").cast("string").alias("id"),
        "full_name", "email", "major",
        gpa_value(F.col("gpa")).alias("gpa_d"),
        F.col("skills").alias("skills_arr"),
        F.col("courses").alias("courses_arr"),
        "training", "studying_hours", *keep,
    )


def profiles_without_tokens(stored: DataFrame, tokens: DataFrame) -> DataFrame:
    """Profiles whose token set is empty; they can never match."""
    empty = tokens.filter(F.size("tokens") == 0).select("_id")
    return stored.select(F.col("_id").cast("long").alias("_id"), "full_name", "email").join(empty, "_id", "left_semi")


__all__ = [
    "drop_null_keys", "drop_personal",
    "type_profile_rows", "profile_row_quarantine", "rows_after", "profiles_after_cursor",
    "publish_batches", "high_water_mark", "encode_messages", "changed_profiles", "decode_messages",
    "parse_messages", "decoded", "rejected", "message_quarantine", "clean_messages", "upsert_profiles", "latest_changes",
    "stale_overwrites", "gpa_value", "serving_profiles", "profiles_without_tokens",
]


# SQL (DuckDB dialect) stating the results of three queries above, over tables named as
# views; used to test the Spark queries. Stripping removes characters up to U+0020.
_STRIP_SQL = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_DECIMAL_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_TYPED_ID_SQL = (
    "CASE WHEN regexp_full_match(" + _STRIP_SQL.format("nullif(id, '')") + ", " + _DECIMAL_SQL + ") "
    "THEN TRY_CAST(trunc(TRY_CAST(" + _STRIP_SQL.format("nullif(id, '')") + " AS DECIMAL(38,6))) AS INTEGER) END"
)

SERVING_PROFILES_SQL = (
    "SELECT _id, CAST(_id AS VARCHAR) AS id, full_name, email, major, "
    "CASE WHEN regexp_full_match(g, " + _DECIMAL_SQL + ") THEN TRY_CAST(g AS DOUBLE) END AS gpa_d, "
    "skills AS skills_arr, courses AS courses_arr, training, studying_hours "
    "FROM (SELECT *, " + _STRIP_SQL.format("replace(gpa, ',', '.')") + " AS g FROM stored_profiles)"
)

PUBLISH_HIGH_WATER_MARK_SQL = (
    "WITH typed AS (SELECT " + _TYPED_ID_SQL + " AS id FROM profile_rows) "
    "SELECT CAST(0 AS INTEGER) AS previous, CAST(coalesce(max(id), 0) AS INTEGER) AS new_cursor, "
    "count(*) AS published FROM typed WHERE id > 0"
)

PUBLISH_BATCHES_SQL = (
    "WITH typed AS (SELECT " + _TYPED_ID_SQL + " AS id FROM profile_rows), "
    "numbered AS (SELECT id, row_number() OVER (ORDER BY id) AS seq FROM typed WHERE id > 0) "
    "SELECT CAST((seq - 1) // 500 + 1 AS BIGINT) AS batch_id, count(*) AS rows, "
    "min(id) AS first_id, max(id) AS last_id FROM numbered GROUP BY 1"
)

_INT_CELL_SQL = ("CASE WHEN regexp_full_match(" + _STRIP_SQL.format("nullif({0}, '')") + ", " + _DECIMAL_SQL + ") "
                 "THEN TRY_CAST(trunc(TRY_CAST(" + _STRIP_SQL.format("nullif({0}, '')")
                 + " AS DECIMAL(38,6))) AS INTEGER) END")
_LIST_CELL_SQL = (r"CASE WHEN regexp_matches(nullif({0}, ''), '^[ \t\r\n]*\[') AND json_valid({0}) "
                  "AND json_type({0}) = 'ARRAY' THEN json_extract_string({0}, '$[*]') END")
_DATE_CELL_SQL = (r"CASE WHEN regexp_full_match(split_part(nullif({0}, ''), ' ', 1), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                  "THEN CAST(TRY_STRPTIME(split_part({0}, ' ', 1), '%m/%d/%Y') AS DATE) END")

TYPED_PROFILE_ROWS_SQL = (
    "SELECT * FROM (SELECT "
    + _INT_CELL_SQL.format("id") + " AS id, nullif(full_name, '') AS full_name, nullif(email, '') AS email, "
    "nullif(gender, '') AS gender, nullif(address, '') AS address, nullif(birth_date, '') AS birth_date, "
    "nullif(gpa, '') AS gpa, nullif(major, '') AS major, "
    + _LIST_CELL_SQL.format("skills") + " AS skills, " + _LIST_CELL_SQL.format("courses") + " AS courses, "
    + _INT_CELL_SQL.format("studying_hours") + " AS studying_hours, " + _INT_CELL_SQL.format("training")
    + " AS training, " + _DATE_CELL_SQL.format("created_at") + " AS created_at, "
    + _DATE_CELL_SQL.format("updated_at") + " AS updated_at FROM profile_rows) WHERE id IS NOT NULL"
)

_BLANK_SQL = r"({0} IS NULL OR regexp_full_match({0}, '[\x00-\x20]*'))"
_TYPED_CELL_SQL = {
    "studying_hours": _INT_CELL_SQL, "training": _INT_CELL_SQL, "skills": _LIST_CELL_SQL,
    "courses": _LIST_CELL_SQL, "created_at": _DATE_CELL_SQL, "updated_at": _DATE_CELL_SQL,
}
_REASON_SQL = {name: "CASE WHEN NOT " + _BLANK_SQL.format(name) + " AND (" + rule.format(name) + ") IS NULL "
               "THEN 'bad_" + name + "' END" for name, rule in _TYPED_CELL_SQL.items()}
_REASON_SQL["id"] = "CASE WHEN (" + _INT_CELL_SQL.format("id") + ") IS NULL THEN 'bad_id' END"

PROFILE_ROW_QUARANTINE_SQL = (
    "SELECT * FROM (SELECT " + ", ".join(PROFILE_FIELDS) + ", list_filter(["
    + ", ".join(_REASON_SQL[name] for name in sorted(_REASON_SQL))
    + "], lambda x: x IS NOT NULL) AS reasons FROM profile_rows) WHERE len(reasons) > 0"
)

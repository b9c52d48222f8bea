"""Opportunity requests: from JSON bodies or form fields to typed, validated requests.

A typed request has ``skills`` and ``courses`` (lists), ``major`` (text), ``min_gpa``,
``min_similarity`` (doubles), ``training`` and ``min_studying_hours`` (ints), keyed by
an id column (``request_id`` or ``upload_id``).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exact_json import number_text, string_list, string_value, with_evaluated, with_json_object
from ..functions.text import clean_items, empty_list, parse_decimal, parse_int32, split_list, strip
from ..schemas import REQUEST_FIELDS

# Reject reasons, in the order they are checked.
BAD_JSON = "bad_json"
NO_INPUT = "no_input"
NO_TOKENS = "no_tokens"


_LISTS, _LIMITS = ("skills", "courses"), ("minGpa", "minSimilarity", "training", "studyingHours")


def parse_json_requests(received: DataFrame, id_col: str = "request_id", body_col: str = "body") -> DataFrame:
    """Typed requests from JSON bodies, with ``malformed`` set when a body cannot be used.

    A body must be exactly one JSON object. Lists must be arrays of strings, the major a string and
    limits numbers; another type makes the request malformed. Missing lists are empty, a missing major
    is '', missing limits are null; ints are truncated toward zero. The last of a
    repeated key counts. A malformed request has all fields null.
    """
    j = F.col("_j")
    values = {**{name: string_list(j["s" + name]) for name in _LISTS}, "major": string_value(j["smajor"]),
              **{name: number_text(j["s" + name]).cast("double") for name in _LIMITS}}
    with_null = [F.exists(F.col("_v")[name], lambda x: x.isNull()) for name in _LISTS]
    wrong = [j["s" + name].isNotNull() & F.col("_v")[name].isNull() for name in values]
    malformed = reduce(or_, [F.coalesce(c, F.lit(False)) for c in (*with_null, *wrong)], j.isNull())
    df = with_json_object(received, "_j", F.col(body_col), tuple(values))
    df = with_evaluated(df, "_v", F.struct(*[c.alias(name) for name, c in values.items()]))
    fields = {"skills": F.coalesce("_v.skills", empty_list()), "courses": F.coalesce("_v.courses", empty_list()),
              "major": F.coalesce("_v.major", F.lit("")), "min_gpa": F.col("_v.minGpa"), "min_similarity": F.col("_v.minSimilarity"),
              "training": F.col("_v.training").try_cast("int"), "min_studying_hours": F.col("_v.studyingHours").try_cast("int")}
    keep = [c for c in received.columns if c != body_col]
    typed = F.struct(*[F.when(~malformed, c).alias(name) for name, c in fields.items()], malformed.alias("malformed"))
    return with_evaluated(df, "_typed", typed).select(*keep, "_typed.*")


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Strip list items and major of characters up to U+0020; drop blank items, keep order and repeats."""
    return requests.withColumns({
        "skills": clean_items(F.col("skills")),
        "courses": clean_items(F.col("courses")),
        "major": F.coalesce(strip(F.col("major")), F.lit("")),
    })


def has_input(skills: Column, courses: Column, major: Column, training: Column, hours: Column) -> Column:
    """A request has input when it gives a list item, a major, a training level or an hours minimum."""
    return ((F.size(skills) > 0) | (F.size(courses) > 0) | (F.length(major) > 0)
            | training.isNotNull() | hours.isNotNull())


def makes_tokens(skills: Column, courses: Column, major: Column, training: Column) -> Column:
    """Hours and the GPA and similarity limits make no token; everything else does."""
    return (F.size(skills) > 0) | (F.size(courses) > 0) | (F.length(major) > 0) | training.isNotNull()


def reject_reason(malformed: Column | None = None) -> Column:
    """The first reason a normalised request cannot be matched, or null when it can."""
    s, c, m, t, h = (F.col(x) for x in ("skills", "courses", "major", "training", "min_studying_hours"))
    reason = F.when(~has_input(s, c, m, t, h), F.lit(NO_INPUT)).when(~makes_tokens(s, c, m, t), F.lit(NO_TOKENS))
    if malformed is not None:
        reason = F.when(malformed, F.lit(BAD_JSON)).otherwise(reason)
    return reason


def validate_requests(normalized: DataFrame) -> DataFrame:
    """Add ``reject_reason``: bad_json, no_input, no_tokens, or null for a valid request."""
    malformed = F.col("malformed") if "malformed" in normalized.columns else None
    return normalized.withColumn("reject_reason", reject_reason(malformed))


def valid_requests(validated: DataFrame, id_col: str = "request_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the requests that can be matched, with the request columns and the ``keep`` columns."""
    return validated.filter(F.col("reject_reason").isNull()).select(id_col, *REQUEST_FIELDS, *keep)


# ---------------------------------------------------------------- form fields

_FORM_NAMES = ("skills", "courses", "major", "minGpa", "minSimilarity", "training", "studyingHours")


def form_requests(fields: DataFrame, id_col: str = "upload_id") -> DataFrame:
    """One typed request per upload from its text form fields.

    Of fields sharing a name, the greatest ``part_no`` counts; unknown names are ignored.
    Lists split at commas, semicolons and line feeds; numbers that do not parse are null.
    """
    latest = {name: F.max_by(F.when(F.col("name") == name, F.col("value")),
                             F.when(F.col("name") == name, F.col("part_no")))
              for name in _FORM_NAMES}
    per_upload = fields.groupBy(id_col).agg(*[v.alias(k) for k, v in latest.items()])
    return per_upload.select(
        id_col,
        split_list(F.col("skills")).alias("skills"),
        split_list(F.col("courses")).alias("courses"),
        F.coalesce(strip(F.col("major")), F.lit("")).alias("major"),
        parse_decimal(F.col("minGpa")).alias("min_gpa"),
        parse_decimal(F.col("minSimilarity")).alias("min_similarity"),
        parse_int32(F.col("training")).alias("training"),
        parse_int32(F.col("studyingHours")).alias("min_studying_hours"),
    )


def resolve_requests(form: DataFrame, inferred: DataFrame, id_col: str = "upload_id") -> DataFrame:
    """Choose each upload's request: the form when it has input, else the document's.

    ``inferred`` has one row per upload with a file; a missing form counts as empty.
    The document's request is normalised and takes the form's GPA and similarity limits
    where the form gives them. ``source`` says which was used.
    """
    f = form.select(id_col, *[F.col(c).alias("f_" + c) for c in REQUEST_FIELDS])
    d = normalize_requests(inferred.select(id_col, *REQUEST_FIELDS))
    joined = d.join(f, id_col, "left")
    fs = {c: F.col("f_" + c) for c in REQUEST_FIELDS}
    form_input = F.coalesce(has_input(F.coalesce(fs["skills"], empty_list()), F.coalesce(fs["courses"], empty_list()),
                                      F.coalesce(fs["major"], F.lit("")), fs["training"], fs["min_studying_hours"]),
                            F.lit(False))
    use_form = F.col("_use_form")

    def pick(c: str) -> Column:
        if c in ("min_gpa", "min_similarity"):
            return F.when(use_form, fs[c]).otherwise(F.coalesce(fs[c], F.col(c)))
        return F.when(use_form, fs[c]).otherwise(F.col(c))

    joined = joined.withColumn("_use_form", form_input)
    return joined.select(
        id_col,
        F.when(use_form, F.lit("form")).otherwise(F.lit("document")).alias("source"),
        *[pick(c).alias(c) for c in REQUEST_FIELDS],
    )


# SQL (DuckDB dialect) stating ``form_requests`` over the ``upload_fields`` view; used to
# test the Spark query.
_STRIP_SQL = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_LIST_SQL = ("list_filter(list_transform(string_split_regex(coalesce({0}, ''), '[,;\\n]'), lambda x: "
             + _STRIP_SQL.format("x") + "), lambda x: length(x) > 0)")
_DECIMAL_FIELD_SQL = (r"CASE WHEN regexp_full_match(" + _STRIP_SQL.format("{0}")
                      + r", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(" + _STRIP_SQL.format("{0}")
                      + " AS DOUBLE) END")
_INT_FIELD_SQL = (r"CASE WHEN regexp_full_match(" + _STRIP_SQL.format("{0}") + r", '[+-]?[0-9]+') THEN TRY_CAST("
                  + _STRIP_SQL.format("{0}") + " AS INTEGER) END")
FORM_REQUESTS_SQL = (
    "WITH latest AS (SELECT upload_id, "
    + ", ".join(f"max_by(value, part_no) FILTER (WHERE name = '{n}') AS \"{n}\"" for n in _FORM_NAMES)
    + " FROM upload_fields GROUP BY upload_id) "
    "SELECT upload_id, " + _LIST_SQL.format("skills") + " AS skills, " + _LIST_SQL.format("courses") + " AS courses, "
    "coalesce(" + _STRIP_SQL.format("major") + ", '') AS major, "
    + _DECIMAL_FIELD_SQL.format('"minGpa"') + " AS min_gpa, " + _DECIMAL_FIELD_SQL.format('"minSimilarity"')
    + " AS min_similarity, " + _INT_FIELD_SQL.format("training") + " AS training, "
    + _INT_FIELD_SQL.format('"studyingHours"') + " AS min_studying_hours FROM latest"
)

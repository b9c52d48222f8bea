"""Structured requests inferred from the text of a posting.

A posting has a ``Major:`` line and headed sections of bulleted lines (``Required
Skills:``, ``Relevant Courses:``) plus labelled limits (``Minimum GPA: 3.0``). All of it
is read with Java regular expressions inside Spark: patterns ignore case, ``\\s`` and
``\\w`` are ASCII, matches are not anchored and the first match counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip

# Bullet marks that start an item line: hyphen, asterisk, bullet, en dash, em dash.
BULLET_MARKS = "-*•–—"

# Patterns of the posting layout ('d' makes '.' stop only at line feeds).
MAJOR_PATTERN = r"(?id)Major\s*[:\-]\s*(.+)"
MIN_GPA_PATTERN = r"(?i)(?:Minimum\s*GPA|Min\s*GPA)\s*[:\-]\s*([0-9]+(?:\.[0-9]+)?)"
STUDYING_HOURS_PATTERN = r"(?i)Studying\s*Hours\s*[:\-]\s*(\d+)"
TRAINING_PATTERN = r"(?i)(?:Training\s*Level|Training)\s*[:\-]\s*(\d+)"
# A section runs from its header, a colon and a line break, to the next short heading
# line (a word character, at most 40 more characters, a colon) or the end of the text.
SECTION_TEMPLATE = r"(?is){header}\s*:\s*\n(.*?)(?:\n\s*\w[^\n]{{0,40}}\s*:\s*\n|\z)"

SKILL_HEADERS = (r"Required\s*Skills", r"Skills")
COURSE_HEADERS = (r"Relevant\s*Courses", r"Courses")


def section_pattern(header: str) -> str:
    """The regular expression of a section whose header matches ``header``."""
    return SECTION_TEMPLATE.format(header=header)


def has_section(text: Column, header: str) -> Column:
    """True when the text holds a section with this header."""
    return F.regexp_extract(text, section_pattern(header), 0) != ""


def bullets(text: Column, header: str) -> Column:
    """Bulleted items of the first section with this header, in order, repeats kept.

    Lines are stripped; a line counts when it starts with a bullet mark, which is
    removed with the white space after it. Empty items are dropped.
    """
    block = F.regexp_extract(text, section_pattern(header), 1)
    lines = F.transform(F.split(block, "\n"), strip)
    marked = F.filter(lines, lambda line: line.rlike("^[" + BULLET_MARKS + "]"))
    items = F.transform(marked, lambda line: strip(F.substring(line, 2, 1 << 30)))
    return F.filter(items, lambda item: F.length(item) > 0)


def _first_int(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("int")


def infer_requests(texts: DataFrame, id_col: str = "upload_id", text_col: str = "text") -> DataFrame:
    """One inferred request per text: major, skill and course bullets, GPA, hours, training.

    Skills are the bullets under ``Required Skills`` then ``Skills`` with repeats removed
    (case-sensitive, first kept); courses likewise. A limit missing from the text, or an
    int beyond 32 bits, is null. The text never sets a similarity floor.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    major = strip(F.regexp_extract(text, MAJOR_PATTERN, 1))
    skills = F.array_distinct(F.concat(*[bullets(text, h) for h in SKILL_HEADERS]))
    courses = F.array_distinct(F.concat(*[bullets(text, h) for h in COURSE_HEADERS]))
    gpa = F.nullif(F.regexp_extract(text, MIN_GPA_PATTERN, 1), F.lit("")).try_cast("double")
    return texts.select(
        id_col,
        skills.alias("skills"),
        courses.alias("courses"),
        major.alias("major"),
        gpa.alias("min_gpa"),
        F.lit(None).cast("double").alias("min_similarity"),
        _first_int(text, TRAINING_PATTERN).alias("training"),
        _first_int(text, STUDYING_HOURS_PATTERN).alias("min_studying_hours"),
    )


def section_bullets(texts: DataFrame, header: str = "Skills", id_col: str = "upload_id",
                    text_col: str = "text") -> DataFrame:
    """For each text holding the section, its bulleted items in order (possibly none)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (texts.filter(has_section(text, header))
            .select(id_col, bullets(text, header).alias("items")))

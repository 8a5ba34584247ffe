"""Table schemas and constraints shared by the readers, validation checks and loader."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
WEIGHT = DecimalType(5, 2)
POINTS = DecimalType(7, 2)
FLAT_POINTS = DecimalType(5, 2)
TOTAL = DecimalType(14, 2)

FULL_WEIGHT = 100
FLAT_CAP = 100
DEFAULT_MAX_POINTS = 100


@dataclass(frozen=True)
class Field:
    """A column definition. ``low`` and ``high`` are inclusive; omitted values use ``default``."""

    name: str
    type: DataType = ID
    length: int | None = None
    required: bool = True
    omittable: bool = False
    default: int | None = None
    low: Decimal | int | None = None
    high: Decimal | int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference the columns of the same name in the ``parent`` table."""

    columns: tuple[str, ...]
    parent: str
    rule: str


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    ``trace`` lists the audit columns in which jobs record the request that wrote each row.
    """

    name: str
    fields: tuple[Field, ...]
    unique_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    trace: tuple[Field, ...] = ()

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


@dataclass(frozen=True)
class Profile:
    """Definitions of the six stored tables for one type of school, with parent tables first.

    ``cross_row_rules`` enables constraints that span rows: a course's weights must total 100, and
    a score must not exceed its assignment's ``max_points``.
    """

    name: str
    tables: tuple[Table, ...]
    cross_row_rules: bool

    @property
    def max_total_weight(self) -> float:
        return FULL_WEIGHT if self.cross_row_rules else math.inf

    def table(self, name: str) -> Table:
        return {table.name: table for table in self.tables}[name]


_STUDENT_FK = ForeignKey(("student_id",), "students", "no_such_student")
_COURSE_FK = ForeignKey(("course_id",), "courses", "no_such_course")
_ASSIGNMENT_FK = ForeignKey(("assignment_id",), "assignments", "no_such_assignment")
_MAX_POINTS = Field(
    "max_points",
    POINTS,
    omittable=True,
    default=DEFAULT_MAX_POINTS,
    low=Decimal("0.01"),
)

STUDENTS = Table(
    "students",
    (
        Field("student_id"),
        Field("first_name", TEXT, length=50),
        Field("last_name", TEXT, length=50),
        Field("email", TEXT, length=100),
    ),
    unique_key=("email",),
)
COURSES = Table(
    "courses",
    (
        Field("course_id"),
        Field("department", TEXT, length=10),
        Field("course_number", TEXT, length=10),
        Field("course_name", TEXT, length=100),
        Field("semester", TEXT, length=20),
        Field("course_year", IntegerType()),
    ),
    unique_key=("department", "course_number", "semester", "course_year"),
)
ENROLLMENTS = Table(
    "enrollments",
    (Field("enrollment_id"), Field("student_id"), Field("course_id")),
    unique_key=("student_id", "course_id"),
    foreign_keys=(_STUDENT_FK, _COURSE_FK),
)
CATEGORIES = Table(
    "categories",
    (
        Field("category_id"),
        Field("course_id"),
        Field("category_name", TEXT, length=50),
        Field("weight_percentage", WEIGHT, low=0, high=FULL_WEIGHT),
    ),
    unique_key=("course_id", "category_name"),
    foreign_keys=(_COURSE_FK,),
)
ASSIGNMENTS = Table(
    "assignments",
    (
        Field("assignment_id"),
        Field("course_id"),
        Field("category_id"),
        Field("assignment_name", TEXT, length=100),
        _MAX_POINTS,
        Field("due_date", DateType(), required=False, omittable=True),
    ),
    unique_key=("course_id", "assignment_name"),
    foreign_keys=(
        _COURSE_FK,
        ForeignKey(
            ("course_id", "category_id"), "categories", "category_course_mismatch"
        ),
    ),
    trace=(Field("request_id"),),
)
SCORES = Table(
    "scores",
    (
        Field("score_id"),
        Field("assignment_id"),
        Field("student_id"),
        Field("course_id"),
        Field("score", POINTS, low=0),
    ),
    unique_key=("student_id", "assignment_id"),
    foreign_keys=(
        ForeignKey(("student_id", "course_id"), "enrollments", "not_enrolled"),
        ForeignKey(
            ("assignment_id", "course_id"), "assignments", "score_course_mismatch"
        ),
    ),
    trace=(
        Field("entered_at", TimestampType()),
        Field("entry_id"),
        Field("curved_by", TEXT),
    ),
)

FLAT_ASSIGNMENTS = replace(
    ASSIGNMENTS,
    fields=tuple(
        (
            replace(field, type=FLAT_POINTS, high=FLAT_CAP)
            if field is _MAX_POINTS
            else field
        )
        for field in ASSIGNMENTS.fields
    ),
)
FLAT_SCORES = replace(
    SCORES,
    fields=(
        Field("score_id"),
        Field("assignment_id"),
        Field("student_id"),
        Field("score", FLAT_POINTS, low=0, high=FLAT_CAP),
    ),
    foreign_keys=(_STUDENT_FK, _ASSIGNMENT_FK),
)

_COMMON_TABLES = (STUDENTS, COURSES, ENROLLMENTS, CATEGORIES)
STRICT = Profile("strict", (*_COMMON_TABLES, ASSIGNMENTS, SCORES), cross_row_rules=True)
FLAT = Profile(
    "flat", (*_COMMON_TABLES, FLAT_ASSIGNMENTS, FLAT_SCORES), cross_row_rules=False
)
PROFILES = {profile.name: profile for profile in (STRICT, FLAT)}
STORED_TABLE_NAMES = tuple(table.name for table in STRICT.tables)


def _define_staging_table(name: str, **column_types: DataType) -> Table:
    """Define a table of unvalidated rows. Rows that share an ingestion id are duplicates."""
    return Table(
        name, tuple(Field(column, type_) for column, type_ in column_types.items())
    )


SCORE_ENTRIES = _define_staging_table(
    "score_entries",
    entry_id=ID,
    kind=TEXT,
    assignment_id=ID,
    student_id=ID,
    course_id=ID,
    score=POINTS,
    entered_at=TimestampType(),
    received_at=TimestampType(),
    remark=TEXT,
)
WEIGHT_CHANGES = _define_staging_table(
    "weight_changes",
    change_id=ID,
    course_id=ID,
    category_id=ID,
    new_weight_percentage=WEIGHT,
)
CATEGORY_EDITS = _define_staging_table(
    "category_edits",
    edit_id=ID,
    kind=TEXT,
    category_id=ID,
    course_id=ID,
    category_name=TEXT,
    weight_percentage=WEIGHT,
)
ASSIGNMENT_REQUESTS = _define_staging_table(
    "assignment_requests",
    request_id=ID,
    course_id=ID,
    category_id=ID,
    assignment_name=TEXT,
    max_points=POINTS,
    due_date=TEXT,
)
CURVE_REQUESTS = _define_staging_table(
    "curve_requests", curve_id=ID, assignment_id=ID, points=POINTS, name_contains=TEXT
)
IMPORT_ROWS = _define_staging_table(
    "import_rows",
    line_id=ID,
    target_table=TEXT,
    **{table.id: ID for table in STRICT.tables},
    **{
        field.name: TEXT
        for table in STRICT.tables
        for field in table.fields
        if field.type != ID
    },
)
STAGING_TABLES = (
    SCORE_ENTRIES,
    WEIGHT_CHANGES,
    CATEGORY_EDITS,
    ASSIGNMENT_REQUESTS,
    CURVE_REQUESTS,
    IMPORT_ROWS,
)

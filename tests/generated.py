"""A random school dataset with skewed keys and frequent violations of every validation rule.

All names and emails are synthetic, and the corrupted values are intentional. Values come from
small pools, so that ties, duplicate names and duplicate keys are common.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count

from tallymark.model import ID, STRICT, Field

FIRST_NAMES = ["Ana", "ANA", "Ána", "Ána", "Bo", " Bo", "Ива"]
LAST_NAMES = [
    "Quill",
    "quill",
    "Vasquez",
    "Peña",
    "Peña",
    "de Luca",
    "O'Dun",
    "van Öst",
    "A.B",
]
CATEGORY_NAMES = ["Homework", "TESTS", "Pròjects", "Participation ", "Labs", "Viva"]
WEIGHTINGS = [
    ["100"],
    ["30", "50", "20"],
    ["33.33", "33.33", "33.34", "0"],
    ["12.5", "22.5", "25", "40"],
    ["10", "20"],
    ["49.99", "50"],
    ["70", "40"],
    [],
]
MAX_POINTS_VALUES = ["0.01", "3", "7", "10", "12.5", "30", "100", "100", "150"]
WEIGHTS = [
    None,
    "-1",
    "0",
    "0",
    "0.01",
    "5",
    "10",
    "20",
    "25",
    "30",
    "50",
    "100",
    "100.01",
]
RAW_AMOUNTS = [
    "",
    "-0.004",
    "-0.005",
    "0.004",
    "2.675",
    "007.50",
    "100.005",
    "999.995",
    "1e1",
]
RAW_AMOUNTS += [
    "99999.994",
    "99999.995",
    " 5",
    "5\n",
    "5.",
    ".5",
    "+5",
    "٣",
    "9" * 60,
    None,
]
RAW_DATES = ["", None, "2024-02-29", "2025-02-29", "2024-2-9", "2024-02-09 "]
RAW_DATES += ["0000-00-00", "1500-01-01"]
NAME_FILTERS = [None, None, "", "Q", "q", "ENA", "ñ", "van ", "O'", "%", "_", ".", "ö"]
START = datetime(2024, 3, 30, 22, tzinfo=UTC)


class SchoolDataset:
    """Seeded test data generator. ``tables`` maps each of the twelve table names to its rows."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self._ids = count(3_000_000_000)
        self.tables: dict[str, list] = {}
        self._people_and_courses()
        self._work_and_scores()
        self._entries()
        self._weight_requests()
        self._work_requests()
        self._import_rows()

    def _id(self) -> int:
        return next(self._ids) * 3 + self.random.randrange(3)

    def _skewed(self, rows: list):
        return rows[0] if self.random.random() < 0.35 else self.random.choice(rows)

    def _mostly(self, value, *alternatives, rate: float = 0.08):
        return (
            self.random.choice([None, *alternatives])
            if self.random.random() < rate
            else value
        )

    def _deliver(self, name: str, rows: list) -> None:
        """Store ``rows`` in random order, with some duplicated once and one repeated many times."""
        duplicates = (
            self.random.sample(rows, len(rows) // 10) + [self.random.choice(rows)] * 25
        )
        self.tables[name] = self.random.sample(
            rows + duplicates, len(rows) + len(duplicates)
        )

    def _people_and_courses(self) -> None:
        choice = self.random.choice
        students = [
            (
                self._id(),
                choice(FIRST_NAMES),
                choice(LAST_NAMES),
                f"pupil{n}@example.org",
            )
            for n in range(40)
        ]
        semesters = ["Autumn", "AUTUMN", "Spring"]
        courses = [
            (
                self._id(),
                choice(["BIO", "Bio", "ART"]),
                str(n),
                f'Topics, "{n}"',
                choice(semesters),
            )
            + (choice([2022, 2024, 2025]),)
            for n in range(24)
        ]
        enrollment_rates = [0.9, *[choice([0, 0.05, 0.1, 0.3]) for _ in courses[1:]]]
        self.tables |= {"students": students, "courses": courses}
        self.tables["enrollments"] = [
            (self._id(), student[0], course[0])
            for course, enrollment_rate in zip(courses, enrollment_rates)
            for student in students
            if self.random.random() < enrollment_rate
        ]

    def _work_and_scores(self) -> None:
        choice, tables = self.random.choice, self.tables
        tables["categories"] = [
            (self._id(), course[0], name, weight)
            for n, course in enumerate(tables["courses"], start=1)
            for name, weight in zip(
                self.random.sample(CATEGORY_NAMES, 4), WEIGHTINGS[n % 8]
            )
        ]
        dates = [None, *[date(2024, 3, day) for day in range(1, 8)]]
        tables["assignments"] = [
            (
                self._id(),
                course,
                category,
                f'{name}|"{n}",\\',
                choice(MAX_POINTS_VALUES),
                choice(dates),
            )
            for category, course, name, _ in tables["categories"]
            for n in range(choice([0, 1, 2, 3, 6]))
        ]
        enrolled = {(student, course) for _, student, course in tables["enrollments"]}
        tables["scores"] = [
            (
                self._id(),
                assignment,
                student,
                self._mostly(course, 7),
                self._points(max_points),
            )
            for assignment, course, _, _, max_points, _ in tables["assignments"]
            for student, *_ in tables["students"]
            if self.random.random() < (0.7 if (student, course) in enrolled else 0.01)
        ]

    def _points(self, max_points: str) -> Decimal:
        fraction = self.random.choice(
            ["0", "0.335", "0.5", "0.5", "0.7", "0.9", "0.99", "1", "1.2"]
        )
        return round(Decimal(max_points) * Decimal(fraction), 2)

    def _entries(self) -> None:
        rows = []
        for _ in range(700):
            assignment, course, _, _, max_points, _ = self._skewed(
                self.tables["assignments"]
            )
            roster = [row[1] for row in self.tables["enrollments"] if row[2] == course]
            student = self._skewed(roster or [self.tables["students"][0][0]])
            offset = timedelta(minutes=15 * self.random.randrange(400))
            entered_at = (
                START + offset + timedelta(microseconds=self.random.randrange(2))
            )
            delay = timedelta(
                hours=self.random.choice([-1, 0, 24, 24.001, 168, 168.001])
            )
            rows.append(
                (
                    self._id(),
                    self.random.choice(["insert", "update", "update", "Update"]),
                )
                + (
                    self._mostly(assignment, 7),
                    self._mostly(student, 7),
                    self._mostly(course, 7),
                )
                + (
                    self._mostly(self._points(max_points), "-0.01"),
                    entered_at,
                    entered_at + delay,
                    "a\nnote",
                )
            )
        self._deliver("score_entries", rows)

    def _weight_requests(self) -> None:
        choice = self.random.choice
        categories = self.tables["categories"]
        changes = []
        for course, *_ in self.tables["courses"][:-2]:
            category_ids = [row[0] for row in categories if row[1] == course] + [
                categories[0][0]
            ]
            for category, weight in zip(category_ids, choice(WEIGHTINGS[:5])):
                row = (
                    course,
                    self._mostly(category, category_ids[0]),
                    self._mostly(weight, "-1", "101"),
                )
                changes.append((self._id(), *row))
        changes += [
            (self._id(), None, categories[0][0], "100"),
            (self._id(), 7, 7, "100"),
        ]
        self._deliver("weight_changes", changes)

        names = [*CATEGORY_NAMES, "homework", "Projects", "Extra", "ÉXTRA", "Extra "]
        names += ["x" * 51, None]
        courses = [course[0] for course in self.tables["courses"]]
        edits = []
        for _ in range(500):
            category, course, *_ = self._skewed(categories)
            kind = choice(
                ["insert", "insert", "update", "update", "update", "set_all", "delete"]
            )
            course = self._mostly(course, 7, *courses, rate=0.2)
            edits.append(
                (
                    self._id(),
                    kind,
                    self._mostly(category, 7),
                    course,
                    choice(names),
                    choice(WEIGHTS),
                )
            )
        self._deliver("category_edits", edits)

    def _work_requests(self) -> None:
        choice = self.random.choice
        requests = []
        curves = []
        for _ in range(150):
            assignment, course, category, name, *_ = self._skewed(
                self.tables["assignments"]
            )
            name = choice(
                [
                    name.upper(),
                    "Resit",
                    "RÉSIT",
                    "Resit ",
                    "Essay",
                    "y" * 100,
                    "y" * 101,
                ]
            )
            requests.append(
                (
                    self._id(),
                    self._mostly(course, 7),
                    self._mostly(category, 7),
                    self._mostly(name),
                )
                + (
                    choice([None, "0", "20", "100", "150"]),
                    self._mostly(None, *RAW_DATES, rate=0.6),
                )
            )
            points = choice([None, "2", "-1.25", "0", "-30", "0.5", "40"])
            curves.append(
                (self._id(), self._mostly(assignment, 7), points, choice(NAME_FILTERS))
            )
        self._deliver("assignment_requests", requests)
        self._deliver("curve_requests", curves)

    def _import_rows(self) -> None:
        """Generate raw import rows from the stored tables, some duplicated and some corrupted."""
        records = []
        for table in STRICT.tables:
            rows = self.tables[table.name]
            duplicates = [self._skewed(rows) for _ in range(len(rows) // 2)]
            for index, row in enumerate(rows + duplicates):
                record = {
                    field.name: (
                        value
                        if field.type == ID
                        else str("" if value is None else value)
                    )
                    for field, value in zip(table.fields, row)
                }
                if self.random.random() < (0.05 if index < len(rows) else 0.7):
                    self._damage(record, self.random.choice(table.fields))
                target = self._mostly(table.name, table.name.upper(), rate=0.01)
                records.append(
                    {"line_id": self._id(), "target_table": target, **record}
                )
        self._deliver("import_rows", records)

    def _damage(self, record: dict, field: Field) -> None:
        value = record[field.name]
        if field.type == ID:
            choices = [None, self._id()]
        elif field.length:
            choices = [
                None,
                "",
                value.upper(),
                f"{value} ",
                "é" * field.length,
                "é" * 101,
            ]
        elif field.name == "course_year":
            choices = [None, "", f"0{value}", "2147483648", "-2147483648", "2024.0"]
        else:
            choices = RAW_DATES if field.name == "due_date" else RAW_AMOUNTS
        record[field.name] = self.random.choice(choices)

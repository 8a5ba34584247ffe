"""Two small school datasets. All names and emails are synthetic.

The scores in ``fully_graded_term`` are fixed acceptance values, which must give 92.43, 97.27 and
98.33. The expected results for ``partially_graded_course`` were calculated by hand.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def make_entry(
    entry_id, kind, assignment_id, student_id, course_id, score, minute=0, delay_hours=0
):
    """Build a ``score_entries`` row entered ``minute`` minutes after ``NOON``."""
    entered_at = NOON + timedelta(minutes=minute)
    received_at = entered_at + timedelta(hours=delay_hours)
    return (
        entry_id,
        kind,
        assignment_id,
        student_id,
        course_id,
        score,
        entered_at,
        received_at,
    )


def _make_students(last_names: list[str]) -> list[tuple]:
    return [
        (n, "Kim", name, f"kim{n}@example.org")
        for n, name in enumerate(last_names, start=1)
    ]


def _make_courses(count: int) -> list[tuple]:
    return [
        (n, "GEO", f"10{n}", f"Rivers {n}", "Autumn", 2025) for n in range(1, count + 1)
    ]


def _with_ids(rows) -> list[tuple]:
    return [(n, *row) for n, row in enumerate(rows, start=1)]


def fully_graded_term() -> dict[str, list]:
    """Return tables for three valid courses with no missing scores, all graded out of 100."""
    rosters = {1: [1, 2, 3, 4, 5, 6, 7], 2: [8, 9, 10], 3: [1, 3, 5, 7]}
    weights = {
        1: {"Participation": 10, "Homework": 20, "Tests": 50, "Projects": 20},
        2: {"Essays": 30, "Orals": 40, "Fieldwork": 30},
        3: {"Essays": 35, "Orals": 25, "Fieldwork": 40},
    }
    # One row per assignment: course id, category id and scores in roster order.
    assignment_scores = [
        (1, 1, [95, 88, 100, 84, 92, 97, 89]),
        (1, 1, [96, 90, 98, 86, 94, 99, 91]),
        (1, 2, [87, 76, 94, 83, 90, 88, 79]),
        (1, 2, [93, 81, 97, 78, 88, 92, 85]),
        (1, 2, [84, 74, 96, 82, 87, 91, 80]),
        (1, 3, [91, 68, 98, 85, 93, 89, 77]),
        (1, 3, [89, 72, 95, 80, 90, 86, 75]),
        (1, 4, [94, 82, 99, 88, 91, 93, 84]),
        (1, 4, [97, 85, 100, 87, 94, 98, 86]),
        (2, 5, [88, 91, 84]),
        (2, 6, [79, 93, 81]),
        (2, 7, [90, 95, 87]),
        (3, 8, [92, 96, 89, 85]),
        (3, 9, [88, 94, 91, 83]),
        (3, 10, [90, 97, 93, 86]),
    ]
    names = [
        "Abbot",
        "Birch",
        "Quade",
        "Dunn",
        "Eriks",
        "Quist",
        "Gale",
        "Holm",
        "Ito",
        "Juhl",
    ]
    rows = _with_ids(assignment_scores)
    return {
        "students": _make_students(names),
        "courses": _make_courses(3),
        "enrollments": _with_ids(
            (s, course) for course in rosters for s in rosters[course]
        ),
        "categories": _with_ids(
            (c, *pair) for c in weights for pair in weights[c].items()
        ),
        "assignments": [
            (n, course, category, f"Task {n}", 100) for n, course, category, _ in rows
        ],
        "scores": _with_ids(
            (n, student, course, points)
            for n, course, _, scores in rows
            for student, points in zip(rosters[course], scores)
        ),
        "assignment_requests": [(1, 1, 2, "Extra reading", None, "2025-10-06")],
        "weight_changes": _with_ids([(1, 1, 15), (1, 2, 25), (1, 3, 40), (1, 4, 20)]),
    }


def partially_graded_course() -> dict[str, list]:
    """Return tables for one course that covers grading edge cases.

    It has unequal maximum points, missing scores, a tie, an assignment with a single score and a
    grade on a rounding midpoint.
    """
    scores = {
        1: {1: 9, 2: 100, 3: 30, 4: 40, 5: 70},
        2: {1: 5, 2: 100, 4: 49},
        3: {3: 10},
        5: {2: "100.70", 4: 0},
    }
    assignments = [
        (1, "Lab A", 10),
        (1, 'Lab "B"', 200),
        (1, "Lab C, long", 30),
        (2, "Exam", 50),
    ]
    return {
        "students": _make_students(["Vasquez", "Peña", "de Luca", "Quill", "Zhang"]),
        "courses": _make_courses(1),
        "enrollments": _with_ids((student, 1) for student in range(1, 6)),
        "categories": _with_ids([(1, "Labs", 30), (1, "Exam", 50), (1, "Essay", 20)]),
        "assignments": _with_ids(
            (1, *row) for row in [*assignments, (3, "Essay", 100)]
        ),
        "scores": _with_ids(
            (a, s, 1, points) for s in scores for a, points in scores[s].items()
        ),
    }

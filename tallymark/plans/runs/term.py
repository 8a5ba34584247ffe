"""The end-of-term run: reports, new assignments, new weights, two curves and the final grades.

Each task is committed before the next one reads the tables. A run that is restarted on the same
store carries on after the last committed task, so no change is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.book import Book
from tallymark.concurrency import map_concurrently
from tallymark.model import FLAT, FLAT_CAP, STRICT, WEIGHT_CHANGES, Profile
from tallymark.operators import gate, grading, listings
from tallymark.operators.curves import DEFAULT_NAME_FILTER, Curve
from tallymark.plans.bookkeeping import report_gate
from tallymark.plans.changes.assignments import pending_requests, write_assignments
from tallymark.plans.changes.curves import write_curve
from tallymark.plans.changes.weights import write_reweighting, write_weights_by_name
from tallymark.sources import files
from tallymark.sources.store import Store, Transaction
from tallymark.sources.tables import read_table


@dataclass(frozen=True)
class Task:
    """A step of the run, and the table in which its result can be read afterwards.

    Neighbouring tasks of one ``group`` run side by side and are committed together.
    """

    name: str
    result: str
    write: Callable[[Transaction], object]
    group: str | None = None


@dataclass(frozen=True)
class Scope:
    """The ids to which a run is limited; ``None`` means all."""

    course_id: int | None
    student_id: int | None
    assignment_id: int | None

    def book(self, tx: Transaction) -> Book:
        return tx.store.book().only(
            course_id=self.course_id, student_id=self.student_id
        )

    def of_course(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self.course_id is None
            else rows.filter(F.col("course_id") == self.course_id)
        )


def _report_tasks(scope: Scope) -> list[Task]:
    def report(build: Callable[[Book], DataFrame]) -> Task:
        name = build.__name__
        return Task(
            name,
            name,
            lambda tx: tx.replace(name, build(scope.book(tx))),
            group="reports",
        )

    return [
        report(listings.table_contents),
        report(listings.assignment_stats),
        report(listings.course_roster),
        report(listings.score_sheet),
    ]


def _add_assignments_task(data_dir: str, scope: Scope, profile: Profile) -> Task:
    def write(tx: Transaction) -> None:
        pending = scope.of_course(pending_requests(tx.store, data_dir))
        write_assignments(tx, pending, tx.store.profile or profile)

    return Task("add_assignments", "assignments", write)


def _curve_tasks(scope: Scope, cap: int | None) -> list[Task]:
    curves = {
        "curve_scores": Curve(cap=cap),
        "curve_scores_by_name": Curve(name_contains=DEFAULT_NAME_FILTER, cap=cap),
    }
    write = partial(
        write_curve, assignment_id=scope.assignment_id, course_id=scope.course_id
    )
    return [
        Task(name, "scores", partial(write, curve=curve))
        for name, curve in curves.items()
    ]


def _final_grades_task(
    scope: Scope, gated: bool, stop_on_failure: bool = False
) -> Task:
    def write(tx: Transaction) -> None:
        book = scope.book(tx)
        if gated and book.profile.cross_row_rules:
            courses = gate.courses_to_check(book.courses, scope.course_id)
            report_gate(tx, courses, book.categories, stop_on_failure)
        tx.replace("final_grades", grading.compute_grades_with_names(book, gated))

    return Task("final_grades", "final_grades", write)


def _execute_tasks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    run_id: str,
    tasks: Sequence[Task],
    only: str | None,
) -> DataFrame:
    if only is not None:
        known = {task.name: task for task in tasks}
        if only not in known:
            raise ValueError(
                f"There is no task {only!r}. Choose from: {', '.join(known)}."
            )
        tasks = [known[only]]
        store_dir = store_dir and files.unique_folder_path(
            f"{store_dir}/single_tasks", only
        )

    store = Store(spark, store_dir, source=data_dir)
    for name, together in groupby(tasks, key=lambda task: task.group or task.name):
        step = f"{run_id}: {name}"
        if not store.applied(step):
            with store.transaction(step) as tx:
                map_concurrently(spark, methodcaller("write", tx), together)
    return store.read(tasks[-1].result)


def run_all_tasks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    task: str | None = None,
    assignment_id: int | None = None,
    stop_on_failure: bool = False,
    run_id: str = "term",
    course_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Run every end-of-term task in order under the strict rules, and return both final grades.

    The tasks are ``table_contents``, ``assignment_stats``, ``course_roster``, ``score_sheet``,
    ``add_assignments``, ``reweight_courses``, ``curve_scores``, ``curve_scores_by_name`` and
    ``final_grades``. ``task`` runs just one on a fresh copy of the tables and returns its result.
    ``run_report`` gets the rows that each change really altered, and ``gate_failures`` the courses
    that could not be graded. With ``stop_on_failure`` any such course raises ``GateError``, and no
    grades are written.

    ``course_id`` limits every task, ``student_id`` the reports and grades, and ``assignment_id``
    the curves. A store runs each ``run_id`` once, so a run with other ids needs a new one.
    """
    scope = Scope(course_id, student_id, assignment_id)
    changes = scope.of_course(read_table(spark, data_dir, WEIGHT_CHANGES))
    tasks = [
        *_report_tasks(scope),
        _add_assignments_task(data_dir, scope, STRICT),
        Task(
            "reweight_courses", "categories", lambda tx: write_reweighting(tx, changes)
        ),
        *_curve_tasks(scope, cap=None),
        _final_grades_task(scope, gated=True, stop_on_failure=stop_on_failure),
    ]
    return _execute_tasks(spark, data_dir, store_dir, run_id, tasks, task)


def flat_run_all_tasks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    task: str | None = None,
    assignment_id: int | None = None,
    run_id: str = "flat term",
    course_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """The end-of-term run under the flat rules: weights by name, curves up to 100 and no gate.

    Returns both final grades, which may exceed 100. The options are those of ``run_all_tasks``.
    """
    scope = Scope(course_id, student_id, assignment_id)
    tasks = [
        *_report_tasks(scope),
        _add_assignments_task(data_dir, scope, FLAT),
        Task(
            "reweight_by_name",
            "categories",
            lambda tx: write_weights_by_name(tx, course_id),
        ),
        *_curve_tasks(scope, cap=FLAT_CAP),
        _final_grades_task(scope, gated=False),
    ]
    return _execute_tasks(spark, data_dir, store_dir, run_id, tasks, task)

"""Weekly pipeline: load landed data, back up, stage, process and overwrite history from the cutoff date onward.

Each completed step is checkpointed in the warehouse, so an interrupted run resumes at the first incomplete
step. Every step is idempotent, and the processed table is modified only after all steps that can fail on bad
input have succeeded. Independent jobs within a step run concurrently.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from itertools import dropwhile

from pyspark.sql import DataFrame

from streetledger.defaults import RUN_HOUR
from streetledger.operators import cleaning, dimensions, processing
from streetledger.plans import loading, publishing, upkeep
from streetledger.quality.landing import incomplete_extracts
from streetledger.session import run_concurrently
from streetledger.sources import tables
from streetledger.sources.files import Folder
from streetledger.sources.inputs import Inputs
from streetledger.sources.scratch import workspace
from streetledger.sources.warehouse import Table, Warehouse

Job = Callable[[], object]


class IncompleteExtractError(ValueError):
    """Raised when an extract is missing pages, since overwriting recent history would drop their requests."""


def latest_run_date(now: datetime | None = None) -> date:
    """Return the most recent scheduled run date. Each run refetches all data, so it covers any missed weeks."""
    shifted = (now or datetime.now()).astimezone(timezone.utc) - timedelta(
        hours=RUN_HOUR
    )
    return shifted.date() - timedelta(days=shifted.isoweekday() % 7)


@dataclass(frozen=True)
class WeeklyRun:
    """A resumable sequence of pipeline steps for one run date."""

    warehouse: Warehouse
    run_date: date
    steps: dict[str, Job]

    def pending(self) -> list[str]:
        """Return the names of the remaining steps. Rerunning a completed run starts from the first step."""
        _, checkpoint = self._journal().last_record()
        last_run_date = (
            date.fromisoformat(checkpoint["run_date"]) if checkpoint else date.min
        )
        if last_run_date > self.run_date:
            raise ValueError(
                f"The run of {last_run_date} has superseded that of {self.run_date}."
            )
        is_resumed = last_run_date == self.run_date and not checkpoint["complete"]
        finished = checkpoint["finished"] if is_resumed else []
        return list(dropwhile(lambda name: name in finished, self.steps))

    def run(self, until: str | None = None) -> Table:
        """Run the pending steps, up to and including ``until`` if given, and return the processed table."""
        step_names = list(self.steps)
        journal = self._journal()
        selected_steps = (
            step_names[: step_names.index(until) + 1] if until else step_names
        )
        last_seq_num, _ = journal.last_record()
        for seq_num, name in enumerate(
            (name for name in self.pending() if name in selected_steps),
            last_seq_num + 1,
        ):
            self.steps[name]()
            finished = step_names[: step_names.index(name) + 1]
            checkpoint = {
                "run_date": str(self.run_date),
                "finished": finished,
                "complete": finished == step_names,
            }
            journal.add_record(seq_num, checkpoint)
        return self.warehouse[tables.PROCESSED]

    def _journal(self) -> Folder:
        return Folder(self.warehouse.spark, f"{self.warehouse.path}/weekly_runs")


def write_date_dimension(warehouse: Warehouse) -> Table:
    """Write the date dimension from the earliest date in the backup to the latest date in the raw table."""
    dates = dimensions.date_dimension(
        warehouse[tables.BACKUP].read(), warehouse[tables.RAW].read()
    )
    return warehouse[tables.DATE_DIMENSION].replace(dates)


def write_area_dimension(warehouse: Warehouse) -> Table:
    """Write the area dimension from the loaded area and population tables."""
    areas = dimensions.area_dimension(
        warehouse[tables.AREAS].read(), warehouse[tables.POPULATION].read()
    )
    return warehouse[tables.AREA_DIMENSION].replace(areas)


def write_staged(warehouse: Warehouse) -> Table:
    """Write the staged table from the loaded batch and catalogue."""
    staged = cleaning.stage(
        warehouse[tables.RAW].read(), warehouse[tables.CATEGORIES].read()
    )
    return warehouse[tables.STAGED].replace(staged)


def write_recent(warehouse: Warehouse, recent: DataFrame) -> Table:
    """Write the recent table. The batch is sorted only here; the write to history reuses this sort order."""
    return warehouse[tables.RECENT].replace(recent)


def _change_name(run_date: date) -> str:
    return f"weekly run {run_date}"


def merge_batch(warehouse: Warehouse, recent: DataFrame, run_date: date) -> Table:
    """Back up history and overwrite it with the batch from the cutoff date onward, without the other weekly steps."""
    run_concurrently(
        warehouse.spark,
        lambda: upkeep.back_up(warehouse, _change_name(run_date)),
        lambda: write_recent(warehouse, recent),
    )
    return _replace_tail(warehouse)


def _replace_tail(warehouse: Warehouse) -> Table:
    return upkeep.replace_tail(
        warehouse, warehouse[tables.RECENT].read(), is_sorted=True
    )


def _require_complete_extracts(pages: DataFrame) -> None:
    with workspace() as materializer:
        sample_ids = [
            row.extract_id
            for row in incomplete_extracts(pages, materializer)
            .orderBy("extract_id")
            .take(10)
        ]
    if sample_ids:
        raise IncompleteExtractError(f"Extracts lack pages, among them {sample_ids}.")


def _build_weekly_run(
    warehouse: Warehouse,
    inputs: Inputs,
    run_date: date,
    load_jobs: Sequence[Job],
    with_dimensions: bool = True,
    publish: bool = False,
) -> WeeklyRun:
    def back_up() -> None:
        upkeep.back_up(warehouse, _change_name(run_date))
        if with_dimensions:
            write_date_dimension(warehouse)

    staging_jobs = [back_up, lambda: write_staged(warehouse)]
    if with_dimensions:
        staging_jobs.append(lambda: write_area_dimension(warehouse))
    if publish:
        staging_jobs.append(lambda: publishing.initialize_star(warehouse))
    spark = warehouse.spark
    steps = {
        "load": lambda: run_concurrently(
            spark,
            *load_jobs,
            lambda: upkeep.bootstrap_history(warehouse, inputs.history_if_any),
        ),
        "back_up_and_stage": lambda: run_concurrently(spark, *staging_jobs),
        "process": lambda: write_recent(
            warehouse,
            processing.deduplicate_requests(warehouse[tables.STAGED].read(), run_date),
        ),
        "replace_tail": lambda: _replace_tail(warehouse),
    }
    if publish:
        steps["publish"] = lambda: publishing.update_star(warehouse)
    return WeeklyRun(warehouse, run_date, steps)


def _lookup_load_jobs(warehouse: Warehouse, inputs: Inputs) -> list[Job]:
    lines = inputs.lookup_lines
    population = inputs.population
    return [
        lambda: loading.load_areas(warehouse, lines),
        lambda: loading.load_categories(warehouse, lines),
        lambda: warehouse[tables.POPULATION].replace(population),
    ]


def from_pages(
    warehouse: Warehouse,
    inputs: Inputs,
    pages: DataFrame,
    start_date: date,
    run_date: date | None = None,
    require_complete: bool = False,
    publish: bool = False,
) -> WeeklyRun:
    """Build a full weekly run from landed pages and lookup files. ``run_date`` defaults to ``latest_run_date()``.

    With ``require_complete``, an extract with missing pages raises ``IncompleteExtractError`` before any table
    is modified. With ``publish``, the run also refreshes the dashboard tables.
    """
    if require_complete:
        _require_complete_extracts(pages)

    def load_batch() -> None:
        loading.extract_batch(warehouse, pages, start_date)
        loading.load_batch(warehouse)

    load_jobs = [load_batch, *_lookup_load_jobs(warehouse, inputs)]
    return _build_weekly_run(
        warehouse, inputs, run_date or latest_run_date(), load_jobs, publish=publish
    )


def from_csv(
    warehouse: Warehouse,
    inputs: Inputs,
    run_date: date | None = None,
    by_header: bool = False,
    publish: bool = False,
) -> WeeklyRun:
    """Build a run like ``from_pages`` from landed CSV files, mapping columns by position unless ``by_header`` is set."""
    lookup_jobs = _lookup_load_jobs(warehouse, inputs)
    load_jobs = [
        lambda: loading.load_requests(warehouse, inputs.request_lines, by_header),
        *lookup_jobs,
    ]
    return _build_weekly_run(
        warehouse, inputs, run_date or latest_run_date(), load_jobs, publish=publish
    )


def from_csv_and_catalogue(
    warehouse: Warehouse, inputs: Inputs, run_date: date
) -> WeeklyRun:
    """Build a run like ``from_csv`` that updates history using the current catalogue and skips the dimensions."""
    load_jobs = [
        lambda: loading.load_requests(warehouse, inputs.request_lines),
        lambda: warehouse[tables.CATEGORIES].replace(inputs.categories),
    ]
    return _build_weekly_run(
        warehouse, inputs, run_date, load_jobs, with_dimensions=False
    )

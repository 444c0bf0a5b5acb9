"""Incrementally update the stored books from the source sheets.

New, late, updated and deleted rows are handled the same way. Each step's fingerprint is compared
with its stored fingerprint. Steps before the first difference are retained, and the rest are
recomputed from the state of the books at that point. The result always matches a full rebuild.
"""

import logging
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from lotbook.activities import MAX_STEP, SALES, Step, step_date
from lotbook.operators import sheets, stock, validation
from lotbook.operators.skew import stage_keys
from lotbook.plans import layout
from lotbook.plans.books import POSTED_TABLES, BooksBeforeCutoff, open_books, load_rules
from lotbook.plans.continuation import IncrementalLedgers
from lotbook.plans.ledgers import Ledgers
from lotbook.plans.source_files import TrackedSources
from lotbook.plans.year_end import reclassified_carried_items
from lotbook.rules import Rules
from lotbook.runtime import run_in_parallel, once, stage_with_metric, temporary_stages
from lotbook.sources.csv_export import export_books
from lotbook.sources.store import PARTITION, Change, TableStore
from lotbook.sources.tables import ParquetSources, Sources

logger = logging.getLogger(__name__)


class PostingRefusedError(RuntimeError):
    """Raised when a posting fails validation. ``problems`` maps each check to its failing rows."""

    def __init__(self, problems: dict[str, DataFrame]):
        summary = ", ".join(
            f"{df.count()} {check_name}" for check_name, df in problems.items()
        )
        super().__init__(f"refusing to publish: {summary.replace('_', ' ')}")
        self.problems = problems


def require_empty(**problems: DataFrame) -> None:
    """Raise ``PostingRefusedError`` if any of the given DataFrames is not empty."""
    failures = {
        check_name: df for check_name, df in problems.items() if not df.isEmpty()
    }
    if failures:
        raise PostingRefusedError(failures)


def _symmetric_difference(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input. Neither input may contain duplicates."""
    return (
        stored.unionByName(current).groupBy(*stored.columns).count().where("count = 1")
    )


def _fingerprint(df: DataFrame, hash_expr: str) -> int:
    """Compute an order-independent checksum of ``df`` by XORing its row hashes."""
    return df.selectExpr(f"bit_xor({hash_expr})").first()[0] or 0


class Posting:
    """A run that updates ``books`` to match ``target``, the ledgers of the full source data."""

    def __init__(self, target: Ledgers, books: TableStore):
        opening_date = load_rules(books).opening_date
        if "carried_ids" in books.notes and target.rules.opening_date != opening_date:
            raise ValueError(
                f"these books were carried forward to open on {opening_date}"
            )
        self._target = target
        self._books = books

    def run(self, strict: bool = False) -> TableStore:
        """Publish all tables atomically, or skip the write if nothing has changed."""
        if strict:
            self.check()
        if not self.is_needed:
            logger.info("the books are up to date")
            return self._books
        spark = self._target.spark
        draft, metadata = run_in_parallel(spark, self.write, lambda: self._notes)
        quarantine_count, shortage_count = run_in_parallel(
            spark, draft["quarantine"].count, draft["stock_shortages"].count
        )
        logger.info(
            "publishing with %d quarantined problems and %d shortages",
            quarantine_count,
            shortage_count,
        )
        return draft.commit(**metadata)

    def check(self) -> None:
        """Raise ``PostingRefusedError`` if new or already posted data fails strict validation."""
        books = self._books
        quarantine, shortages = (
            (
                books.preview(table, self._change(table))
                if self.is_needed
                else books[table]
            )
            for table in ("quarantine", "stock_shortages")
        )
        require_empty(
            unreadable_dates=quarantine.where("problem = 'bad_date'"),
            rejected_records=quarantine.where("row_id IS NULL"),
            unknown_rework_outputs=sheets.unknown_rework_outputs(
                self._target.rework_requests
            ),
            shortages=shortages,
        )

    def write(self, tables: tuple[str, ...] = POSTED_TABLES) -> TableStore:
        """Compute and write ``tables`` in parallel as a draft, hidden from readers until commit."""
        changes = {table: partial(self._change, table) for table in tables}
        if isinstance(sources := self._target.sources, TrackedSources):
            changes["source_files"] = lambda: Change.overwrite(sources.file_totals)
        if self._earlier is not None or not {
            "inventory_history",
            "current_inventory",
        } <= {*tables}:
            return self._books.draft(changes)
        del changes["current_inventory"]
        draft = self._books.draft(changes)
        return draft.draft(
            {"current_inventory": self._inventory_from(draft["inventory_history"])}
        )

    @once
    def is_needed(self) -> bool:
        """Whether this is the first posting or any input has changed since the last one."""
        if "posted_steps" not in self._books:
            return True
        only_steps_differ, changed_step = run_in_parallel(
            self._target.spark,
            lambda: self._only_steps_differ,
            lambda: self.first_changed_step,
        )
        return changed_step is not None or not only_steps_differ

    @once
    def first_changed_step(self) -> Step | None:
        """The earliest step that was added, updated or deleted, or references a changed item."""
        changed_steps = steps = self._target.steps.select("step")
        if "posted_steps" in self._books:
            fingerprints = (self._books["posted_steps"], self._target.steps)
            changed_steps = _symmetric_difference(
                *(df.drop("run_id") for df in fingerprints)
            ).select("step")
            if self._changed_items is not None:
                item_refs = validation.item_mentions(self._target.sources)
                item_keys = stage_keys(self._changed_items.select("item"))
                affected_steps = item_refs.join(item_keys, "item", "left_semi").select(
                    "step"
                )
                changed_steps = changed_steps.union(affected_steps.intersect(steps))
        min_step = changed_steps.selectExpr("min(step)").first()[0]
        return None if min_step is None else Step.from_number(min_step)

    @once
    def _notes(self) -> dict[str, Any]:
        """Commit metadata: the rules, and fingerprints of the other inputs not tied to a step."""
        target = self._target
        rejects = self._target.sources.rejects
        recipes_hash, undated_hash, rejects_hash = run_in_parallel(
            target.spark,
            lambda: _fingerprint(
                target.recipes.rows, "xxhash64(subcategory, to_json(recipe))"
            ),
            lambda: self._undated_fingerprint(target.step_totals),
            lambda: None if rejects is None else _fingerprint(rejects, "xxhash64(*)"),
        )
        return {
            "rules": target.rules.as_notes(),
            "recipes": recipes_hash,
            "undated_rows": undated_hash,
            "rejects": rejects_hash,
        }

    def _undated_fingerprint(self, totals: DataFrame) -> int:
        is_posted = sheets.is_after_opening(step_date(), self._target.rules)
        return _fingerprint(totals.where(f"({is_posted}) IS NOT TRUE"), "fingerprint")

    def _is_as_posted(self, *keys: str) -> bool:
        return all(self._notes[key] == self._books.notes.get(key) for key in keys)

    @once
    def _changed_items(self) -> DataFrame | None:
        item_diff = _symmetric_difference(
            self._books["item_dimension"], self._target.items.rows
        )
        changed_items, row_count = stage_with_metric(item_diff, "count(*)")
        return changed_items if row_count else None

    @once
    def _only_steps_differ(self) -> bool:
        """Whether the rules, catalogue, undated rows and rejects match the last posting."""
        changed_items, metadata = run_in_parallel(
            self._target.spark, lambda: self._changed_items, lambda: self._notes
        )
        return changed_items is None and self._is_as_posted(*metadata)

    @once
    def _earlier(self) -> BooksBeforeCutoff | None:
        """The base snapshot for an incremental run, or ``None`` for a full rebuild.

        Changing the rules or recipes invalidates everything except carried-forward state.
        """
        if "posted_steps" not in self._books:
            return None
        if self._is_as_posted("rules", "recipes"):
            cutoff = self.first_changed_step or MAX_STEP
        else:
            logger.warning(
                "the rules or the bill of materials have changed; restating everything"
            )
            if "carried_ids" not in self._books.notes:
                return None
            cutoff = Step(self._target.rules.opening_date, SALES.priority).following()
        snapshot = BooksBeforeCutoff(self._books, cutoff)
        action = "restating" if snapshot.is_rewound else "appending"
        logger.info("%s after run %d", action, snapshot.last_run_id)
        return snapshot

    @once
    def _continued(self) -> IncrementalLedgers:
        if self._changed_items is not None and "carried_ids" in self._books.notes:
            items = self._target.items.rows
            require_empty(
                reclassified_carried_items=reclassified_carried_items(
                    self._books, items
                )
            )
        return IncrementalLedgers(self._target, self._earlier, self._changed_items)

    def _inventory_from(self, history: DataFrame) -> Change:
        """Build the ``current_inventory`` overwrite from the stored ``history``.

        The history is partitioned by month, which carries over unless the item join shuffles it.
        """
        items = self._target.items
        inventory = stock.current_inventory(stock.latest_balances(history), items)
        return replace(
            layout.overwrite_change("current_inventory", inventory),
            is_spread=items.is_small,
        )

    def _change(self, table: str) -> Change:
        if self._earlier is None or table == "posted_steps":
            return layout.overwrite_change(table, self._all_rows(table))
        if table == "item_dimension":
            items = self._all_rows(table)
            is_unchanged = self._changed_items is None
            return (
                Change.append(items.limit(0))
                if is_unchanged
                else layout.overwrite_change(table, items)
            )
        return (
            self._quarantine_change()
            if table == "quarantine"
            else self._continued.change(table)
        )

    def _all_rows(self, table: str) -> DataFrame:
        match table:
            case "item_dimension":
                return self._target.items.rows
            case "posted_steps":
                return self._target.steps
            case "quarantine":
                sources = self._target.sources
                invalid_rows = self._failing_rows(sources)
                rejects = sources.rejects
                return (
                    invalid_rows
                    if rejects is None
                    else invalid_rows.union(validation.rejected_records(rejects))
                )
        return getattr(self._target, table)

    def _failing_rows(self, sources: Sources) -> DataFrame:
        return validation.quarantine(sources, self._target.rules, self._target.items)

    def _quarantine_change(self) -> Change:
        """Build the update to the quarantine table.

        If the other stored results still apply, validate only the steps being posted and any new
        undated rows. Otherwise, revalidate everything.
        """
        if self._changed_items is None and self._is_as_posted("rules", "rejects"):
            cutoff = self._earlier.cut
            invalid_rows = self._failing_rows(self._continued.sources)
            replace_where = f"{PARTITION} >= '{layout.month_partition_name(cutoff)}' AND step >= {cutoff.number}"
            if self._is_as_posted("undated_rows"):
                return Change(invalid_rows, replace_where)
            if (new_undated := self._added_undated_rows()) is not None:
                return Change(
                    invalid_rows.union(self._failing_rows(new_undated)), replace_where
                )
        return layout.overwrite_change("quarantine", self._all_rows("quarantine"))

    def _added_undated_rows(self) -> Sources | None:
        """Return the undated rows from changed files.

        Return ``None`` unless the unchanged files contain all previously posted undated rows.
        """
        sources = self._target.sources
        rules = self._target.rules
        if not isinstance(sources, TrackedSources) or sources.unchanged_totals is None:
            return None
        if (
            self._undated_fingerprint(sources.unchanged_totals)
            != self._books.notes["undated_rows"]
        ):
            return None
        return sources.changed.where_activity(
            lambda activity: f"({sheets.is_after_opening(activity.raw_date, rules)}) IS NOT TRUE"
        )


def _post(
    sources: Sources, books: TableStore, rules: Rules | None, strict: bool
) -> TableStore:
    if isinstance(sources, ParquetSources):
        known_files = books["source_files"] if "source_files" in books else None
        sources = TrackedSources(sources, known_files)
    target = Ledgers(sources, rules or load_rules(books), keeps_costs=True)
    with temporary_stages(sources.spark, PostingRefusedError):
        return Posting(target, books).run(strict)


def build_books(
    sources: Sources, path: str, rules: Rules | None = None, strict: bool = False
) -> TableStore:
    """Post ``sources`` to the books at ``path``, creating them if they do not exist.

    The stored rules apply by default; passing different ``rules`` triggers a full restatement.
    Invalid rows and shortages are stored alongside the books. With ``strict``, any shortage,
    unparseable date or record, or unknown rework output raises ``PostingRefusedError`` before
    anything is written, even if it was posted in an earlier run.
    """
    return _post(sources, TableStore.open(sources.spark, path), rules, strict)


def post_books(
    sources: Sources, path: str, rules: Rules | None = None, strict: bool = False
) -> TableStore:
    """Run a routine posting. Like ``build_books``, but fails if the books are not initialized."""
    return _post(sources, open_books(sources.spark, path), rules, strict)


def refresh_dashboard(
    sources: Sources, books_path: str, export_path: str, strict: bool = False
) -> TableStore:
    """Post source changes, then export the nine resulting tables to ``export_path`` as CSV."""
    books = post_books(sources, books_path, strict=strict)
    export_books(sources.spark, books, export_path)
    return books

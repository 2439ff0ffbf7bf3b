"""A target's live tables, updated incrementally from bronze and registered in its gold schema.

Progress is tracked by load number, so bronze compaction does not affect it. An erasure deletes trips from
`first_deliveries` in place. The other tables hold sums, maxima and sessions, in both their rows and Spark's state
store, from which a trip cannot be retracted, so they are recomputed in a new folder. The weekday report uses the
same cleaning rules as silver, so it is also recomputed when the target's time zone or extra rule changes.
"""

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripflow.plans.layers import (
    Layers,
    configured_rule,
    read_erased_ids,
    read_bronze_stream,
    check_rule_unchanged,
)
from tripflow.sources import files
from tripflow.sources.journals import Journal
from tripflow.sources.tables import Table
from tripflow.streaming import aggregates, histories

# Restart journal entry for a rule change. Any other entry indicates an erasure.
_NEW_RULE = "new rule"


class LiveJob(NamedTuple):
    """A streaming job that depends only on bronze, and the name of its output table."""

    update: Callable[..., DataFrame]
    table: str
    follows_rule: bool = False
    survives_erasure: bool = False


LIVE_JOBS = {
    "weekday-report": LiveJob(
        aggregates.update_weekday_report, "live_weekday_metrics", follows_rule=True
    ),
    "hourly-demand": LiveJob(aggregates.update_hourly_demand, "hourly_zip_demand"),
    "reject-rates": LiveJob(aggregates.update_reject_rates, "reject_rates"),
    "cab-states": LiveJob(aggregates.update_cab_states, "cab_states"),
    "cab-sessions": LiveJob(histories.update_cab_sessions, "cab_sessions"),
    "first-deliveries": LiveJob(
        histories.drop_redeliveries, "first_deliveries", survives_erasure=True
    ),
}


def update_live(layers: Layers, job_name: str) -> DataFrame:
    """Bring one of the `LIVE_JOBS` up to date, reading only the bronze loads it has not processed yet."""
    job = LIVE_JOBS[job_name]
    last_load = layers.bronze.loads.last()
    table = (
        _table_for_rule(layers, job)
        if job.follows_rule
        else _list_table_versions(layers, job)[-1]
    )
    # This journal is only a read optimization. If the job stops before updating it, the checkpoint still applies.
    progress_journal = Journal(table.spark, f"{table.progress}/followed")
    after_load = int(progress_journal.latest() or -1)
    options = (
        {"zone": layers.target.time_zone, "extra_rule": layers.target.extra_rule}
        if job.follows_rule
        else {}
    )
    result = job.update(read_bronze_stream(layers, after_load), table.store, **options)
    if last_load > after_load:
        progress_journal.append(str(last_load))
    return result


def purge_erased_trips(layers: Layers) -> None:
    """Purge erased trips from all live tables. If bronze was rebuilt, unregister those that need recomputing."""
    drop_stale_catalog_entries(layers)
    histories.purge_from_dedup_state(layers.gold.store, read_erased_ids(layers))
    jobs_to_restart = [
        name
        for name, job in LIVE_JOBS.items()
        if not job.survives_erasure and _is_in_use(layers, job)
    ]
    if jobs_to_restart:
        _restart_journal(layers).append(",".join(jobs_to_restart))
        drop_stale_catalog_entries(layers)
    for name in () if layers.bronze.is_rebuilt() else jobs_to_restart:
        update_live(layers, name)


def apply_rule_change(layers: Layers) -> None:
    """Apply a rule change to the live tables that depend on it. If bronze was rebuilt, unregister them instead."""
    for name, job in LIVE_JOBS.items():
        if job.follows_rule and _is_in_use(layers, job):
            _table_for_rule(layers, job)
            if not layers.bronze.is_rebuilt():
                update_live(layers, name)


def drop_stale_catalog_entries(layers: Layers) -> None:
    """Drop catalog entries for live tables that predate the current generation or last restart. Files are kept."""
    for table in list_live_tables(layers):
        table.release_stale_name()


def list_live_tables(layers: Layers) -> list[Table]:
    """List the current version of each live table, whether or not its job has run."""
    return [_list_table_versions(layers, job)[-1] for job in LIVE_JOBS.values()]


def list_retired_folders(layers: Layers) -> list[str]:
    """List the folders of live table versions superseded by a restart."""
    return [
        table.folder
        for job in LIVE_JOBS.values()
        for table in _list_table_versions(layers, job)[:-1]
        if _exists(table)
    ]


def _table_for_rule(layers: Layers, job: LiveJob) -> Table:
    """Return the job's table, starting a new version if its aggregates were computed under a different rule."""

    def get_rule_journal(table: Table) -> Journal:
        return Journal(table.spark, f"{table.folder}/rules")

    if not layers.bronze.is_rebuilt():
        check_rule_unchanged(layers)
    table = _list_table_versions(layers, job)[-1]
    if get_rule_journal(table).latest() != configured_rule(layers):
        if _exists(table):
            _restart_journal(layers).append(_NEW_RULE)
            table = _list_table_versions(layers, job)[-1]
        table.release_stale_name()
        get_rule_journal(table).append(configured_rule(layers))
    return table


def _is_in_use(layers: Layers, job: LiveJob) -> bool:
    return any(map(_exists, _list_table_versions(layers, job)))


def _list_table_versions(layers: Layers, job: LiveJob) -> list[Table]:
    """List the versions of the job's table, from oldest to current."""
    roots = [layers.gold.store.root]
    for restart_number, reason in enumerate(_restart_journal(layers).entries(), 1):
        affects_job = (
            job.follows_rule if reason == _NEW_RULE else not job.survives_erasure
        )
        if affects_job:
            roots.append(f"{layers.generation}/live-{restart_number}")
    return [
        replace(layers.gold.store, root=root).table(job.table, "") for root in roots
    ]


def _restart_journal(layers: Layers) -> Journal:
    return Journal(layers.gold.spark, f"{layers.generation}/restarts")


def _exists(table: Table) -> bool:
    return files.exists(table.spark, table.folder)

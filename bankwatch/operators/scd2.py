"""Type-2 slowly changing dimensions with soft deletes.

A history holds one row per version: the dimension's values plus
``start_dt, end_dt, deleted_flg``. The open version of a key ends on
2999-12-31; a deleted key's open version is a tombstone (flag ``'1'``)
carrying its last values.

For each snapshot day ``D`` the rules are:

* a key never seen opens ``[create_dt (or D), open]`` with flag ``'0'``;
* a key whose open row is a tombstone and that is back on ``D`` gets the
  tombstone ended on ``D - 1`` and a live version opened on ``D``;
* a key whose open live row differs in a tracked column gets it ended on
  ``D - 1`` and a new version with the day's values opened on ``D``;
* an open live key missing on ``D`` gets it ended on ``D - 1`` plus a tombstone
  ``[D, open]`` with its last values.

Two implementations share these rules:

* ``replay_history`` applies every snapshot day at once. It shuffles the
  snapshots once by key (after collapsing exact repeats map-side), walks each
  key's present days with window functions and explodes the version events.
  Its cost is one pass over the snapshots, not one pass per day.
* ``merge_snapshot`` applies one day to a stored history with a single full
  outer join of the open rows against the snapshot; closed versions pass
  through untouched. The daily load uses it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankwatch.functions.scalars import DELETED, LIVE, OPEN_END


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed, compared and started."""

    entity: str
    key: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    start_from_create: bool = True

    @property
    def values(self) -> tuple[str, ...]:
        return self.tracked + self.carried

    @property
    def history_columns(self) -> list[str]:
        return [self.key, *self.values, "start_dt", "end_dt", "deleted_flg"]


CLIENTS = DimensionSpec(
    entity="client", key="client_id",
    tracked=("last_name", "first_name", "patronymic", "passport_num",
             "passport_valid_to", "phone"),
    carried=("date_of_birth",),
)
ACCOUNTS = DimensionSpec(entity="account", key="account_num", tracked=("valid_to", "client"))
CARDS = DimensionSpec(entity="card", key="card_num", tracked=("account_num",))
TERMINALS = DimensionSpec(
    entity="terminal", key="terminal_id",
    tracked=("terminal_type", "terminal_city", "terminal_address"),
    start_from_create=False,
)

# Start of validity for a key's earliest version in point-in-time lookups.
BEGINNING = _dt.date(1000, 1, 1)

SPECS = {spec.entity: spec for spec in (CLIENTS, ACCOUNTS, CARDS, TERMINALS)}

# Column order of the client history, which keeps date_of_birth beside the names.
CLIENT_HISTORY_COLUMNS = [
    "client_id", "last_name", "first_name", "patronymic", "date_of_birth",
    "passport_num", "passport_valid_to", "phone", "start_dt", "end_dt", "deleted_flg",
]


def history_columns(spec: DimensionSpec) -> list[str]:
    """Output column order of a dimension's history."""
    if spec is CLIENTS or spec.entity == "client":
        return list(CLIENT_HISTORY_COLUMNS)
    return spec.history_columns


def prepare_snapshots(snapshots: DataFrame, spec: DimensionSpec,
                      day_col: str = "snapshot_dt", day: _dt.date | None = None) -> DataFrame:
    """One row per key and day: exact repeats collapse, conflicting rows fail the job.

    The smallest and largest row of a ``(key, day)`` group are equal exactly
    when all its rows are equal, so one partial aggregation both removes
    repeats and detects conflicts; a conflict raises when the job runs. Rows
    without a key cannot be merged and are left out. Where all rows are of one
    ``day``, they are grouped by key alone, as a merge needs them: a key then has
    one row as a rule, so rows are shuffled as they are, not as two extremes.
    """
    days = F.col(day_col) if day is None else F.lit(day)
    payload = list(spec.values) + (["create_dt"] if spec.start_from_create else [])
    row = F.struct(*payload)
    keyed = snapshots.where(F.col(spec.key).isNotNull())
    keyed = keyed if day is None else keyed.select(spec.key, *payload).repartition(spec.key)
    grouped = (keyed.groupBy(spec.key, *([day_col] if day is None else []))
               .agg(F.min(row).alias("lo"), F.max(row).alias("hi")))
    message = F.concat(F.lit(f"conflicting {spec.entity} rows for key "),
                       F.col(spec.key), F.lit(" on "), days.cast("string"))
    checked = F.when(~F.col("lo").eqNullSafe(F.col("hi")), F.raise_error(message)).otherwise(
        F.col("lo"))
    out = grouped.select(spec.key, days.alias("snapshot_dt"), checked.alias("r"))
    return out.select(spec.key, "snapshot_dt", *[F.col(f"r.{c}").alias(c) for c in payload])


def _first_start(spec: DimensionSpec, day: Column) -> Column:
    if spec.start_from_create:
        return F.coalesce(F.col("create_dt"), day)
    return day


def replay_events(snapshots: DataFrame, spec: DimensionSpec, day_col: str = "snapshot_dt") -> DataFrame:
    """Version events of replaying all snapshot days in date order.

    Returns ``key, values...,
    start_dt, deleted_flg, action, action_day`` with ``action`` in ``new``,
    ``changed``, ``deleted``, ``returned``. Only days that have a snapshot
    count, so an empty or failed day leaves every key alone.
    """
    key = spec.key
    # Distinct snapshot days with the following snapshot day: one row per day,
    # a table bounded by the calendar, so it is broadcast.
    days = snapshots.where(F.col(key).isNotNull()).select(F.col(day_col).alias("snapshot_dt")).distinct()
    days = days.withColumn("next_day", F.lead("snapshot_dt").over(Window.orderBy("snapshot_dt")))
    rows = prepare_snapshots(snapshots, spec, day_col).join(F.broadcast(days), "snapshot_dt", "inner")

    w = Window.partitionBy(key).orderBy("snapshot_dt")
    tracked = F.struct(*spec.tracked)
    values = F.struct(*spec.values)
    prev_day = F.lag("snapshot_dt").over(w)
    prev_next = F.lag("next_day").over(w)
    prev_tracked = F.lag(tracked).over(w)
    staged = rows.select(
        key, "snapshot_dt", "next_day",
        *( ["create_dt"] if spec.start_from_create else [] ),
        values.alias("v"),
        prev_day.alias("prev_day"),
        prev_next.alias("prev_next"),
        (~tracked.eqNullSafe(prev_tracked)).alias("differs"),
        F.lead("snapshot_dt").over(w).isNull().alias("is_last"),
    )
    gap = F.col("prev_day").isNotNull() & (F.col("prev_next") < F.col("snapshot_dt"))
    kind = (F.when(F.col("prev_day").isNull(), F.lit("new"))
            .when(gap, F.lit("returned"))
            .when(F.col("differs"), F.lit("changed")))
    staged = staged.withColumn("kind", kind).withColumn("gap", gap)
    staged = staged.withColumn("open_v", F.when(F.col("kind").isNotNull(), F.col("v")))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("last_open", F.last("open_v", ignorenulls=True).over(before))

    def event(action_day: Column, start: Column, flag: str, action: Column | str,
              vals: Column) -> Column:
        return F.struct(
            action_day.alias("action_day"),
            start.alias("start_dt"),
            F.lit(flag).alias("deleted_flg"),
            (F.lit(action) if isinstance(action, str) else action).alias("action"),
            vals.alias("v"),
        )

    day = F.col("snapshot_dt")
    deleted_before = F.when(
        F.col("gap"),
        event(F.col("prev_next"), F.col("prev_next"), DELETED, "deleted", F.col("last_open")))
    opened = F.when(
        F.col("kind").isNotNull(),
        event(day, F.when(F.col("kind") == "new", _first_start(spec, day)).otherwise(day),
              LIVE, F.col("kind"), F.col("v")))
    deleted_after = F.when(
        F.col("is_last") & F.col("next_day").isNotNull(),
        event(F.col("next_day"), F.col("next_day"), DELETED, "deleted",
              F.coalesce(F.col("open_v"), F.col("last_open"))))
    events = staged.select(
        key,
        F.explode(F.filter(F.array(deleted_before, opened, deleted_after),
                           lambda e: e.isNotNull())).alias("e"),
    )
    return events.select(
        key,
        *[F.col(f"e.v.{c}").alias(c) for c in spec.values],
        F.col("e.start_dt").alias("start_dt"),
        F.col("e.deleted_flg").alias("deleted_flg"),
        F.col("e.action").alias("action"),
        F.col("e.action_day").alias("action_day"),
    )


def history_from_events(events: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Close each version the day before the key's next event; the last stays open."""
    w = Window.partitionBy(spec.key).orderBy("action_day")
    end = F.coalesce(F.date_sub(F.lead("start_dt").over(w), 1), F.lit(OPEN_END))
    return events.withColumn("end_dt", end).select(*history_columns(spec))


def replay_history(snapshots: DataFrame, spec: DimensionSpec,
                   day_col: str = "snapshot_dt") -> DataFrame:
    """Full type-2 history from daily snapshots, replayed in ascending day order."""
    return history_from_events(replay_events(snapshots, spec, day_col), spec)


def change_log(snapshots: DataFrame, spec: DimensionSpec, day_col: str = "snapshot_dt") -> DataFrame:
    """Per key and snapshot day, what the replay did: new, changed, deleted or returned."""
    events = replay_events(snapshots, spec, day_col)
    return events.select(
        F.lit(spec.entity).alias("entity"),
        F.col(spec.key).alias("key_value"),
        F.col("action_day").alias("snapshot_dt"),
        "action",
    )


def empty_history(spark, spec: DimensionSpec, value_types: dict[str, str]) -> DataFrame:
    """An empty history with the dimension's columns."""
    cols = history_columns(spec)
    types = dict(value_types)
    types.update({"start_dt": "date", "end_dt": "date", "deleted_flg": "string"})
    ddl = ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)
    return spark.createDataFrame([], ddl)


def merge_snapshot(history: DataFrame, snapshot: DataFrame, spec: DimensionSpec,
                   as_of: _dt.date) -> DataFrame:
    """Apply one day's prepared snapshot to a history.

    Only open versions take part in the join; closed versions are appended
    unchanged. Applying the same snapshot twice changes nothing, because the
    second pass finds every key already matching its open row. A first version
    that starts on the key's creation date may be closed before it began, if
    that date lies ahead; ``replay_history`` does the same.
    """
    key = spec.key
    day = F.lit(as_of)
    closed = history.where(F.col("end_dt") != F.lit(OPEN_END))
    open_rows = history.where(F.col("end_dt") == F.lit(OPEN_END)).select(
        key,
        F.struct(*spec.values).alias("o_v"),
        F.col("start_dt").alias("o_start"),
        F.col("deleted_flg").alias("o_flag"),
    )
    snap = snapshot.select(
        key,
        F.struct(*spec.values).alias("s_v"),
        _first_start(spec, day).alias("s_first"),
    )
    joined = open_rows.join(snap, key, "full_outer")

    def version(vals: str, start: Column, end: Column, flag: str) -> Column:
        return F.struct(F.col(vals).alias("v"), start.alias("start_dt"), end.alias("end_dt"),
                        F.lit(flag).alias("deleted_flg"))

    open_end = F.lit(OPEN_END)
    yesterday = F.date_sub(day, 1)
    has_open = F.col("o_flag").isNotNull()
    present = F.col("s_v").isNotNull()
    before, now = (F.struct(*[F.col(side)[c].alias(c) for c in spec.tracked]) for side in ("o_v", "s_v"))
    differs = ~before.eqNullSafe(now)
    keep = F.array(F.struct(F.col("o_v").alias("v"), F.col("o_start").alias("start_dt"),
                            open_end.alias("end_dt"), F.col("o_flag").alias("deleted_flg")))
    rows = (
        F.when(~has_open, F.array(version("s_v", F.col("s_first"), open_end, LIVE)))
        .when(present & ((F.col("o_flag") == DELETED) | differs),
              F.array(F.struct(F.col("o_v").alias("v"), F.col("o_start").alias("start_dt"),
                               yesterday.alias("end_dt"), F.col("o_flag").alias("deleted_flg")),
                      version("s_v", day, open_end, LIVE)))
        .when(present, keep)
        .when(F.col("o_flag") == LIVE,
              F.array(version("o_v", F.col("o_start"), yesterday, LIVE),
                      version("o_v", day, open_end, DELETED)))
        .otherwise(keep)
    )
    merged = joined.select(key, F.explode(rows).alias("r")).select(
        key,
        *[F.col(f"r.v.{c}").alias(c) for c in spec.values],
        F.col("r.start_dt").alias("start_dt"),
        F.col("r.end_dt").alias("end_dt"),
        F.col("r.deleted_flg").alias("deleted_flg"),
    )
    cols = history_columns(spec)
    return closed.select(*cols).unionByName(merged.select(*cols))


def insert_late_snapshot(history: DataFrame, snapshot: DataFrame, spec: DimensionSpec,
                         as_of: _dt.date, next_day: _dt.date) -> DataFrame:
    """The history as if the prepared snapshot of ``as_of`` had been applied in its turn.

    ``next_day`` is the first snapshot day after ``as_of`` that the history
    already holds. A version's start says what was seen on that day, so a key's
    versions are a short list of sightings. Only keys that the late snapshot
    shows otherwise than the history does get two more: what it shows, and what
    the next snapshot showed. Their versions are then drawn anew from the
    sightings; all other keys keep theirs. Applying a snapshot again changes
    nothing. A first version has to start on the day the key was seen.
    """
    if spec.start_from_create:
        raise ValueError(f"the first {spec.entity} version starts when the key was created, not when it was seen")
    key, values = spec.key, F.struct(*spec.values)
    shown = F.when(F.col("deleted_flg") == LIVE, values)

    def on(day: _dt.date) -> DataFrame:
        return history.where((F.col("start_dt") <= F.lit(day)) & (F.col("end_dt") >= F.lit(day)))

    def tracked(seen: str) -> Column:
        return F.when(F.col(seen).isNotNull(), F.struct(*[F.col(seen)[c].alias(c) for c in spec.tracked]))

    touched = (on(as_of).select(key, shown.alias("_before"))
               .join(snapshot.select(key, values.alias("_seen")), key, "full_outer")
               .where(~tracked("_before").eqNullSafe(tracked("_seen"))).select(key, "_seen"))
    versions = history.where(F.col("start_dt") != F.lit(as_of)).join(touched.select(key), key, "left_semi").select(
        key, F.col("start_dt").alias("_day"), shown.alias("_seen"))
    late = touched.select(key, F.lit(as_of).alias("_day"), "_seen")
    following = (touched.select(key).join(on(next_day).select(key, "start_dt", shown.alias("_seen")), key, "left")
                 .where(F.col("start_dt").isNull() | (F.col("start_dt") < F.lit(next_day)))
                 .select(key, F.lit(next_day).alias("_day"), "_seen"))
    in_time = Window.partitionBy(key).orderBy("_day")
    sightings = versions.unionByName(late).unionByName(following).withColumn("_t", tracked("_seen"))
    changes = sightings.withColumn("_last", F.lag("_t").over(in_time)).where(~F.col("_t").eqNullSafe(F.col("_last")))
    drawn = changes.select(
        key, F.last("_seen", ignorenulls=True).over(in_time).alias("_v"), F.col("_day").alias("start_dt"),
        F.coalesce(F.date_sub(F.lead("_day").over(in_time), 1), F.lit(OPEN_END)).alias("end_dt"),
        F.when(F.col("_seen").isNull(), DELETED).otherwise(LIVE).alias("deleted_flg"))
    cols = history_columns(spec)
    return history.join(touched.select(key), key, "left_anti").select(*cols).unionByName(
        drawn.select(key, "_v.*", "start_dt", "end_dt", "deleted_flg").select(*cols))


def live_rows(history: DataFrame) -> DataFrame:
    """Open versions that are not tombstones."""
    return history.where((F.col("end_dt") == F.lit(OPEN_END)) & (F.col("deleted_flg") == LIVE))


def point_in_time_bounds(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """History with ``valid_from``: a key's earliest version counts from the beginning of time."""
    w = Window.partitionBy(spec.key)
    first = F.min("start_dt").over(w)
    return history.withColumn(
        "valid_from",
        F.when(F.col("start_dt") == first, F.lit(BEGINNING)).otherwise(F.col("start_dt")))

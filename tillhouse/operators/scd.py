"""History merges: SCD2 with late batches, SCD1, surrogate keys and version lookups.

SCD2 depends on arrival order: an unchanged row leaves no trace, so the effect of a batch
row depends on what earlier-arriving batches did to the same key. Keys are independent,
so the merge is a per-key fold over that key's batch rows in arrival order. It runs as one
``groupBy(key)`` with a JVM-side ``aggregate`` higher-order function over the key's events
(at most one per batch file) — one shuffle for any number of batches, no driver loop.

Fold rules for a batch row with batch time ``T`` (``prev`` is the version with the
greatest start <= T, ``next`` any version starting after T):

* no version yet: insert it;
* ``prev`` starts exactly at T: replace that version in place if attributes differ;
* no ``next`` and ``prev`` has equal attributes (null-safe): skip;
* otherwise insert a version starting at T.

Every version carries the file that created it and the file applied last among those that
inserted, replaced, closed or shortened it.

Versions of a key tile time: each ends one second before the next start, the last is open
(2261-12-31 23:59:59) and active. So closing the active version and shortening a late
version's predecessor both fall out of the sorted version list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import OPEN_END, SINCE_ALWAYS, ts_literal

START = "effective_start_date"
END = "effective_end_date"
ACTIVE = "flag_active"
CREATED = "created_file"
UPDATED = "updated_file"


def _null_safe_equal(a: Column, b: Column, names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & a[n].eqNullSafe(b[n])
    return cond


def _version(t: Column, f: Column, late: Column, created: Column, updated: Column, attrs: Column) -> Column:
    return F.struct(t.alias("s"), f.alias("f"), late.alias("late"), created.alias("created"), updated.alias("updated"),
                    attrs.alias("a"))


def scd2_fold(events: DataFrame, keys: Sequence[str], attributes: Sequence[str],
              tracked: Sequence[str], order: str = "_order", batch_time: str = "_t",
              source: str = "src_file", initial: DataFrame | None = None) -> DataFrame:
    """Fold batch rows into version lists, one output row per key.

    ``events`` holds one row per (batch, key) with the key columns, the attribute columns,
    a sortable arrival ``order`` column, the ``batch_time`` T and the ``source`` file.
    ``initial`` optionally holds the stored versions (key columns, attributes,
    ``effective_start_date``, ``source``, ``created_file``, ``updated_file``) of the keys to merge into.

    Returns key columns plus ``versions`` (array of struct s, f, late, created, updated, a) and ``log``
    (array of struct f, t, outcome, late, is_new) in arrival order.
    """
    keys = list(keys)
    attrs = list(attributes)
    ev = events.select(
        *keys,
        F.struct(
            F.col(order).alias("o"),
            F.col(batch_time).alias("t"),
            F.col(source).alias("f"),
            F.struct(*[F.col(a) for a in attrs]).alias("a"),
        ).alias("e"),
    )
    grouped = ev.groupBy(*keys).agg(F.array_sort(F.collect_list("e")).alias("evs"))

    version_type = ("array<struct<s:timestamp,f:string,late:boolean,created:string,updated:string,"
                    f"a:{_struct_ddl(events, attrs)}>>")
    if initial is not None:
        init = initial.select(
            *keys,
            _version(F.col(START), F.col(source), F.lit(False), F.col(CREATED), F.col(UPDATED),
                     F.struct(*[F.col(a) for a in attrs])).alias("v"),
        ).groupBy(*keys).agg(F.collect_list("v").alias("init_v"))
        grouped = grouped.join(init, keys, "left")
        start_versions = F.array_sort(F.coalesce(F.col("init_v"), F.array().cast(version_type)))
    else:
        start_versions = F.array().cast(version_type)

    log_type = "array<struct<f:string,t:timestamp,outcome:string,late:boolean,is_new:boolean>>"
    init_state = F.struct(start_versions.alias("v"), F.array().cast(log_type).alias("log"))

    def step(acc: Column, e: Column) -> Column:
        vs = acc["v"]
        t = e["t"]
        # Versions stay sorted by start. A row later than every start (the usual case)
        # only looks at the last version; only late rows scan the list.
        last = F.try_element_at(vs, F.lit(-1))
        in_order = last.isNull() | (t > last["s"])
        prev = F.when(in_order, last).otherwise(F.array_max(F.filter(vs, lambda v: v["s"] <= t)))
        has_next = F.when(in_order, F.lit(False)).otherwise(F.exists(vs, lambda v: v["s"] > t))
        same = _null_safe_equal(prev["a"], e["a"], tracked)
        is_new = F.size(vs) == 0
        outcome = (F.when(prev.isNull(), F.lit("insert"))
                   .when(prev["s"] == t, F.when(same, F.lit("skip")).otherwise(F.lit("replace")))
                   .when(~has_next & same, F.lit("skip"))
                   .otherwise(F.lit("insert")))
        def new_version(created: Column) -> Column:
            return _version(t, e["f"], has_next, created, e["f"], e["a"])

        inserted = new_version(e["f"])
        closed = last.withField("updated", e["f"])
        appended = F.when(last.isNull(), F.array(inserted)).otherwise(
            F.concat(F.slice(vs, F.lit(1), F.greatest(F.size(vs) - 1, F.lit(0))), F.array(closed, inserted)))
        shortened = F.transform(vs, lambda v: F.when(v["s"] == prev["s"], v.withField("updated", e["f"])).otherwise(v))
        vs2 = (F.when(outcome == "insert", F.when(in_order, appended)
                      .otherwise(F.array_sort(F.array_append(shortened, inserted))))
               .when(outcome == "replace",
                     F.transform(vs, lambda v: F.when(v["s"] == t, new_version(v["created"])).otherwise(v)))
               .otherwise(vs))
        entry = F.struct(e["f"].alias("f"), t.alias("t"), outcome.alias("outcome"),
                         has_next.alias("late"), is_new.alias("is_new"))
        return F.struct(vs2.alias("v"), F.array_append(acc["log"], entry).alias("log"))

    folded = grouped.select(*keys, F.aggregate("evs", init_state, step).alias("st"))
    return folded.select(*keys, F.col("st")["v"].alias("versions"), F.col("st")["log"].alias("log"))


def _struct_ddl(df: DataFrame, names: Sequence[str]) -> str:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return "struct<" + ",".join(f"{n}:{fields[n]}" for n in names) + ">"


def explode_versions(folded: DataFrame, keys: Sequence[str], attributes: Sequence[str],
                     source: str | None = "src_file") -> DataFrame:
    """One row per version with its validity interval and active flag."""
    keys = list(keys)
    open_end = ts_literal(OPEN_END)

    def bound(v: Column, i: Column) -> Column:
        n = F.size(F.col("versions"))
        nxt = F.col("versions")[i + 1]["s"]
        end = F.when(i + 1 < n, nxt - F.expr("INTERVAL 1 SECOND")).otherwise(open_end)
        return F.struct(v.alias("v"), end.alias("end"), F.when(i + 1 < n, F.lit("0")).otherwise(F.lit("1")).alias("flag"))

    rows = folded.select(*keys, F.explode(F.transform("versions", bound)).alias("x"))
    out = [*(F.col(k) for k in keys), *(F.col("x.v.a")[a].alias(a) for a in attributes),
           F.col("x.v.s").alias(START), F.col("x.end").alias(END), F.col("x.flag").alias(ACTIVE)]
    out += [F.col("x.v.created").alias(CREATED), F.col("x.v.updated").alias(UPDATED)]
    if source:
        out.append(F.col("x.v.f").alias(source))
    out.append(F.col("x.v.late").alias("_late"))
    return rows.select(*out)


def fold_log(folded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per applied batch row: file, batch time, outcome, late and new-key markers."""
    return folded.select(*keys, F.explode("log").alias("l")).select(
        *keys, F.col("l.f").alias("src_file"), F.col("l.t").alias("batch_time"),
        F.col("l.outcome").alias("outcome"), F.col("l.late").alias("late"), F.col("l.is_new").alias("is_new"))


def first_load_time(batch_ts: Column, is_first: Column) -> Column:
    """Batch time T of a row: 1900-01-01 for the dimension's first applied file."""
    return F.when(is_first, ts_literal(SINCE_ALWAYS)).otherwise(batch_ts)


def surrogate_key(dimension: str, parts: Sequence[Column | str]) -> Column:
    """Stable string key: sha2 of the dimension name and length-prefixed key values.

    Deterministic, so reruns over the same input give the same key; a version keeps its
    key when replaced in place because its start is part of the hashed values.
    """
    pieces = [F.lit(dimension)]
    for p in parts:
        c = F.col(p) if isinstance(p, str) else p
        s = c.cast("string")
        pieces.append(F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit("~")))
    return F.sha2(F.concat_ws("|", *pieces), 256)


def scd1_fold(events: DataFrame, keys: Sequence[str], attributes: Sequence[str],
              order: str = "_order", source: str = "src_file", initial: DataFrame | None = None) -> DataFrame:
    """SCD1: each key keeps the attributes of its last-applied batch row, NULLs included, with the
    files that brought the key first and last.

    ``initial`` (stored rows, same columns) is overwritten where the batch has the key, except for
    its ``created_file``; keys absent from the batch are kept; nothing is deleted.
    """
    keys = list(keys)
    attrs = list(attributes)
    latest = events.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(a) for a in attrs]), F.col(order)).alias("_a"),
        F.min_by(source, order).alias(CREATED), F.max_by(source, order).alias(UPDATED))
    columns = [*keys, *attrs, CREATED, UPDATED]
    latest = latest.select(*keys, *[F.col("_a")[a].alias(a) for a in attrs], CREATED, UPDATED)
    if initial is None:
        return latest
    before = initial.select(*keys, F.col(CREATED).alias("_created"))
    merged = latest.join(before, keys, "left").withColumn(CREATED, F.coalesce("_created", CREATED)).select(columns)
    kept = initial.select(columns).join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(merged)


def current_versions(dim: DataFrame) -> DataFrame:
    """The active version of each key."""
    return dim.filter(F.col(ACTIVE) == "1")


def versions_as_of(dim: DataFrame, instant: Column) -> DataFrame:
    """The version of each key valid at ``instant`` (closed interval)."""
    return dim.filter((F.col(START) <= instant) & (instant <= F.col(END)))

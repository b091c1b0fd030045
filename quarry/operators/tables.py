"""General table operators: maintenance on immutable files, projections, filters, joins, unions.

Parquet files are immutable, so maintenance operators return the new table as a DataFrame; the
caller writes it to a new location (or a new partition) and swaps. Every operator is a single
declarative plan, so filters and column pruning still reach the scans underneath.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import name_key


# --- maintenance -----------------------------------------------------------------------------

def upsert(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str] | None = None) -> DataFrame:
    """Merge ``source`` into ``target``: rows with the same keys take the source's values, new keys are inserted.

    Only ``update_cols`` change when given, else every column the source has. A column that only the source has is
    added; one that it lacks keeps the target's values. Keys must be unique on both sides.
    """
    taken = [c for c in (update_cols or source.columns) if c not in keys]
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in taken], F.lit(True).alias("_hit"))
    j = target.join(s, keys, "full_outer")

    def merged(c: str) -> Column:
        old = F.col(c) if c in target.columns else F.lit(None)
        return F.when(F.col("_hit"), F.col(f"_s_{c}")).otherwise(old).alias(c) if c in taken else F.col(c)

    return j.select(*[merged(c) for c in [*target.columns, *[c for c in taken if c not in target.columns]]])


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Insert source rows whose keys the target lacks; existing rows are never updated."""
    fresh = source.join(target.select(*keys).distinct(), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def replace_where(target: DataFrame, source: DataFrame, condition: Column) -> DataFrame:
    """Target rows outside ``condition`` plus all source rows (a period reload)."""
    return target.where(~F.coalesce(condition, F.lit(False))).unionByName(source.select(*target.columns))


def update_where(df: DataFrame, condition: Column, assignments: dict) -> DataFrame:
    """Set columns to new values where ``condition`` holds; all other rows and columns stay."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


# --- projections and filters -------------------------------------------------------------------

def conform(df: DataFrame, mapping: dict, loaded_at: Column | None = None) -> DataFrame:
    """Rename and cast: ``mapping`` is {target: (source column or Column, type)}; adds a load
    time column when given."""
    cols = []
    for target, (src, typ) in mapping.items():
        c = F.col(src) if isinstance(src, str) else src
        cols.append(c.try_cast(typ).alias(target) if typ else c.alias(target))
    if loaded_at is not None:
        cols.append(loaded_at.alias("loaded_at"))
    return df.select(*cols)


def normalize_column_names(df: DataFrame, style: str = "snake") -> DataFrame:
    """Column names in snake case (accents dropped, runs of other characters to '_') or upper."""
    def snake(name: str) -> str:
        s = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
        s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
        return re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()

    fn = snake if style == "snake" else (lambda n: snake(n).upper())
    return df.toDF(*[fn(c) for c in df.columns])


def filter_valid_codes(df: DataFrame, col: str, pattern: str, placeholders: list[str] = (),
                       excluded_text: list[str] = ()) -> DataFrame:
    """Rows whose code matches the regular expression and is not a placeholder or excluded."""
    c = F.trim(F.col(col))
    cond = c.rlike(pattern) & ~F.upper(c).isin(*[p.upper() for p in placeholders])
    for t in excluded_text:
        cond = cond & ~F.lower(c).contains(t.lower())
    return df.where(F.coalesce(cond, F.lit(False)))


def filter_bounds(df: DataFrame, bounds: dict) -> DataFrame:
    """Keep rows with every bounded column inside [low, high] (None leaves a side open)."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        if lo is not None:
            cond = cond & (F.col(c) >= lo)
        if hi is not None:
            cond = cond & (F.col(c) <= hi)
    return df.where(cond)


def clean_nulls(df: DataFrame, to_null: list[str] = ("", "n/a", "N/A", "null", "None", "-"),
                fill: dict | None = None, required: list[str] = ()) -> DataFrame:
    """Placeholder strings become NULL, ``fill`` supplies defaults, rows missing a required
    column are dropped."""
    out = df.select(*[F.when(F.trim(F.col(f.name)).isin(*to_null), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
                      if f.dataType.typeName() == "string" else F.col(f.name) for f in df.schema.fields])
    if fill:
        out = out.fillna(fill)
    return out.dropna(subset=list(required)) if required else out


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Struct columns (nested too) become top-level columns named by their path."""
    def walk(prefix, dtype, path):
        if dtype.typeName() == "struct":
            out = []
            for f in dtype.fields:
                out += walk(f"{prefix}{sep}{f.name}" if prefix else f.name, f.dataType, path + [f.name])
            return out
        c = F.col(path[0])
        for p in path[1:]:
            c = c.getField(p)
        return [c.alias(prefix)]

    cols = []
    for f in df.schema.fields:
        cols += walk(f.name, f.dataType, [f.name])
    return df.select(*cols)


def explode_map(df: DataFrame, col: str, key_name: str = "key", value_name: str = "value") -> DataFrame:
    """One row per map entry, other columns kept."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(col).alias(key_name, value_name))


# --- joins ---------------------------------------------------------------------------------------

def star_join(fact: DataFrame, roles: list[tuple[DataFrame, dict, dict]]) -> DataFrame:
    """Add dimension columns to every fact row, NULL where a dimension has no match.

    A role is (dimension, {fact column: dimension column}, {new column: dimension column}), so that one dimension can
    serve in several roles. Keys must be unique in the dimension. Spark broadcasts a dimension only when its measured
    size is under the threshold; larger ones are shuffled, and hot keys split.
    """
    for dim, on, take in roles:
        keys = {f: f"_key_{i}" for i, f in enumerate(on)}
        side = dim.select(*[F.col(on[f]).alias(k) for f, k in keys.items()], *[F.col(c).alias(n) for n, c in take.items()])
        fact = fact.join(side, [fact[f] == side[k] for f, k in keys.items()], "left").drop(*keys.values())
    return fact


def with_own_key(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` no other row has; a placeholder that several rows share names none of them."""
    single = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n = 1")
    return df.join(single, key, "left_semi")


def keep_matching(df: DataFrame, allowed: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(allowed.select(*keys).distinct(), keys, "left_semi")


def find_orphans(df: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys match no parent row; a NULL key is an orphan."""
    return df.join(parent.select(*keys).where(reduce(lambda a, k: a & F.col(k).isNotNull(), keys, F.lit(True)))
                   .distinct(), keys, "left_anti")


def join_normalized(left: DataFrame, right: DataFrame, left_col: str, right_col: str, how: str = "left") -> DataFrame:
    """Equi-join on the name key of both sides (case, accents, spacing and punctuation ignored)."""
    return (left.withColumn("_nk", name_key(left_col))
            .join(right.withColumn("_nk", name_key(right_col)), "_nk", how).drop("_nk"))


def remap_keys(df: DataFrame, lookup: DataFrame, col: str, old: str = "old", new: str = "new") -> DataFrame:
    """Replace ``col`` by the lookup's new value where one exists."""
    m = lookup.select(F.col(old).alias(col), F.col(new).alias("_new")).dropDuplicates([col])
    return df.join(m, col, "left").withColumn(col, F.coalesce("_new", col)).drop("_new").select(*df.columns)


# --- unions, rankings, shares --------------------------------------------------------------------

def union_aligned(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; a column some frames lack is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    return union_aligned(frames).distinct()


def top_k(df: DataFrame, order: list[Column], k: int, by: list[str] | None = None) -> DataFrame:
    """The first k rows by ``order`` (per group when ``by`` is given). Without groups this is
    a distributed take-ordered (each task keeps its k best); with groups a rank window, whose
    groups must each fit one task."""
    if not by:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k).drop("_rk")


def share_of_total(df: DataFrame, keys: list[str], weight: str, name: str = "share") -> DataFrame:
    """weight / sum(weight) within ``keys``, 0 when the total is 0; the total is a grouped sum
    joined back, not a window over the group."""
    tot = df.groupBy(*keys).agg(F.sum(weight).alias("_tot"))
    return (df.join(tot, keys).withColumn(name, F.when(F.col("_tot") == 0, F.lit(0.0))
                                          .otherwise(F.col(weight).cast("double") / F.col("_tot")))
            .drop("_tot"))


def pivot_metrics(df: DataFrame, keys: list[str], metric: str, value: str, metrics: list[str]) -> DataFrame:
    """Long (keys, metric, value) to one column per listed metric (listing avoids a pass)."""
    return df.groupBy(*keys).pivot(metric, metrics).agg(F.first(value))


def dedup_normalized(df: DataFrame, keys: list[Column], order_by: list[str]) -> DataFrame:
    """One row per normalised key, the first by ``order_by``, plus how many rows shared it.
    A grouped min over a struct led by the order columns: combinable map-side."""
    named = df.select("*", *[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    kcols = [f"_k{i}" for i in range(len(keys))]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in df.columns if c not in order_by])
    g = named.groupBy(*kcols).agg(F.min(packed).alias("_w"), F.count(F.lit(1)).alias("n_records"))
    return g.select(*[F.col("_w").getField(c).alias(c) for c in df.columns], "n_records")


def distinct_dimension(df: DataFrame, cols: list[str], key: str = "key") -> DataFrame:
    """Distinct non-NULL combinations of ``cols`` with a stable hash key."""
    d = df.select(*cols).dropna().distinct()
    return d.withColumn(key, F.xxhash64(*cols))


def split_person_name(c: Column) -> dict:
    """'Surnames, Given' to its parts."""
    parts = F.split(c, ",", 2)
    return {"surnames": F.trim(F.get(parts, 0)), "given": F.trim(F.get(parts, 1))}

"""Rule-based audit of configuration inventories.

An inventory holds one JSON object per resource, tagged with a kind. Rules rest on facts: the resources of a kind that
meet a predicate, counted by distinct id. :func:`run_facts` gathers all facts of all runs in one pass over the inventory, so
any number of rules costs one scan, and a run without matching resources is still judged. A finding is
(rule, score, details) with score 1 for a failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_KEY = ["tenant", "run_id"]


def field(name: str, type_: str = "string") -> str:
    """SQL expression of a payload field; NULL where it is missing or of another type."""
    return f"try_variant_get(_v, '$.{name}', '{type_}')"


@dataclass(frozen=True)
class Fact:
    """Resources of ``kind`` that meet ``predicate``, counted by distinct ``ident`` and, if ``listed``, named.

    Both are SQL expressions over the payload ``_v`` (VARIANT) and the run's ``check_time``. The default ``ident`` is the same
    for all resources, so the count tells whether there are any."""
    name: str
    kind: str
    predicate: str = "true"
    ident: str = "'1'"
    listed: bool = False


def run_facts(inventory: DataFrame, facts: list[Fact]) -> DataFrame:
    """One row per (tenant, run_id) with ``check_time``, ``run_completed`` and the map ``facts`` of counts and sorted ids.

    Repeated rows count once, and payloads that are no JSON objects bear out no fact. Rows meet by resource id first, so the
    resources of a large run are spread over tasks until only counts and listed ids are left."""
    hit = "struct<fact:string,id:string>"
    hits = F.array().cast(f"array<{hit}>")
    for kind in sorted({f.kind for f in facts}):
        of_kind = [F.when(F.expr(f.predicate), F.struct(F.lit(f.name).alias("fact"), F.expr(f.ident).alias("id")))
                   for f in facts if f.kind == kind]
        hits = F.when(F.col("kind") == kind, F.array(*of_kind)).otherwise(hits)
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    run = [F.max("check_time").alias("check_time"), F.max("run_completed").alias("run_completed")]
    listed = [f.name for f in facts if f.listed]
    rows = inventory.select(*RUN_KEY, "check_time", "run_completed", "kind", F.try_parse_json("payload").alias("_v"))
    return (rows.select(*RUN_KEY, "check_time", "run_completed",
                        F.explode_outer(F.filter(F.when(is_object, hits), lambda h: h.isNotNull())).alias("_h"))
            .groupBy(*RUN_KEY, F.col("_h.fact").alias("fact"), F.col("_h.id").alias("id")).agg(*run)
            .groupBy(*RUN_KEY, "fact").agg(
                *run, F.count("id").alias("n"),
                F.sort_array(F.collect_list(F.when(F.col("fact").isin(*listed), F.col("id")))).alias("ids"))
            .groupBy(*RUN_KEY).agg(
                *run, F.map_from_entries(F.collect_list(
                    F.when(F.col("fact").isNotNull(), F.struct("fact", F.struct("n", "ids"))))).alias("facts")))


def count_of(fact: str) -> Column:
    """Distinct ids behind a fact of :func:`run_facts`."""
    return F.coalesce(F.try_element_at("facts", F.lit(fact))["n"], F.lit(0)).cast("bigint")


def ids_of(fact: str) -> Column:
    """Sorted ids behind a listed fact of :func:`run_facts`."""
    return F.coalesce(F.try_element_at("facts", F.lit(fact))["ids"], F.array().cast("array<string>"))


def finding(rule: str, failed: Column, **details: Column) -> Column:
    """Struct (rule, score, details) of one rule."""
    entries = [x for name, value in details.items() for x in (F.lit(name), value.cast("string"))]
    return F.struct(F.lit(rule).alias("rule"), failed.cast("int").alias("score"),
                    F.create_map(*entries).cast("map<string,string>").alias("details"))


def days_after_check(c: str) -> str:
    """SQL expression of the days from the check to the UTC date of epoch milliseconds, which may lie beyond all calendar dates."""
    return f"(floor({c} / 86400000) - unix_date(to_date(check_time)))"


def latest_completed(runs: DataFrame, number: int = 1) -> DataFrame:
    """The last ``number`` completed runs of each tenant by (check_time, run_id), ranked from 1 in ``age``.

    ``runs`` has one row a run, so the rows ordered together are as many as a tenant has runs."""
    newest = Window.partitionBy("tenant").orderBy(F.desc("check_time"), F.desc("run_id"))
    return runs.where("run_completed").withColumn("age", F.row_number().over(newest)).where(F.col("age") <= number)


@dataclass(frozen=True)
class SettingPolicy:
    name: str
    kind: str  # true_only, true_or_null, fail_true_or_null, fail_true, false_only, positive_int


def _policy_score(kind: str, v: Column) -> Column:
    if kind == "true_only":
        passed = F.coalesce(v == "true", F.lit(False))
    elif kind == "true_or_null":
        passed = v.isNull() | (v == "true")
    elif kind == "fail_true_or_null":
        passed = ~(v.isNull() | (v == "true"))
    elif kind == "fail_true":
        passed = F.coalesce(v != "true", F.lit(True))
    elif kind == "false_only":
        passed = F.coalesce(v == "false", F.lit(False))
    elif kind == "positive_int":
        passed = F.coalesce(v.rlike(r"^[0-9]+$") & (v.try_cast("bigint") > 0), F.lit(False))
    else:
        raise ValueError(kind)
    return F.when(passed, 0).otherwise(1)


def policy_fact(policy: SettingPolicy) -> Fact:
    """The lower-cased values that a run lists for the policy's setting."""
    return Fact(policy.name, "setting", f"{field('name')} = '{policy.name}'", f"lower({field('value')})", listed=True)


def policy_value(policy: SettingPolicy) -> Column:
    """The setting's value: the greatest if a run lists several, NULL if it lists none."""
    return F.array_max(ids_of(policy.name))


def policy_score(policy: SettingPolicy) -> Column:
    return _policy_score(policy.kind, policy_value(policy))


@dataclass(frozen=True)
class ResourceRule:
    """A rule stated as data over one inventory kind.

    ``predicate`` is a SQL expression as in :class:`Fact`. ``check`` says how matching resources are judged:
    ``forbidden`` fails when any matches (offenders listed by ``id_path``), ``required`` fails when none matches,
    ``count_above`` fails when more than ``limit`` distinct ids match, ``count_at_least_passes`` fails when fewer than
    ``limit`` match.
    """
    rule: str
    kind: str
    check: str
    predicate: str = "true"
    id_path: str | None = None
    limit: int = 0

    def fact(self) -> Fact:
        return Fact(self.rule, self.kind, self.predicate, field(self.id_path) if self.id_path else "'1'", bool(self.id_path))

    def finding(self) -> Column:
        n = count_of(self.rule)
        failed = {"forbidden": n > 0, "required": n == 0, "count_above": n > self.limit,
                  "count_at_least_passes": n < self.limit}[self.check]
        return finding(self.rule, failed, count=n, offenders=F.array_join(ids_of(self.rule), ","))

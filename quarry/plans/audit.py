"""Configuration audit jobs over ``inventory``: rule findings, reports, alerts and statistics."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import audit as A
from quarry.operators.nested import leaves, structure_problems
from quarry.operators.periods import join_periods
from quarry.session import path_exists, scratch_path
from quarry.sources.tables import read_table, stored
from quarry.functions.dates import epoch_micros, from_epoch_micros, ntz

SUPPORTED_RUNTIMES = ["15.4.x-scala2.12", "14.3.x-scala2.12", "13.3.x-scala2.12"]

# Workspace setting policies: name and how its value is judged.
SETTING_POLICIES = [
    A.SettingPolicy("enableIpAccessLists", "true_only"),
    A.SettingPolicy("enableVerboseAuditLogs", "true_only"),
    A.SettingPolicy("enforceUserIsolation", "true_only"),
    A.SettingPolicy("enableTokensConfig", "true_or_null"),
    A.SettingPolicy("enableJobViewAcls", "true_or_null"),
    A.SettingPolicy("storeInteractiveNotebookResultsInCustomerAccount", "true_or_null"),
    A.SettingPolicy("enableResultsDownloading", "fail_true_or_null"),
    A.SettingPolicy("enableExportNotebook", "fail_true_or_null"),
    A.SettingPolicy("enableDbfsFileBrowser", "fail_true"),
    A.SettingPolicy("enableWebTerminal", "fail_true"),
    A.SettingPolicy("enableDeprecatedGlobalInitScripts", "false_only"),
    A.SettingPolicy("maxTokenLifetimeDays", "positive_int"),
]

# Further rules stated as data: kind, how matches are judged, the predicate on the payload.
RESOURCE_RULES = [
    A.ResourceRule("cluster_autotermination_off", "cluster", "forbidden",
                   "try_variant_get(_v, '$.autotermination_minutes', 'int') = 0", "cluster_id"),
    A.ResourceRule("cluster_init_scripts", "cluster", "forbidden",
                   "size(try_variant_get(_v, '$.init_scripts', 'array<variant>')) > 0", "cluster_id"),
    A.ResourceRule("cluster_no_log_delivery", "cluster", "forbidden",
                   "variant_get(_v, '$.cluster_log_conf', 'variant') is null "
                   "or is_variant_null(variant_get(_v, '$.cluster_log_conf', 'variant'))", "cluster_id"),
    A.ResourceRule("cluster_no_tags", "cluster", "forbidden",
                   "coalesce(size(map_keys(try_variant_get(_v, '$.custom_tags', 'map<string,string>'))), 0) = 0",
                   "cluster_id"),
    A.ResourceRule("cluster_weak_access_mode", "cluster", "forbidden",
                   "try_variant_get(_v, '$.data_security_mode', 'string') in ('NONE', 'LEGACY_PASSTHROUGH')",
                   "cluster_id"),
    A.ResourceRule("sharing_token_never_expires", "metastore", "forbidden",
                   "try_variant_get(_v, '$.delta_sharing_recipient_token_lifetime_in_seconds', 'bigint') = 0",
                   "metastore_id"),
    A.ResourceRule("secret_scopes_in_use", "secret_scope", "count_at_least_passes", "true", "name", 1),
    A.ResourceRule("failed_job_runs", "job_run", "forbidden",
                   "try_variant_get(_v, '$.state', 'string') = 'FAILED'", "run_id"),
    A.ResourceRule("tokens_long_lived", "token", "forbidden",
                   "cast(try_variant_get(_v, '$.expiry_time', 'bigint') as decimal(19, 0)) - try_variant_get(_v, '$.creation_time', 'bigint')"
                   " > 90 * 86400000L", "token_id"),
    A.ResourceRule("job_creators", "job", "count_above", "true", "creator_user_name", 10),
]

# Controls a tenant can only declare (no inventory shows them).
ATTESTED_CONTROLS = ["sso_enforced", "scim_provisioning", "backup_tested", "incident_plan", "key_rotation"]


@dataclass(frozen=True)
class RuleInfo:
    rule: str
    severity: str
    recommendation: str
    enabled: bool = True
    alert: bool = True
    platforms: tuple = ("all",)


def default_catalog() -> list[RuleInfo]:
    """A rule catalog with every rule enabled; callers pass their own."""
    base = [("ssh_keys", "high", "Remove SSH public keys from clusters"),
            ("metastore_assigned", "high", "Assign a metastore"),
            ("ip_access_lists", "medium", "Enable IP access lists"),
            ("admin_count", "medium", "Reduce the number of administrators"),
            ("tokens_no_expiry", "high", "Give every token an expiry"),
            ("tokens_expiring", "low", "Rotate tokens about to expire"),
            ("stale_clusters", "medium", "Restart long-running clusters"),
            ("unsupported_runtime", "high", "Upgrade clusters to a supported runtime"),
            ("unprotected_clusters", "high", "Protect clusters with network and catalog controls")]
    base += [(p.name, "medium", f"Set {p.name} as the policy requires") for p in SETTING_POLICIES]
    base += [(c, "low", f"Declare {c}") for c in ATTESTED_CONTROLS]
    base += [(r.rule, "medium", f"Resolve {r.rule.replace('_', ' ')}") for r in RESOURCE_RULES]
    return [RuleInfo(r, s, t) for r, s, t in base]


def _inventory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inventory")


def ssh_keys() -> A.Fact:
    """Clusters that hold SSH public keys."""
    return A.Fact("ssh_keys", "cluster", f"size({A.field('ssh_public_keys', 'array<string>')}) > 0", A.field("cluster_id"), True)


def stale_clusters(limit_days: int = 30) -> A.Fact:
    """Clusters last restarted more than ``limit_days`` before the check, or never."""
    t = A.field("last_restarted_time", "bigint")
    return A.Fact("stale_clusters", "cluster",
                  f"coalesce({t}, -1) = -1 or -{A.days_after_check(t)} > {int(limit_days)}",
                  A.field("cluster_id"), True)


def unsupported_runtime(supported: list[str]) -> A.Fact:
    """Clusters whose runtime version is unknown or not in ``supported``."""
    versions = ", ".join(f"'{v}'" for v in supported)
    return A.Fact("unsupported_runtime", "cluster", f"coalesce({A.field('spark_version')} not in ({versions}), true)",
                  A.field("cluster_id"), True)


METASTORES = A.Fact("metastores", "metastore")
IP_ACCESS_LISTS = A.Fact("ip_access_lists", "setting",
                         f"{A.field('name')} = 'enableIpAccessLists' and lower({A.field('value')}) = 'true'")
ACTIVE_ADMINS = A.Fact("active_admins", "admin", f"coalesce({A.field('active', 'boolean')}, true)", A.field("user_name"))
EXPOSED_CLUSTERS = A.Fact("exposed_clusters", "cluster", f"{A.field('data_security_mode')} in ('NONE', 'LEGACY_PASSTHROUGH')")


def token_facts(window_days: int = 7) -> list[A.Fact]:
    """Tokens that never expire, and those that expire within ``window_days`` of the check."""
    t = A.field("expiry_time", "bigint")
    return [A.Fact("tokens_no_expiry", "token", f"coalesce({t}, -1) = -1", A.field("token_id")),
            A.Fact("tokens_expiring", "token", f"{t} <> -1 and {A.days_after_check(t)} between 0 and {int(window_days)}", A.field("token_id"))]


def _offenders(inventory: DataFrame, fact: A.Fact) -> DataFrame:
    ids = A.ids_of(fact.name)
    return A.run_facts(inventory, [fact]).select(*A.RUN_KEY, (F.size(ids) > 0).cast("int").alias("score"), ids.alias("offenders"))


def audit_cluster_ssh_keys(spark: SparkSession, root: str) -> DataFrame:
    return _offenders(_inventory(spark, root), ssh_keys())


def audit_stale_clusters(spark: SparkSession, root: str, limit_days: int = 30) -> DataFrame:
    return _offenders(_inventory(spark, root), stale_clusters(limit_days))


def audit_unsupported_runtime(spark: SparkSession, root: str) -> DataFrame:
    return _offenders(_inventory(spark, root), unsupported_runtime(SUPPORTED_RUNTIMES))


def _required_findings() -> list[Column]:
    return [A.finding("metastore_assigned", A.count_of(METASTORES.name) == 0),
            A.finding("ip_access_lists", A.count_of(IP_ACCESS_LISTS.name) == 0)]


def audit_required_controls(spark: SparkSession, root: str) -> DataFrame:
    facts = A.run_facts(_inventory(spark, root), [METASTORES, IP_ACCESS_LISTS])
    return facts.select(*A.RUN_KEY, F.inline(F.array(*_required_findings()))).drop("details")


def token_exposure_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each tenant's access tokens were valid while its IP access lists were off, as completed runs found them."""
    inventory = _inventory(spark, root).where("run_completed")
    runs = A.run_facts(inventory, [IP_ACCESS_LISTS]).select("tenant", "run_id", epoch_micros("check_time").alias("at"), (A.count_of(IP_ACCESS_LISTS.name) == 0).alias("off"))
    # A tenant has as many rows as it had runs. Runs that follow each other in one state are one period.
    by_time = "over (partition by tenant order by at, run_id)"
    turns = runs.withColumn("before", F.expr(f"lag(off) {by_time}")).where("before is null or before <> off")
    periods = turns.withColumn("off_until", F.expr(f"lead(at) {by_time}")).where("off").select("tenant", F.col("at").alias("off_from"), "off_until")
    payload = F.try_parse_json("payload")
    millis = lambda name: F.try_variant_get("_v", f"$.{name}", "bigint")
    tokens = inventory.where("kind = 'token'").select("tenant", payload.alias("_v")).select(
        "tenant", F.try_variant_get("_v", "$.token_id", "string").alias("token_id"), (millis("creation_time") * 1000).alias("valid_from"),
        F.when(millis("expiry_time") != -1, millis("expiry_time") * 1000).alias("valid_until")).distinct().where("token_id is not null")
    met = join_periods(periods, tokens, ["tenant"], ("off_from", "off_until"), ("valid_from", "valid_until"))
    return met.select("tenant", "token_id", from_epoch_micros("overlap_start").alias("exposed_from"), from_epoch_micros("overlap_end").alias("exposed_to"))


#: The payload field that names a resource of each kind.
RESOURCE_NAMES = {"cluster": "cluster_name", "token": "token_id", "admin": "user_name", "metastore": "metastore_id", "job": "job_id", "setting": "name", "secret_scope": "name"}


def inventory_config_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in each tenant's configuration between its last two completed runs, down to single nested values."""
    inventory = _inventory(spark, root)
    runs = A.latest_completed(inventory.groupBy(*A.RUN_KEY).agg(F.max("check_time").alias("check_time"), F.max("run_completed").alias("run_completed")), 2)
    both = runs.groupBy("tenant").agg(F.count("*").alias("n")).where("n = 2")
    rows = inventory.join(runs.join(both, "tenant", "left_semi").select(*A.RUN_KEY, "age"), A.RUN_KEY)
    name = F.lit(None).cast("string")
    for kind, field in RESOURCE_NAMES.items():
        name = F.when(F.col("kind") == kind, F.try_variant_get("_v", f"$.{field}", "string")).otherwise(name)
    resource = ["tenant", "kind", "resource"]
    in_run = [F.bool_or(F.col("age") == 1).alias("latest"), F.bool_or(F.col("age") == 2).alias("previous")]
    payloads = rows.select("tenant", "kind", "payload", "age", F.try_parse_json("payload").alias("_v")).where(F.schema_of_variant("_v").startswith("OBJECT"))
    payloads = stored(payloads.withColumn("resource", name).where("resource is not null").groupBy(*resource, "payload").agg(*in_run), "payloads")
    # Most resources have not changed at all, and need not be taken apart.
    changed = payloads.join(payloads.where("latest <> previous").select(*resource).distinct(), resource, "left_semi")
    values = leaves(changed.select(*resource, "latest", "previous", F.parse_json("payload").alias("_v")), "_v")
    seen = values.groupBy(*resource, "path", "value").agg(F.bool_or("latest").alias("latest"), F.bool_or("previous").alias("previous"))
    return seen.where("latest <> previous").select(*resource, "path", "value", F.when(F.col("latest"), "added").otherwise("removed").alias("change"))


#: What the cluster rules expect of a payload.
CLUSTER_STRUCTURE = {
    "cluster_id": "string", "cluster_name": "string", "spark_version": "string", "data_security_mode": "string", "creator_user_name": "string",
    "autotermination_minutes": "whole", "last_restarted_time": "whole", "ssh_public_keys": ["string"],
    "init_scripts": [{"workspace": {"destination": "string"}}], "custom_tags": {"*": "string"}, "cluster_log_conf": {"s3": {"destination": "string"}}}
CLUSTER_REQUIRED = ["cluster_id", "spark_version"]


def cluster_schema_gate(spark: SparkSession, root: str, stop: bool = False) -> DataFrame:
    """Where cluster payloads depart from the structure that the rules rely on. With ``stop``, a required field that is missing or
    of another type raises an error, so that the load that follows does not run."""
    rows = _inventory(spark, root).where("kind = 'cluster'").distinct().select("tenant", F.try_parse_json("payload").alias("_v"))
    problems = rows.where(F.schema_of_variant("_v").startswith("OBJECT")).select("tenant", F.explode(F.array_distinct(structure_problems(F.col("_v"), CLUSTER_STRUCTURE))).alias("p"))
    found = problems.groupBy("tenant", "p.path", "p.problem").agg(F.count("*").alias("n_payloads"))
    if stop:
        found = stored(found, "cluster-problems")
        broken = found.where(F.col("path").isin(CLUSTER_REQUIRED) & (F.col("problem") != "added")).select("path").distinct().collect()
        if broken:
            raise ValueError(f"required cluster fields are missing or of another type: {sorted(r['path'] for r in broken)}")
    return found


def audit_admin_count(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    n = A.count_of(ACTIVE_ADMINS.name)
    return A.run_facts(_inventory(spark, root), [ACTIVE_ADMINS]).select(
        *A.RUN_KEY, n.alias("admin_count"), (n > limit).cast("int").alias("score"))


def audit_token_expiry(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    never, soon = A.count_of("tokens_no_expiry"), A.count_of("tokens_expiring")
    return A.run_facts(_inventory(spark, root), token_facts(window_days)).select(
        *A.RUN_KEY, never.alias("n_no_expiry"), soon.alias("n_expiring"),
        (never > 0).cast("int").alias("score_no_expiry"), (soon > 0).cast("int").alias("score_expiring"))


def audit_settings_policy(spark: SparkSession, root: str) -> DataFrame:
    """Each policy judged on the value of its setting in every run."""
    facts = A.run_facts(_inventory(spark, root), [A.policy_fact(p) for p in SETTING_POLICIES])
    return facts.select(*A.RUN_KEY, F.inline(F.array(*[
        F.struct(F.lit(p.name).alias("setting"), A.policy_value(p).alias("value"), A.policy_score(p).alias("score"))
        for p in SETTING_POLICIES])))


def unprotected_clusters() -> Column:
    """Dependent rule: fails only when the run has clusters without user isolation and both protecting controls
    (IP access lists, metastore) are absent from it."""
    failed = ((A.count_of(EXPOSED_CLUSTERS.name) > 0) & (A.count_of(METASTORES.name) == 0)
              & (A.count_of(IP_ACCESS_LISTS.name) == 0))
    return A.finding("unprotected_clusters", failed)


def core_facts() -> list[A.Fact]:
    return [ssh_keys(), stale_clusters(), unsupported_runtime(SUPPORTED_RUNTIMES), METASTORES, IP_ACCESS_LISTS, ACTIVE_ADMINS,
            *token_facts(), *[A.policy_fact(p) for p in SETTING_POLICIES]]


def core_findings(admin_limit: int = 5) -> list[Column]:
    """Findings of the rules that reports and alerts cover, from :func:`core_facts`."""
    offenders = [A.finding(name, F.size(A.ids_of(name)) > 0, offenders=F.array_join(A.ids_of(name), ","))
                 for name in ("ssh_keys", "stale_clusters", "unsupported_runtime")]
    admins = A.count_of(ACTIVE_ADMINS.name)
    tokens = [A.finding(name, A.count_of(name) > 0, count=A.count_of(name)) for name in ("tokens_no_expiry", "tokens_expiring")]
    policies = [A.finding(p.name, A.policy_score(p), value=A.policy_value(p)) for p in SETTING_POLICIES]
    return [*offenders, *_required_findings(), A.finding("admin_count", admins > admin_limit, admin_count=admins),
            *tokens, *policies]


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """PASS or FAIL per rule for each tenant's latest completed run (catalog columns are joined
    by :func:`report_with_catalog`)."""
    runs = A.latest_completed(A.run_facts(_inventory(spark, root), core_facts()))
    return (runs.select(*A.RUN_KEY, "check_time", F.inline(F.array(*core_findings())))
            .select(*A.RUN_KEY, "check_time", "rule", F.when(F.col("score") == 1, "FAIL").otherwise("PASS").alias("status")))


def catalog_frame(spark: SparkSession, catalog: list[RuleInfo]) -> DataFrame:
    return spark.createDataFrame([(r.rule, r.severity, r.recommendation, r.enabled, r.alert, list(r.platforms))
                                  for r in catalog],
                                 "rule string, severity string, recommendation string, enabled boolean, "
                                 "alert boolean, platforms array<string>")


def report_with_catalog(spark: SparkSession, root: str, catalog: list[RuleInfo] | None = None) -> DataFrame:
    cat = catalog_frame(spark, catalog or default_catalog())
    return audit_report(spark, root).join(F.broadcast(cat.select("rule", "severity", "recommendation")), "rule", "left")


def alerts(facts: DataFrame) -> DataFrame:
    """Rules that fail in each tenant's latest completed run, marked new unless they failed in the completed run before."""
    scores = A.latest_completed(facts, 2).select(*A.RUN_KEY, "age", F.inline(F.array(*core_findings())))

    def at(age, column):
        return F.max(F.when(F.col("age") == age, F.col(column)))

    pairs = scores.groupBy("tenant", "rule").agg(at(1, "run_id").alias("run_id"), at(2, "run_id").alias("previous_run_id"),
                                                 at(1, "score").alias("_now"), at(2, "score").alias("_before"))
    return pairs.where("_now = 1").select("tenant", "rule", "run_id", "previous_run_id",
                                          F.coalesce(F.col("_before") == 0, F.lit(True)).alias("new_failure"))


def score_changes(findings: DataFrame) -> DataFrame:
    """Each finding of a completed run beside that of the tenant's completed run before it; others have none.

    Runs are few per tenant, so they are put in order alone; findings meet their predecessor by a join."""
    runs = findings.groupBy(*A.RUN_KEY).agg(F.max("check_time").alias("check_time"), F.max("run_completed").alias("run_completed"))
    before = F.lag("run_id").over(Window.partitionBy("tenant").orderBy("check_time", "run_id"))
    order = runs.where("run_completed").select(*A.RUN_KEY, before.alias("previous_run_id"))
    previous = findings.select("tenant", F.col("run_id").alias("previous_run_id"), "rule", F.col("score").alias("previous_score"))
    return (findings.join(order, A.RUN_KEY, "left").join(previous, ["tenant", "previous_run_id", "rule"], "left")
            .select(*A.RUN_KEY, "check_time", "run_completed", "rule", "score", "previous_run_id", "previous_score",
                    (F.col("score") - F.col("previous_score")).alias("score_change")))


def append_findings(findings: DataFrame, history: str) -> None:
    """Append the findings of runs that the table at ``history`` does not hold yet."""
    spark = findings.sparkSession
    if path_exists(spark, history):
        findings = findings.join(spark.read.parquet(history).select(*A.RUN_KEY).distinct(), A.RUN_KEY, "left_anti")
    findings.write.mode("append").parquet(history)


def audit_run_findings_history(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Findings of all runs in one stored table, with each rule's change since the tenant's completed run before."""
    history = history or scratch_path(spark, "findings-history")
    facts = A.run_facts(_inventory(spark, root), core_facts())
    append_findings(facts.select(*A.RUN_KEY, "check_time", "run_completed", F.inline(F.array(*core_findings()))), history)
    return score_changes(spark.read.parquet(history))


def audit_alerts(spark: SparkSession, root: str, catalog: list[RuleInfo] | None = None,
                 outbox: str | None = None) -> DataFrame:
    """Failing rules of each tenant's latest completed run, flagged when new; the rows whose
    rule has alerting enabled in the catalog are appended to an alert outbox table."""
    rows = alerts(A.run_facts(_inventory(spark, root), core_facts()))
    stored = scratch_path(spark, "audit-alerts")
    rows.write.mode("overwrite").parquet(stored)
    result = spark.read.parquet(stored)
    send_alerts(result, catalog_frame(spark, catalog or default_catalog()), outbox or scratch_path(spark, "alert-outbox"))
    return result


def send_alerts(alert_rows: DataFrame, catalog: DataFrame, outbox: str, notify=None) -> int:
    """Append the alert-enabled rows to ``outbox`` (a table a notifier drains); ``notify``, when
    given, receives the number of alerts sent. The rows are never collected."""
    enabled = catalog.where(F.col("alert")).select("rule")
    rows = alert_rows.join(F.broadcast(enabled), "rule", "left_semi")
    rows.write.mode("append").parquet(outbox)
    n = alert_rows.sparkSession.read.parquet(outbox).count()
    if notify is not None and n:
        notify(n)
    return n


def undefined_run_jobs(inventory: DataFrame) -> DataFrame:
    """Jobs per run that ran without being defined in it. A job run without an id is one undefined job."""
    rows = (inventory.where(F.col("kind").isin("job", "job_run"))
            .select(*A.RUN_KEY, "kind", F.try_parse_json("payload").alias("_v"))
            .where(F.schema_of_variant("_v").startswith("OBJECT")))
    jobs = rows.groupBy(*A.RUN_KEY, F.expr(A.field("job_id", "bigint")).alias("job_id")).agg(
        F.max(F.col("kind") == "job").alias("defined"), F.max(F.col("kind") == "job_run").alias("ran"))
    return (jobs.where(F.col("ran") & (F.col("job_id").isNull() | ~F.col("defined")))
            .groupBy(*A.RUN_KEY).agg(F.count(F.lit(1)).alias("undefined_run_jobs")))


def inventory_stats(spark: SparkSession, root: str) -> DataFrame:
    """Resources, defined jobs and undefined jobs in each tenant's latest completed run."""
    inventory = _inventory(spark, root)
    counted = [("clusters", "cluster", A.field("cluster_id")), ("tokens", "token", A.field("token_id")),
               ("admins", "admin", A.field("user_name")), ("secret_scopes", "secret_scope", A.field("name")),
               ("settings", "setting", A.field("name")), ("defined_jobs", "job", A.field("job_id", "bigint"))]
    facts = [METASTORES] + [A.Fact(name, kind, ident=f"cast({ident} as string)") for name, kind, ident in counted]
    latest = A.latest_completed(A.run_facts(inventory, facts))
    return latest.join(undefined_run_jobs(inventory), A.RUN_KEY, "left").select(
        *A.RUN_KEY, *[A.count_of(name).alias(name) for name, _, _ in counted[:-1]],
        (A.count_of(METASTORES.name) > 0).alias("has_metastore"), A.count_of("defined_jobs").alias("defined_jobs"),
        F.coalesce("undefined_run_jobs", F.lit(0)).cast("bigint").alias("undefined_run_jobs"))


def audit_dependent_rule(spark: SparkSession, root: str) -> DataFrame:
    facts = A.run_facts(_inventory(spark, root), [METASTORES, IP_ACCESS_LISTS, EXPOSED_CLUSTERS])
    return facts.select(*A.RUN_KEY, F.inline(F.array(unprotected_clusters()))).drop("details")


def attested(all_runs: DataFrame, declarations: DataFrame, controls: list[str]) -> DataFrame:
    """Per tenant and run, each declared-only control fails unless the tenant declared it true."""
    wanted = all_runs.select(*A.RUN_KEY, F.explode(F.array(*[F.lit(c) for c in controls])).alias("rule"))
    j = wanted.join(declarations.select("tenant", F.col("control").alias("rule"), "declared"), ["tenant", "rule"], "left")
    return j.select(*A.RUN_KEY, "rule", F.when(F.coalesce(F.col("declared"), F.lit(False)), 0).otherwise(1).alias("score"))


def audit_attested_controls(spark: SparkSession, root: str, declarations: DataFrame | None = None) -> DataFrame:
    all_runs = _inventory(spark, root).select(*A.RUN_KEY).distinct()
    if declarations is None:
        declarations = spark.createDataFrame([], "tenant string, control string, declared boolean")
    return attested(all_runs, declarations, ATTESTED_CONTROLS)


def run_audit(spark: SparkSession, root: str, findings_path: str, audit_run_id: int, run_time: dt.datetime,
              catalog: list[RuleInfo] | None = None, tenant_platforms: DataFrame | None = None) -> DataFrame:
    """Evaluate every enabled rule that applies to each tenant's platform and append the
    findings (audit run id, time, details map) to the findings table."""
    facts = A.run_facts(_inventory(spark, root), [*core_facts(), EXPOSED_CLUSTERS, *[r.fact() for r in RESOURCE_RULES]])
    findings = [*core_findings(), unprotected_clusters(), *[r.finding() for r in RESOURCE_RULES]]
    declared = audit_attested_controls(spark, root).withColumn("details", F.create_map().cast("map<string,string>"))
    everything = facts.select(*A.RUN_KEY, F.inline(F.array(*findings))).unionByName(declared)
    cat = catalog_frame(spark, catalog or default_catalog()).where(F.col("enabled"))
    applies = everything.join(F.broadcast(cat.select("rule", "platforms")), "rule")
    everywhere = F.array_contains("platforms", F.lit("all"))
    if tenant_platforms is None:
        applies = applies.where(everywhere)
    else:
        applies = applies.join(tenant_platforms, "tenant").where(everywhere | F.array_contains("platforms", F.col("platform")))
    out = applies.select(F.lit(audit_run_id).cast("bigint").alias("audit_run_id"),
                         ntz(run_time).alias("audit_time"),
                         "tenant", "run_id", "rule", F.col("score").cast("int"), "details")
    out.write.mode("append").parquet(findings_path)
    return spark.read.parquet(findings_path).where(F.col("audit_run_id") == audit_run_id)


def audit_resource_rules(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the data-stated resource rules for every tenant and run."""
    facts = A.run_facts(_inventory(spark, root), [r.fact() for r in RESOURCE_RULES])
    return facts.select(*A.RUN_KEY, F.inline(F.array(*[r.finding() for r in RESOURCE_RULES])))


def audit_run(spark: SparkSession, root: str) -> DataFrame:
    return run_audit(spark, root, scratch_path(spark, "audit-findings"), 1, dt.datetime(2025, 1, 1))


_VALID = """with o as (select distinct * from inventory where json_valid(payload) and json_type(payload) = 'OBJECT'),
r as (select tenant, run_id, max(check_time) as check_time from inventory group by all)"""


def _offender_sql(where: str) -> str:
    return _VALID + f""",
off as (select tenant, run_id, list_sort(list_distinct(list(json_extract_string(payload, '$.cluster_id')))) as offenders
        from o where kind = 'cluster' and json_extract_string(payload, '$.cluster_id') is not null and ({where})
        group by all)
select r.tenant, r.run_id, cast(case when len(coalesce(off.offenders, [])) > 0 then 1 else 0 end as int) as score,
       coalesce(off.offenders, []::varchar[]) as offenders
from r left join off using (tenant, run_id)
"""


AUDIT_CLUSTER_SSH_KEYS_SQL = _offender_sql(
    "json_type(payload, '$.ssh_public_keys') = 'ARRAY' and json_array_length(payload, '$.ssh_public_keys') > 0")

AUDIT_UNSUPPORTED_RUNTIME_SQL = _offender_sql(
    "coalesce(json_extract_string(payload, '$.spark_version') not in "
    "('15.4.x-scala2.12', '14.3.x-scala2.12', '13.3.x-scala2.12'), true)")

AUDIT_STALE_CLUSTERS_SQL = _offender_sql(
    "coalesce(try_cast(json_extract(payload, '$.last_restarted_time') as bigint), -1) = -1 or "
    "date_diff('day', cast(make_timestamp(try_cast(json_extract(payload, '$.last_restarted_time') as bigint) * 1000) as date), "
    "cast(o.check_time as date)) > 30")

AUDIT_ADMIN_COUNT_SQL = _VALID + """,
a as (select tenant, run_id, count(distinct json_extract_string(payload, '$.user_name')) as n from o
      where kind = 'admin' and coalesce(json_extract(payload, '$.active')::varchar <> 'false', true) group by all)
select r.tenant, r.run_id, cast(coalesce(a.n, 0) as bigint) as admin_count,
       cast(case when coalesce(a.n, 0) > 5 then 1 else 0 end as int) as score
from r left join a using (tenant, run_id)
"""

AUDIT_TOKEN_EXPIRY_SQL = _VALID + """,
t as (select tenant, run_id, json_extract_string(payload, '$.token_id') as token_id,
             try_cast(json_extract(payload, '$.expiry_time') as bigint) as e, cast(check_time as date) as d
      from o where kind = 'token'),
n as (select tenant, run_id,
        count(distinct case when e is null or e = -1 then token_id end) as n_no_expiry,
        count(distinct case when e is not null and e <> -1
              and date_diff('day', d, cast(make_timestamp(e * 1000) as date)) between 0 and 7 then token_id end) as n_expiring
      from t group by all)
select r.tenant, r.run_id, cast(coalesce(n_no_expiry, 0) as bigint) as n_no_expiry,
       cast(coalesce(n_expiring, 0) as bigint) as n_expiring,
       cast(case when coalesce(n_no_expiry, 0) > 0 then 1 else 0 end as int) as score_no_expiry,
       cast(case when coalesce(n_expiring, 0) > 0 then 1 else 0 end as int) as score_expiring
from r left join n using (tenant, run_id)
"""

AUDIT_REQUIRED_CONTROLS_SQL = _VALID + """,
m as (select distinct tenant, run_id from o where kind = 'metastore'),
i as (select distinct tenant, run_id from o where kind = 'setting'
      and json_extract_string(payload, '$.name') = 'enableIpAccessLists'
      and lower(json_extract_string(payload, '$.value')) = 'true')
select r.tenant, r.run_id, 'metastore_assigned' as rule,
       cast(case when m.tenant is null then 1 else 0 end as int) as score
from r left join m using (tenant, run_id)
union all
select r.tenant, r.run_id, 'ip_access_lists', cast(case when i.tenant is null then 1 else 0 end as int)
from r left join i using (tenant, run_id)
"""


AUDIT_RESOURCE_RULES_AUTOTERMINATION_SQL = """
with o as (select distinct * from inventory where json_valid(payload) and json_type(payload) = 'OBJECT'),
r as (select distinct tenant, run_id from inventory),
c as (select tenant, run_id, count(distinct json_extract_string(payload, '$.cluster_id')) as n from o
      where kind = 'cluster' and try_cast(json_extract(payload, '$.autotermination_minutes') as int) = 0 group by all)
select r.tenant, r.run_id, cast(coalesce(c.n, 0) > 0 as int) as score, coalesce(c.n, 0) as n
from r left join c using (tenant, run_id)
"""

AUDIT_SETTINGS_POLICY_SQL = _VALID + """,
p(setting, passes) as (values
  ('enableIpAccessLists', 'true'), ('enableVerboseAuditLogs', 'true'), ('enforceUserIsolation', 'true'),
  ('enableTokensConfig', 'true null'), ('enableJobViewAcls', 'true null'),
  ('storeInteractiveNotebookResultsInCustomerAccount', 'true null'),
  ('enableResultsDownloading', 'other'), ('enableExportNotebook', 'other'),
  ('enableDbfsFileBrowser', 'other null'), ('enableWebTerminal', 'other null'),
  ('enableDeprecatedGlobalInitScripts', 'false'), ('maxTokenLifetimeDays', 'positive')),
s as (select tenant, run_id, json_extract_string(payload, '$.name') as setting,
             max(lower(json_extract_string(payload, '$.value'))) as value
      from o where kind = 'setting' group by all),
j as (select r.tenant, r.run_id, p.setting, s.value, p.passes
      from r cross join p left join s on s.tenant = r.tenant and s.run_id = r.run_id and s.setting = p.setting)
select tenant, run_id, setting, value, cast(case
    when value is null then not contains(passes, 'null')
    when passes = 'false' then value <> 'false'
    when passes = 'positive' then not coalesce(regexp_full_match(value, '[0-9]+') and try_cast(value as bigint) > 0, false)
    when contains(passes, 'other') then value = 'true'
    else value <> 'true' end as int) as score
from j
"""

_SCORES = "select tenant, run_id, rule, score from (" + " union all ".join([
    f"(select tenant, run_id, 'ssh_keys' as rule, score from ({AUDIT_CLUSTER_SSH_KEYS_SQL}))",
    f"(select tenant, run_id, 'stale_clusters', score from ({AUDIT_STALE_CLUSTERS_SQL}))",
    f"(select tenant, run_id, 'unsupported_runtime', score from ({AUDIT_UNSUPPORTED_RUNTIME_SQL}))",
    f"(select tenant, run_id, rule, score from ({AUDIT_REQUIRED_CONTROLS_SQL}))",
    f"(select tenant, run_id, 'admin_count', score from ({AUDIT_ADMIN_COUNT_SQL}))",
    f"(select tenant, run_id, 'tokens_no_expiry', score_no_expiry from ({AUDIT_TOKEN_EXPIRY_SQL}))",
    f"(select tenant, run_id, 'tokens_expiring', score_expiring from ({AUDIT_TOKEN_EXPIRY_SQL}))",
    f"(select tenant, run_id, setting, score from ({AUDIT_SETTINGS_POLICY_SQL}))"]) + ")"

_COMPLETED = """c as (select *, row_number() over (partition by tenant order by check_time desc, run_id desc) as age
  from (select tenant, run_id, max(check_time) as check_time from inventory where run_completed group by all))"""

AUDIT_REPORT_SQL = f"""with {_COMPLETED}
select c.tenant, c.run_id, c.check_time, s.rule, case when s.score = 1 then 'FAIL' else 'PASS' end as status
from c join ({_SCORES}) s using (tenant, run_id) where c.age = 1
"""

AUDIT_ALERTS_SQL = f"""with {_COMPLETED}, s as ({_SCORES})
select n.tenant, s.rule, n.run_id, b.run_id as previous_run_id, b.run_id is null or t.score = 0 as new_failure
from c n join s on s.tenant = n.tenant and s.run_id = n.run_id and s.score = 1
left join c b on b.tenant = n.tenant and b.age = 2
left join s t on t.tenant = b.tenant and t.run_id = b.run_id and t.rule = s.rule
where n.age = 1
"""

INVENTORY_STATS_SQL = f"""with {_COMPLETED},
o as (select kind, tenant, run_id, json_extract_string(payload, '$.name') as name, json_extract_string(payload, '$.job_id') as job,
        json_extract_string(payload, '$.cluster_id') as cluster, json_extract_string(payload, '$.token_id') as token,
        json_extract_string(payload, '$.user_name') as user_name
      from inventory where json_valid(payload) and json_type(payload) = 'OBJECT')
select c.tenant, c.run_id, count(distinct case when kind = 'cluster' then cluster end) as clusters,
  count(distinct case when kind = 'token' then token end) as tokens,
  count(distinct case when kind = 'admin' then user_name end) as admins,
  count(distinct case when kind = 'secret_scope' then name end) as secret_scopes,
  count(distinct case when kind = 'setting' then name end) as settings,
  coalesce(bool_or(kind = 'metastore'), false) as has_metastore,
  count(distinct case when kind = 'job' then job end) as defined_jobs,
  count(distinct case when kind = 'job_run' and not exists (
    select 1 from o d where d.kind = 'job' and d.tenant = o.tenant and d.run_id = o.run_id and d.job = o.job)
    then coalesce(job, '') end) as undefined_run_jobs
from c left join o using (tenant, run_id) where c.age = 1 group by all
"""

AUDIT_DEPENDENT_RULE_SQL = _VALID + f""",
g as (select tenant, run_id, min(score) as both_failed from ({AUDIT_REQUIRED_CONTROLS_SQL}) group by all),
e as (select distinct tenant, run_id, 1 as exposed from o where kind = 'cluster'
      and json_extract_string(payload, '$.data_security_mode') in ('NONE', 'LEGACY_PASSTHROUGH'))
select tenant, run_id, 'unprotected_clusters' as rule, cast(coalesce(exposed, 0) * both_failed as int) as score
from g left join e using (tenant, run_id)
"""

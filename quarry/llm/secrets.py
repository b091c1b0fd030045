"""Find secrets in texts, and tell credentials of one owner from examples that many have copied.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.sources.tables import read_table

#: Kinds of findings in the order of ties: pattern, group of the secret itself, its fewest characters.
#: The last kind has no name or prefix to tell it; it counts only where lower case, upper case and digits meet.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "opaque": (r"[A-Za-z0-9+/_-]{20,}", 0, 20),
}
BASE = ("assign", "access", "hex")
#: Owners from which on a value is a copied example.
COPIED = 3


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind in order: (rank, i, gap, length, value), ``gap`` being the characters since the match before."""
    pattern, group, _ = KINDS[kind]
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    one = lambda x, i: F.struct(F.lit(list(KINDS).index(kind)).alias("rank"), i.alias("i"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("length"), x["value"].alias("value"))
    # The piece after the last match has none itself. A cheap look decides whether a text needs the pattern thrice.
    return F.when(text.rlike(pattern), F.filter(F.transform(found, one), lambda x: x["length"].isNotNull())).otherwise(
        F.expr("cast(array() as array<struct<rank:int,i:int,gap:int,length:int,value:string>>)"))


def _findings(matches: DataFrame) -> DataFrame:
    """Matches with their places in the text, without those that are too short or, if opaque, too plain or inside others."""
    kinds, least = (F.array(*map(F.lit, values)) for values in (KINDS, [k[2] for k in KINDS.values()]))
    placed = matches.withColumn("end", F.expr("sum(gap + length) over (partition by row, rank order by i rows unbounded preceding)").cast("int"))
    placed = placed.where(F.length("value") >= least[F.col("rank")]).select("*", (F.col("end") - F.col("length")).alias("start"), kinds[F.col("rank")].alias("kind"))
    opaque = F.col("kind") == "opaque"
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]")
    # The other findings around each one: the furthest end of those before it, the next start of those after it.
    around = placed.where(~opaque | mixed).withColumns({
        "reached": F.expr("max(if(kind <> 'opaque', end, null)) over (partition by row order by start, rank rows between unbounded preceding and 1 preceding)"),
        "next": F.expr("min(if(kind <> 'opaque', start, null)) over (partition by row order by start desc, rank desc rows between unbounded preceding and 1 preceding)")})
    inside = (F.coalesce("reached", F.lit(0)) > F.col("start")) | (F.coalesce("next", F.col("end")) < F.col("end"))
    return around.where(~opaque | ~inside)


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, and columns naming repository and owner).

    ``found``: findings by start and kind, each with its value's number of repositories and owners over all rows, and
    ``live``, whether fewer than COPIED owners have it. Opaque strings are kept only if live and outside the other
    findings; ``found`` is NULL where nothing is left. NULL texts are empty. A missing owner or repository counts as one of its own. Repeated rows add none.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.concat(*(_matches(text, k) for k in KINDS)).alias("matches"))
    read = stored(read.withColumn("row", F.monotonically_increasing_id()), "secrets")
    single = stored(_findings(read.select("row", "repository", "owner", F.explode("matches").alias("m")).select("row", "repository", "owner", "m.*")).select(
        "row", "repository", "owner", "start", "rank", "end", "kind", "value", F.xxhash64("value").alias("secret")), "findings")
    owners = single.groupBy("secret", "owner").agg(F.lit(1).alias("one")).groupBy("secret").agg(F.count("*").alias("owners"))
    repositories = single.groupBy("secret", "repository").agg(F.lit(1).alias("one")).groupBy("secret").agg(F.count("*").alias("repositories"))
    judged = single.join(owners, "secret").join(repositories, "secret").withColumn("live", F.col("owners") < COPIED).where("kind <> 'opaque' or live")
    judged = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "value", "owners", "repositories", "live"))).alias("found"))
    return read.select("row", "doc_id").join(judged, "row", "left").drop("row")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, places, and how many are live or copied."""
    found = F.coalesce("found", F.array())
    of = lambda *kinds: F.filter(found, lambda f: f["kind"].isin(*kinds))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))
    count = lambda spans: F.size(spans).cast("long")
    return find_secrets(read_table(spark, root, "documents")).select(
        "doc_id", *(count(of(k)).alias(f"n_{k}") for k in BASE), F.sha2(joined(of(*BASE)), 256).alias("base_sha256"), joined(found).alias("spans"),
        count(F.filter(found, lambda f: f["live"])).alias("n_live"), count(F.filter(found, lambda f: ~f["live"])).alias("n_copied"))

"""Secret scans over every historical version of a text, each distinct text scanned once.

Texts are addressed by the hash of their content.  A ledger folder remembers which rule versions
each blob has met and what they found, so a run scans only blobs and rule versions that are new,
however many paths and versions hold the same text.  Findings are joined back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstar.llm.text import read_table
from reelstar.session import run_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  Change ``version`` with the pattern: blobs are then scanned again.

    A match counts if the text of ``group`` has ``least`` characters or more.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS = Rule("access", 1, r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", 1, r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
_KEY = r"[A-Z0-9\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----"
#: What may stand between the lines of a key: white space, quote marks, and line breaks written as \n.
_BREAK = r"""(?:[\s>"',]|\\+[nrt])*+"""
#: A private key up to its END line; without one, its headers and all lines that look like base64.
PRIVATE_KEY = Rule("private_key", 2, (
    rf"-----BEGIN\x20{_KEY}(?:[^-]*+(?:-{{1,4}}+(?!-)[^-]*+)*+-----END\x20{_KEY}"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\n\\]*+)*+(?:(?:{_BREAK}[A-Za-z0-9+/=]{{16,}}+)++"
    rf"(?:{_BREAK}[A-Za-z0-9+/=]++(?:(?<==)|(?=[\x20\t\r\"',]*+(?:\n|\\|\z)))){{0,2}}+)?+)"))
RULES = (
    *BASE_RULES,
    PRIVATE_KEY,
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_password", 1, r"://[^\s/:@]+:[^\s/:@]+@"),
)

_ENTRY = "blob string, scanned array<string>, found array<struct<rule:string,gaps:array<int>,matches:array<int>,values:array<int>>>"


def _blob(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _found(rule: Rule) -> Column:
    """Lengths of a rule's matches and of the gaps before them; NULL if not due or without a match."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    lengths = lambda parts: F.transform(parts, lambda x: F.length(x))
    found = F.struct(F.lit(rule.id).alias("rule"), lengths(F.split(text, rule.pattern)).alias("gaps"),
                     lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("matches"),
                     lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("values"))
    return F.when(F.array_contains("due", rule.id) & text.rlike(rule.pattern), found)


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> None:
    """Scan the blobs of ``versions`` for those ``rules`` that they haven't met, and note both in ``ledger``.

    ``ledger`` is a folder that all executors share; it is made if it doesn't exist.  Each run adds
    its entries in one write, so a run that stops half way is simply scanned again.
    """
    spark = versions.sparkSession
    spark.range(0).select(F.from_json(F.lit("{}"), _ENTRY).alias("e")).select("e.*").write.mode("append").parquet(ledger)  # a new ledger can be read
    met = spark.read.schema(_ENTRY).parquet(ledger).select("blob", F.explode("scanned").alias("rule")).groupBy("blob").agg(
        F.collect_set("rule").alias("met"))
    blobs = versions.select(_blob(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text")).groupBy("blob").agg(
        F.any_value("text").alias("text"))
    every = F.array(*(F.lit(rule.id) for rule in rules))
    due = blobs.join(met, "blob", "left").withColumn("due", F.array_except(every, F.coalesce("met", F.array().cast("array<string>"))))
    entries = due.where(F.size("due") > 0).select(
        "blob", F.col("due").alias("scanned"), F.array_compact(F.array(*map(_found, rules))).alias("found"))
    entries.write.mode("append").parquet(ledger)


def ledger_findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of ``rules`` in all blobs: blob, kind, start and end, in characters, end exclusive."""
    known = F.create_map(*(F.lit(x) for rule in rules for x in (rule.id, rule.kind)))
    least = F.create_map(*(F.lit(x) for rule in rules for x in (rule.id, rule.least)))
    found = spark.read.schema(_ENTRY).parquet(ledger).select("blob", F.inline("found")).where(F.col("rule").isin([r.id for r in rules]))
    each = found.select("blob", "rule", F.posexplode(F.arrays_zip("gaps", "matches", "values")).alias("at", "m")).where("m.matches is not null")
    each = each.dropDuplicates(["blob", "rule", "at"])  # two runs at once may have scanned the same blob
    upto = F.sum(F.col("m.gaps") + F.col("m.matches")).over(Window.partitionBy("blob", "rule").orderBy("at"))
    return each.withColumn("end", upto).where(F.col("m.values") >= least[F.col("rule")]).select(
        "blob", known[F.col("rule")].alias("kind"), (F.col("end") - F.col("m.matches")).alias("start"), "end")


def scan_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: its findings (start, kind, end), by start, then in the order of ``rules``.

    Rows with equal texts have equal findings.  NULL and empty texts have none.  All other columns
    stay; one named ``secrets`` is replaced.
    """
    update_ledger(versions, ledger, rules, text)
    order = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("kind"))
    found = ledger_findings(versions.sparkSession, ledger, rules).groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct("start", order.alias("rank"), "kind", "end"))).alias("__found"))
    spans = F.transform(F.coalesce("__found", F.array().cast("array<struct<start:bigint,rank:bigint,kind:string,end:bigint>>")),
                        lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return (versions.withColumn("__blob", _blob(text)).join(found.withColumnRenamed("blob", "__blob"), "__blob", "left")
            .withColumn("secrets", spans).drop("__blob", "__found"))


def redact(scanned: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace the findings of ``scan_secrets`` by ``mask``; findings that overlap give one mask."""
    state = "named_struct('out', '', 'end', 0L)"
    step = f"""(a, s) -> if(s.start >= a.end,
        named_struct('out', a.out || substring(`{text}`, int(a.end) + 1, int(s.start - a.end)) || '{mask}', 'end', s.end),
        named_struct('out', a.out, 'end', greatest(a.end, s.end)))"""
    whole = f"aggregate(secrets, {state}, {step}, a -> a.out || substring(`{text}`, int(a.end) + 1))"
    return scanned.withColumn(text, F.when(F.size("secrets") > 0, F.expr(whole)).otherwise(F.col(text)))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts by base kind, and all spans as text with a digest of the base ones."""
    scanned = scan_secrets(read_table(spark, folder, "documents"), run_dir(spark, "secret-ledger"))
    of_kind = lambda rule: F.size(F.filter("secrets", lambda x: x["kind"] == rule.kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("secrets", lambda x: x["kind"].isin([r.kind for r in BASE_RULES]))
    return scanned.select("doc_id", *(of_kind(r).alias(f"n_{r.kind}") for r in BASE_RULES),
                          F.sha2(joined(base), 256).alias("base_sha256"), joined("secrets").alias("spans"))

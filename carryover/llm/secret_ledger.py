"""Secret scanning with an incremental ledger of blobs.

Every version of every file is addressed by the hash of its content.  The ledger
records which blob was scanned with which version of which rule, and what was found.
A run scans only pairs of blob and rule version that the ledger lacks, each blob once
however many paths or versions share it, and joins the findings back to all of them.

Everything is done with DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.llm.spans import with_matches
from carryover.session import path_exists

MIN_VALUE = 12

LEDGER = "blob string, rules array<string>, spans array<struct<rule:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """What to search for; a change of pattern or test needs a new version."""

    name: str
    pattern: str
    version: int = 1
    hint: str | None = None
    value_group: int | None = None  # this group must have MIN_VALUE characters

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


# In the order in which spans at one place are listed.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         value_group=1),
    Rule("access", r"AKIA[A-Z0-9]{14,}", hint="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
         hint="PRIVATE KEY"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hint="eyJ"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/@]{1,100}@", hint="://"),
)


def scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for ``blobs`` (blob, text, seen): findings of the rules not in ``seen``."""
    missing = F.filter(F.array(*[F.lit(r.key) for r in rules]), lambda key: ~F.array_contains(F.col("seen"), key))
    found = with_matches(blobs.withColumn("rules", missing).where(F.size("rules") > 0), "text",
                         {r.name: r.pattern for r in rules}, {r.name: r.hint for r in rules if r.hint})

    def spans(rule: Rule) -> Column:
        passed = F.col(rule.name)
        if rule.value_group is not None:
            passed = F.filter(passed, lambda s: F.length(
                F.regexp_extract(s["value"], rule.pattern, rule.value_group)) >= MIN_VALUE)
        passed = F.transform(passed, lambda s: F.struct(F.lit(rule.name).alias("rule"), s["start"].alias("start"),
                                                        s["end"].alias("end")))
        return F.when(F.array_contains("rules", rule.key), passed).otherwise(F.slice(passed, 1, 0))

    return found.select("blob", "rules", F.concat(*[spans(r) for r in rules]).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger in folder ``ledger`` up to date and return ``versions`` with their findings.

    ``versions`` has a column ``text`` and any others but ``blob`` and ``spans``, which
    are added: the content hash, and all findings of the current rules.  Null counts as
    an empty text.  Every row comes back, repeated ones too.
    """
    spark = versions.sparkSession
    addressed = versions.withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))
    blobs = addressed.groupBy("blob").agg(F.any_value(F.coalesce("text", F.lit(""))).alias("text"))
    nothing = F.array().cast("array<string>")
    if path_exists(spark, ledger):
        known = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(
            F.flatten(F.collect_list("rules")).alias("seen"))
        blobs = blobs.join(known, "blob", "left").withColumn("seen", F.coalesce("seen", nothing))
    else:
        blobs = blobs.withColumn("seen", nothing)
    scan(blobs, rules).write.mode("append").parquet(ledger)
    current = {r.name: r.key for r in rules}
    is_current = F.create_map(*[F.lit(x) for pair in current.items() for x in pair])
    findings = (spark.read.schema(LEDGER).parquet(ledger).where(F.size("spans") > 0)
                .select("blob", F.filter("spans", lambda s: F.array_contains(
                    F.col("rules"), F.coalesce(F.element_at(is_current, s["rule"]), F.lit("")))).alias("spans"))
                .groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    return addressed.join(findings, "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast("array<struct<rule:string,start:int,end:int>>")))

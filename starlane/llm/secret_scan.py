"""Secret scans over an incremental ledger of text contents.

Each version of a text is known by the SHA-256 of its content. The ledger
records which rule versions have scanned which content, so a run reads only
pairs that it has not seen, and findings reach every document by joining on
the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.session import scratch_folder


@dataclass(frozen=True)
class SecretRule:
    """One kind of secret: matches whose ``group`` has at least ``shortest`` characters.

    ``hints`` are lower-case strings of which every match holds one (in any
    case); texts without them are not searched.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    hints: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


ASSIGNED = SecretRule(
    "assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
    group=2, shortest=8, hints=("password", "passwd", "secret", "token", "apikey", "api_key"))
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]+", shortest=16, hints=("akia",))
HEX_RUN = SecretRule("hex", r"[0-9a-f]{32,}")
# Up to the matching END line, whatever stands between; without one, header fields and the characters of a key body.
# Line breaks may be written as backslash and letter.
PRIVATE_KEY = SecretRule(
    "private_key", r"-----BEGIN (?P<of>[A-Z0-9 ]*)PRIVATE KEY(?P<block>(?: BLOCK)?)-----(?:"
    r"(?:(?!-----BEGIN )[\s\S])*?-----END (?P=of)PRIVATE KEY(?P=block)-----"
    r"|(?:(?:\s|\\+[nr])+(?:Proc-Type|DEK-Info|Version|Comment): ?[^\r\n\\]*)*[A-Za-z0-9+/=\s\\]+)",
    hints=("private key",))
WEB_TOKEN = SecretRule("web_token", r"\beyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]+", hints=("eyj",))
URL_LOGIN = SecretRule("url_login", r"\b[a-z][a-z0-9+.-]*://[^\s/:@]+:[^\s/@]+@", hints=("://",))
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_RUN)
RULES = (*BASE_RULES, PRIVATE_KEY, WEB_TOKEN, URL_LOGIN)

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<start:int,place:int,end:int,kind:string>>"


def find_spans(text: str, rules: tuple[SecretRule, ...]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each match, in code points; leftmost and non-overlapping within a kind."""
    lowered = text.lower()
    return [(rule.kind, m.start(), m.end())
            for rule in rules if not rule.hints or any(h in lowered for h in rule.hints)
            for m in re.finditer(rule.pattern, text)
            if m.end(rule.group) - m.start(rule.group) >= rule.shortest]


def content_key(text: Column) -> Column:
    """SHA-256 of a text as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def read_ledger(documents: DataFrame, ledger: str) -> DataFrame | None:
    try:
        return documents.sparkSession.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_new_contents(documents: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> None:
    """Scan each distinct ``text`` with the rule versions that have not seen it, and add to the ledger."""
    versions = {rule.version: rule for rule in rules}
    places = {rule.kind: i for i, rule in enumerate(rules)}
    wanted = F.array(*[F.lit(v) for v in versions])
    texts = documents.select(content_key(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    known = read_ledger(documents, ledger)
    if known is None:
        texts = texts.withColumn("rules", wanted)
    else:
        seen = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("_seen"))
        texts = (texts.join(seen, "blob", "left")
                 .withColumn("rules", F.array_except(wanted, F.coalesce("_seen", F.array().cast("array<string>"))))
                 .where(F.size("rules") > 0).drop("_seen"))

    @F.pandas_udf("string")
    def scanned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for text, missing in batches:
            yield pd.Series([",".join(f"{s}:{places[k]}:{e}:{k}" for k, s, e in find_spans(
                t, tuple(versions[v] for v in names))) for t, names in zip(text, missing)], dtype=object)

    def part(found: Column, place: int) -> Column:
        return F.element_at(F.split(found, ":"), place)

    (texts.groupBy("blob").agg(F.first("text").alias("text"), F.first("rules").alias("rules"))
     .withColumn("found", scanned("text", "rules"))
     .select("blob", "rules", F.transform(
         F.filter(F.split("found", ","), lambda x: x != ""),
         lambda x: F.struct(part(x, 1).cast("int").alias("start"), part(x, 2).cast("int").alias("place"),
                            part(x, 3).cast("int").alias("end"), part(x, 4).alias("kind"))).alias("findings"))
     .write.mode("append").parquet(ledger))


def with_findings(documents: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add ``_findings``: the ledger's spans for each document's content, by start and then rule order.

    Only contents with findings are joined; the others get an empty array.
    What other versions of a rule found does not count.
    """
    current = F.array(*[F.when(F.array_contains("rules", rule.version), rule.kind) for rule in rules])
    found = (read_ledger(documents, ledger).where(F.size("findings") > 0)
             .withColumn("_kinds", F.array_compact(current))
             .withColumn("findings", F.filter("findings", lambda x: F.array_contains("_kinds", x["kind"])))
             .groupBy(F.col("blob").alias("_blob")).agg(F.sort_array(F.flatten(F.collect_list("findings"))).alias("_found")))
    return (documents.withColumn("_content", content_key(F.col("text")))
            .join(found, F.col("_content") == F.col("_blob"), "left")
            .withColumn("_findings", F.coalesce("_found", F.array().cast(found.schema["_found"].dataType)))
            .drop("_content", "_blob", "_found"))


def spans_text(findings: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_report(documents: DataFrame, ledger: str | None = None) -> DataFrame:
    """Per document: counts of the base kinds, a checksum of their spans, and all spans.

    Takes ``doc_id`` and ``text``; spans are in code points, end exclusive. A
    null or empty text has no findings, repeated rows are reported alike, and
    an empty table gives no rows. Without a ``ledger`` folder a new one is
    kept under the shared checkpoint folder.
    """
    ledger = ledger or scratch_folder(documents.sparkSession, "secret-ledger")
    scan_new_contents(documents, ledger)
    count = lambda kind: F.size(F.filter("_findings", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("_findings", lambda x: x["kind"].isin([rule.kind for rule in BASE_RULES]))
    return with_findings(documents.select("doc_id", "text"), ledger).select(
        "doc_id", *[count(rule.kind) for rule in BASE_RULES], F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("_findings")).alias("spans"))


def redact_secrets(documents: DataFrame, ledger: str | None = None, mark: str = "[secret]") -> DataFrame:
    """The documents with each found span, or run of overlapping spans, replaced by ``mark``.

    ``n_chars`` follows the new text where the table has it; nothing else changes.
    """
    ledger = ledger or scratch_folder(documents.sparkSession, "secret-ledger")
    scan_new_contents(documents, ledger)
    merged = F.expr("""aggregate(_findings, cast(array() as array<struct<start:int,end:int>>), (done, x) ->
        if(size(done) > 0 and x.start < element_at(done, -1).end,
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                                                     'end', greatest(element_at(done, -1).end, x.end)))),
           concat(done, array(named_struct('start', x.start, 'end', x.end)))))""")
    cut = F.aggregate(F.reverse(F.col("_spans")), F.col("text"), lambda text, x: F.concat(
        F.substring(text, F.lit(1), x["start"]), F.lit(mark), F.substring(text, x["end"] + 1, F.length(text))))
    clean = (with_findings(documents, ledger).withColumn("_spans", merged)
             .withColumn("_clean", F.when(F.size("_spans") > 0, cut).otherwise(F.col("text"))))
    new = {"text": F.col("_clean")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(F.size("_spans") > 0, F.length("_clean").cast("bigint")).otherwise(F.col("n_chars"))
    return clean.select(*[new.get(c, F.col(c)).alias(c) for c in documents.columns])

"""Secret scan over every version of every file, with a ledger of what was scanned.

A version's content is addressed by its digest. The ledger keeps the findings of each pair
of content and rule version, so a later run scans only content or rules that are new, and
content that many paths share is scanned once. Findings are joined back to all paths."""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silicast.llm.common import documents, fresh_folder
from silicast.sources.store import path_exists

#: Kinds in the order in which spans at the same place are listed.
BASE_KINDS = ("assign", "access", "hex")
RULE_VERSION = "1"
#: Least length of an assigned value, of an access key and of a run of hexadecimal digits.
MIN_VALUE, MIN_ACCESS, MIN_HEX = 12, 18, 16

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(rf"AKIA[A-Z0-9]{{{MIN_ACCESS - 4},}}")
HEX = re.compile(rf"[0-9a-f]{{{MIN_HEX},}}")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")
WEB_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")


def _assignments(text: str) -> list[tuple[int, int]]:
    lower = text.lower()
    if not any(name in lower for name in NAMES):
        return []
    return [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]


def _spans(pattern: re.Pattern) -> Callable[[str], list[tuple[int, int]]]:
    return lambda text: [m.span() for m in pattern.finditer(text)]


#: Kind and finder of its spans. The last two find what the base kinds leave out.
RULES = {"assign": _assignments, "access": _spans(ACCESS), "hex": _spans(HEX),
         "private_key": _spans(PRIVATE_KEY), "web_token": _spans(WEB_TOKEN)}

FINDINGS = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of every secret, by start, then kind."""
    found = [(start, rank, kind, end) for rank, (kind, find) in enumerate(RULES.items()) for start, end in find(text or "")]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_versions(versions: DataFrame, ledger: str, path: str = "path", text: str = "text") -> DataFrame:
    """Adds to each version blob_id, the digest of its text, and findings.

    ``ledger`` is the folder of the ledger; content that it lacks under the present rules is
    scanned and added. A null text counts as empty. Rows with a null path or repeated rows
    get their findings like all others."""
    spark = versions.sparkSession
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    place = F.coalesce(F.col(path).cast("string"), F.lit(""))
    seen = spark.createDataFrame([], f"blob_id string, rule_version string, findings {FINDINGS}")
    if path_exists(spark, ledger):
        seen = spark.read.schema(seen.schema).parquet(ledger)
    seen = seen.where(F.col("rule_version") == RULE_VERSION)

    # One path stands for each new content, so only that copy's text is scanned.
    unseen = (versions.select(blob.alias("blob_id"), place.alias("_place")).groupBy("blob_id").agg(F.min("_place").alias("_place"))
              .join(seen.select("blob_id"), "blob_id", "left_anti"))
    texts = versions.select(blob.alias("blob_id"), place.alias("_place"), F.col(text).alias("_text"))

    @F.pandas_udf(FINDINGS)
    def scanned(column: pd.Series) -> pd.Series:
        return column.map(lambda value: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(value)], na_action=None)

    (texts.join(unseen, ["blob_id", "_place"], "left_semi")
     .select("blob_id", F.lit(RULE_VERSION).alias("rule_version"), scanned("_text").alias("findings"))
     .write.mode("append").parquet(ledger))
    known = (spark.read.schema(seen.schema).parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
             .dropDuplicates(["blob_id"]).drop("rule_version"))
    return versions.drop("blob_id", "findings").withColumn("blob_id", blob).join(known, "blob_id", "left")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets of each base kind, a digest of the base spans and the list of all spans."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = scan_versions(docs, fresh_folder(spark, "secret-ledger"), "doc_id").select("doc_id", "findings")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))

"""URL filtering by pattern rules, in Spark functions only.

Each rule is found by the literal token that is rarest among the URLs, so a URL runs only the regular
expressions of the few rules that share such a token with it.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rule lists up to this length are broadcast; longer ones are joined by shuffling.
BROADCAST_RULES = 100_000


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and the paths below ``path``, where ``*`` stands for any text."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return rf"^(?:[^/]*\.)?{re.escape(self.host)}" + ".*".join(map(re.escape, self.path.split("*")))

    @property
    def tokens(self) -> list[str]:
        """The words that every fitting URL has whole; the last one may go on, so it counts only before a delimiter."""
        return re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", f"{self.name}*".lower()) or [""]


def _split(url):
    site = F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1)
    host = F.translate(F.regexp_extract(site, "^[^/]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(site, "(?s)^[^/]*(.*)$", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row; columns of these names are replaced.

    The host is lower-cased; a null URL, or one without ``://``, has an empty host and path. Of the
    fitting rules the longest decides; where none fits, ``rule`` is null and the verdict is ``default``.
    Repeated URLs are judged once. An empty table or rule list gives a result of the same columns.
    """
    host, path = _split(F.col(url))
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    sites = pages.where("host <> ''").select("host", "path").distinct()
    words = sites.select("host", "path", F.explode(F.array_union(
        F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+")), F.array(F.lit("")))).alias("token"))

    literals = F.array(*[F.struct(
        F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"),
        F.array(*map(F.lit, dict.fromkeys(r.tokens))).alias("tokens")) for r in rules])
    small = F.broadcast if len(rules) <= BROADCAST_RULES else lambda x: x
    table = pages.sparkSession.range(1).select(F.inline(literals)).select("*", F.explode("tokens").alias("token")).drop("tokens")
    counts = words.join(small(table.select("token").distinct()), "token").groupBy("token").count()
    index = table.join(counts, "token", "left").groupBy("rule", "verdict", "pattern").agg(
        F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))

    fits = words.join(small(index), "token").where(F.expr("concat(host, path) rlike pattern"))
    judged = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
    own, found = pages.alias("own"), judged.alias("found")
    both = own.join(found, (F.col("own.host") == F.col("found.host")) & (F.col("own.path") == F.col("found.path")), "left")
    return both.select("own.*", F.col("found.best.rule").alias("rule"), F.coalesce("found.best.verdict", F.lit(default)).alias("verdict"))

"""Allow or block pages by their address: exact rules first, then the reputation of the host.

Pages that a rule decides are the labelled outcomes. Each host's share of blocked pages is shrunk towards that of
its registered domain, the domain's towards its suffix and the suffix's towards all pages (beta-binomial priors
whose strength is estimated from the spread between siblings). A page without a rule is blocked when the
lower bound of its host's posterior share lies above a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of an address; both empty without ``://`` or for null."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"^(?s:.*?)://", "")).otherwise(F.lit(""))
    rest = F.coalesce(F.regexp_extract(rest, r"^([^?#]*)", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, UPPER, LOWER), F.substr(rest, F.length(host) + 1)


def matched_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits a page, and its verdict. A rule ``host/path`` also fits all subdomains."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules.items(), key=lambda r: (len(r[0]), r[0])):
        own, slash, rest = text.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _strength(groups: DataFrame) -> float:
    """How many pages a parent's share is worth as a prior, from the spread of its children (method of moments)."""
    share = (F.col("up_k") + 0.5) / (F.col("up_n") + 1)
    n, p = F.col("n"), F.col("k") / F.col("n")
    got = groups.where("n > 0").agg(
        F.sum(n * (p - share) ** 2 / (share * (1 - share))).alias("spread"), F.sum(n).alias("n"), F.sum(n * n / F.col("up_n")).alias("own"),
        F.count("*").alias("groups")).first()
    if not got["groups"] or got["n"] - got["own"] <= 0:
        return 2.0
    # Without any spread beyond chance the expected sum is the number of groups less one for each parent.
    free = got["groups"] - got["own"] / max(got["n"] / got["groups"], 1)
    rho = min(max((got["spread"] - free) / max(got["n"] - got["own"], 1e-9), 1e-3), 0.8)
    return (1 - rho) / rho


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of blocked pages per host and its lower bound: ``host, share, bound``.

    ``outcomes`` has ``host`` and ``blocked`` (1, 0 or null for an unlabelled page). Hosts without labelled pages
    take over what is known of their domain, suffix or all pages.
    """
    domain = F.regexp_extract("host", r"([^.]*\.[^.]*)$", 1)
    hosts = outcomes.groupBy("host").agg(F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("k")).select(
        "host", F.when(domain != "", domain).otherwise(F.col("host")).alias("domain"), F.substring_index("host", ".", -1).alias("suffix"), "n", "k")
    total = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("k"), F.lit(0))).first()
    posterior = None
    for level in LEVELS:
        keys = [k for k in ("suffix", "domain", "host") if LEVELS.index(k) <= LEVELS.index(level)]
        own = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        if posterior is None:
            own = own.withColumns({"up_n": F.lit(float(total[0])), "up_k": F.lit(float(total[1])), "prior": F.lit((total[1] + 0.5) / (total[0] + 1))})
        else:
            up = posterior.select(*keys[:-1], F.col("n").alias("up_n"), F.col("k").alias("up_k"), F.col("share").alias("prior"))
            own = own.join(up, keys[:-1])
        s = _strength(own)
        a, b = F.col("k") + s * F.col("prior"), F.col("n") - F.col("k") + s * (1 - F.col("prior"))
        posterior = own.withColumns({"share": a / (a + b), "sd": F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))}).select(*keys, "n", "k", "share", "sd")
    return posterior.select("host", "share", F.greatest(F.col("share") - z * F.col("sd"), F.lit(0.0)).alias("bound"))


def judge_pages(pages: DataFrame, rules: dict[str, str], limit: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's ``share`` and ``bound`` for every page.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Null and malformed addresses have an empty host, whose
    reputation is that of all pages without one; repeated pages are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    judged = parsed.select("*", rule.alias("rule"), verdict.alias("says"))
    blocked = F.when(F.col("says") == "block", 1).when(F.col("says") == "allow", 0)
    known = host_reputation(judged.select("host", blocked.alias("blocked")))
    return judged.join(known, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("says", F.when(F.col("bound") > limit, "block").otherwise("allow")).alias("verdict"), "share", "bound")

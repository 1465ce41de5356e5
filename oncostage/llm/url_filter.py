"""URL filtering by rules and, where none fits, by a tree of path templates per host.

Addresses with a rule's verdict serve as labels.  Per host, a path segment becomes a wildcard
where it is one of many rare ones at its place in the tree; branches below the host whose pages
are laid out like the host's as a whole merge into one; each template's share of blocked labels, smoothed towards its host's and that
towards the share of all, decides on the rest.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncostage.llm.texts import stored

#: Path segments that can keep their names in a template; those below are always wildcards.
TREE_LEVELS = 4
#: Labels that a parent's share counts for when a template's or host's share is smoothed.
PRIOR_LABELS = 5.0
#: Share of blocked labels from which a template is rejected.
REJECT_SHARE = 0.6
#: Distance (0 to 1) between page layouts up to which a branch merges; to it comes what
#: chance explains for a branch of few pages.
MERGE_DISTANCE = 0.15


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_verdict(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict.  A rule is a host and the beginning of a
    path; it covers the host's subdomains.  Meant for short lists of rules."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def path_templates(pages: DataFrame) -> DataFrame:
    """``pages``, which have ``host`` and ``path``, with the ``template`` of each path.

    Numbers become ``#``.  From the top of each host's tree down, a segment keeps its name if
    at least the square root of the pages that share the template above it have it, and else
    becomes ``*``.  So there are never more names at a place than that root."""
    numbered = F.regexp_replace(F.regexp_replace("path", "/+$", ""), "[0-9]+", "#")
    tree = pages.withColumns({"segments": F.split(numbered, "/"), "template": F.lit("")})
    for level in range(1, TREE_LEVELS + 1):
        tree = tree.withColumn("segment", F.get("segments", F.lit(level)))
        children = tree.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(F.count("*").alias("n"))
        places = children.groupBy("host", "template").agg(F.sum("n").alias("place_n"))
        names = children.join(places, ["host", "template"]).where(F.col("n") >= F.sqrt("place_n"))
        names = stored(names.select("host", "template", "segment", F.col("segment").alias("name")))
        step = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("name", F.lit("*"))))
        tree = tree.join(names, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", step)).drop("name")
    deeper = F.expr(f"repeat('/*', size(segments) - {TREE_LEVELS + 1})")
    return tree.withColumn("template", F.concat("template", deeper)).drop("segment", "segments")


def template_shares(counts: DataFrame, prior: float) -> DataFrame:
    """``host, branch, below, share``: the smoothed blocked share of each template.

    ``counts`` has, for each of them, the pages ``n``, the ``labelled`` and the ``blocked``."""
    hosts = counts.groupBy("host").agg(
        F.sum("n").alias("host_n"),
        ((F.sum("blocked") + prior * PRIOR_LABELS) / (F.sum("labelled") + PRIOR_LABELS)).alias("host_share"),
    )
    layout = counts.groupBy("host", "below").agg(F.sum("n").alias("below_n"))
    known = counts.join(layout, ["host", "below"]).join(hosts, "host")
    sizes = counts.groupBy("host", "branch").agg(F.sum("n").alias("branch_n"))
    expected = F.col("below_n") / F.col("host_n")
    branches = known.join(sizes, ["host", "branch"]).groupBy("host", "branch", "branch_n").agg(
        F.count("*").alias("layouts"),
        F.sum(F.abs(F.col("n") / F.col("branch_n") - expected)).alias("differences"),
        F.sum(expected).alias("present"),
    )
    # Half the summed difference; layouts that the branch lacks count with all their share.
    distance = (F.col("differences") + F.greatest(F.lit(0.0), 1 - F.col("present"))) / 2
    similar = distance <= MERGE_DISTANCE + F.sqrt(F.col("layouts") / F.col("branch_n")) / 2
    groups = branches.select("host", "branch", F.when(similar, "*").otherwise(F.col("branch")).alias("merged"))
    placed = known.join(groups, ["host", "branch"])
    merged = placed.groupBy("host", "merged", "below").agg(
        F.sum("blocked").alias("merged_blocked"), F.sum("labelled").alias("merged_labelled")
    )
    share = (F.col("merged_blocked") + F.col("host_share") * PRIOR_LABELS) / (F.col("merged_labelled") + PRIOR_LABELS)
    return placed.join(merged, ["host", "merged", "below"]).select("host", "branch", "below", share.alias("share"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``verdict`` is ``allow`` or ``block``: the rule's, or else the template's.  Null
    addresses and those without ``://`` have an empty host and path and are judged as one
    template.  Without any labels nothing is blocked.  Other columns are not read."""
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = rule_verdict(F.col("host"), F.col("path"), rules)
    branch, below = (F.regexp_extract("template", "^/?([^/]*)(.*)$", group) for group in (1, 2))
    judged = stored(path_templates(split.withColumns({"rule": rule, "verdict": verdict})))
    judged = judged.select("page_id", "host", "path", "rule", "verdict", branch.alias("branch"), below.alias("below"))
    counts = judged.groupBy("host", "branch", "below").agg(
        F.count("*").alias("n"),
        F.count("verdict").alias("labelled"),
        F.count_if(F.col("verdict") == "block").alias("blocked"),
    )
    labels = judged.agg(F.count("verdict"), F.count_if(F.col("verdict") == "block")).first()
    shares = template_shares(counts, labels[1] / labels[0] if labels[0] else 0.0)
    ruled = judged.where("rule IS NOT NULL").select("page_id", "host", "path", "rule", "verdict")
    others = judged.where("rule IS NULL").drop("verdict").join(shares, ["host", "branch", "below"], "left")
    by_template = F.when(F.col("share") >= REJECT_SHARE, "block").otherwise("allow")
    return ruled.unionByName(others.select("page_id", "host", "path", "rule", by_template.alias("verdict")))

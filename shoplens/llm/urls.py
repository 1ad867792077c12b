"""Allowing and blocking URLs by host and path rules, and by a classifier where no rule fits.

Rules name a host and the start of a path; a rule fits its host and every
subdomain, and the longest fitting rule decides.  URLs that rules decide are the
labelled URLs: gradient-boosted trees learn allow or block from their lexical
features (length, depth, digit ratio, entropy, parameter count and how often URLs
under the same host suffix are blocked) and decide the rest.

A null URL or one without ``://`` has an empty host and path and is judged by the
trees like any other.  Without labelled URLs of both kinds nothing can be learned,
and undecided URLs are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["n_chars", "depth", "digit_ratio", "entropy", "n_params", "suffix_blocked"]


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The text of the longest fitting rule and whether it allows; both null where none fits."""
    text, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.text)).otherwise(text)
        allow = F.when(fits, F.lit(rule.allow)).otherwise(allow)
    return text, allow


def lexical_features(df: DataFrame, url: str, host: str, path: str) -> DataFrame:
    """Adds the features that a URL's text alone gives, and its host's last label as ``suffix``."""
    body = F.coalesce(F.col(url), F.lit(""))
    size = F.greatest(F.length(body), F.lit(1))
    chars = F.filter(F.split(body, ""), lambda c: c != "")

    def share(c: Column) -> Column:
        return (F.length(body) - F.length(F.replace(body, c, F.lit("")))) / size

    entropy = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c)))
    return df.withColumns(
        {
            "n_chars": F.length(body).cast("double"),
            "depth": F.size(F.filter(F.split(F.col(path), "/"), lambda p: p != "")).cast("double"),
            "digit_ratio": F.length(F.regexp_replace(body, "[^0-9]", "")) / size,
            "entropy": entropy,
            "n_params": F.size(F.regexp_extract_all(body, F.lit("[?&][^?&=#]+="), F.lit(0))).cast("double"),
            "suffix": F.substring_index(F.col(host), ".", -1),
        }
    )


@dataclass
class UrlClassifier:
    """Fitted trees with the blocked share of each host suffix they were trained on."""

    suffix_blocked: dict[str, float]
    otherwise: float
    trees: GBTClassificationModel

    def blocked(self, df: DataFrame) -> DataFrame:
        """Adds ``blocked_score`` in [0, 1] to rows that have the lexical features."""
        pairs = [F.lit(x) for kv in self.suffix_blocked.items() for x in kv]
        known = F.element_at(F.create_map(*pairs), F.col("suffix"))
        ready = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(
            df.withColumn("suffix_blocked", F.coalesce(known, F.lit(self.otherwise)))
        )
        scored = self.trees.transform(ready)
        return scored.select(*df.columns, vector_to_array("probability")[1].alias("blocked_score"))


def fit_url_classifier(
    labelled: DataFrame, max_rows: int = 20_000, max_suffixes: int = 500, trees: int = 10, depth: int = 4, seed: int = 7
) -> UrlClassifier | None:
    """Fits the trees on rows with lexical features and a boolean ``allow``; None if only one kind is there.

    At most ``max_rows`` labelled rows, those whose URL hashes lowest, train the
    trees.  The ``max_suffixes`` most frequent host suffixes keep a share of
    their own, counted over all labelled rows; the others use the overall share.
    """
    block = (~F.col("allow")).cast("double")
    rows = labelled.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.sum(block).alias("b"))
    total = rows.agg(F.sum("n"), F.sum("b")).first()
    if not total[0] or total[1] in (0, total[0]):
        return None
    top = rows.orderBy(F.desc("n"), "suffix").limit(max_suffixes).collect()
    shares, overall = {r["suffix"]: (r["b"] + 1) / (r["n"] + 2) for r in top}, total[1] / total[0]
    pairs = [F.lit(x) for kv in shares.items() for x in kv]
    ready = labelled.withColumns(
        {
            "suffix_blocked": F.coalesce(F.element_at(F.create_map(*pairs), F.col("suffix")), F.lit(overall)),
            "label": block,
            "_order": F.xxhash64(*[F.col(c) for c in FEATURES[:-1]], "suffix"),
        }
    )
    sample = ready.orderBy("_order").limit(max_rows).select("label", *FEATURES)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(sample)
    learner = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=depth, seed=seed)
    return UrlClassifier(shares, overall, learner.fit(vectors.select("label", "_features")))


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: key, host, path, the deciding rule (or null), verdict and ``blocked_score``."""
    parts = pages.select(F.col(key), F.col(url), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rule, allow = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = lexical_features(parts.withColumns({"rule": rule, "allow": allow}), url, "host", "path")
    model = fit_url_classifier(judged.where(F.col("allow").isNotNull()))
    scored = model.blocked(judged) if model else judged.withColumn("blocked_score", F.lit(0.0))
    allowed = F.coalesce("allow", F.col("blocked_score") < 0.5)
    verdict = F.when(allowed, F.lit("allow")).otherwise(F.lit("block"))
    return scored.select(key, "host", "path", "rule", verdict.alias("verdict"), "blocked_score")

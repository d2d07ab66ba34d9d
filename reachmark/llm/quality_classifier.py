"""Classify document quality by combining text scores with site-level priors.

A classifier fitted on labelled documents scores each text for two defects: poor quality and
toxicity. The scores are aggregated to estimate a defect rate for each host and each of its paths.
Empirical Bayes shrinks host rates toward the corpus rate and path rates toward their host's rate,
with the amount of shrinkage estimated from the between-site variance. The path rate then replaces
the classifier's base rate as the document's prior.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.values import ColumnOrName
from reachmark.llm.corpus import (
    KEY,
    select_key_and_text,
    sample_labelled_documents,
    map_texts,
)
from reachmark.llm.text_classifier import fit_text_classifier
from reachmark.operators.keyed import lookup
from reachmark.sources.scratch import materialize

_DEFECT_LABELS = ("poor", "toxic")
# Probabilities are summed as integer multiples of this unit, so sums do not depend on row order.
_FIXED_POINT_UNIT = 1e-6
# Minimum and maximum prior strength, as an equivalent number of documents.
_WEAKEST, _STRONGEST = 2.0, 1e9


def parse_host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract a URL's host (lowercased, without ``www.``) and the first directory of its path."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    max_probability: float = 0.5,
    max_examples: int = 30_000,
    max_cues: int = 256,
) -> DataFrame:
    """Return each row's ``KEY``, poor-quality and toxicity probabilities, and ``kept`` flag.

    ``labels`` has ``doc_id``, plus ``quality`` and ``toxic`` as 0, 1 or null for unknown. The
    classifier is fitted on at most ``max_examples`` rows, with ``max_cues`` terms per defect; site
    rates are estimated from all documents. For each defect, ``text_*`` is the text-only
    probability, ``host_*`` and ``path_*`` are the smoothed rates over the rest of the site, and
    ``p_*`` is the posterior. A row is kept if no posterior exceeds ``max_probability``. A null host
    or path forms its own group. Without labels, every row is kept.
    """
    defect_labels = labels.select(
        "doc_id",
        (F.col("quality") == 0).alias("poor"),
        (F.col("toxic") == 1).alias("toxic"),
    )
    examples = sample_labelled_documents(docs, defect_labels, max_examples)
    classifier = fit_text_classifier(examples, _DEFECT_LABELS, max_cues)

    site_docs = select_key_and_text(
        docs, F.xxhash64(host).alias("host"), F.xxhash64(path).alias("path")
    )
    schema = ", ".join(f"{defect} double" for defect in _DEFECT_LABELS)
    logits = materialize(
        map_texts(site_docs, classifier.log_odds, schema, [*KEY, "host", "path"])
    )
    scored = with_site_posteriors(
        logits, dict(zip(_DEFECT_LABELS, classifier.base_rates))
    )
    is_accepted = (
        F.greatest(*(f"p_{defect}" for defect in _DEFECT_LABELS)) <= max_probability
    )
    return scored.drop("host", "path", *_DEFECT_LABELS).withColumn("kept", is_accepted)


def with_site_posteriors(logits: DataFrame, base_rates: dict[str, float]) -> DataFrame:
    """Add the ``text_*``, ``host_*``, ``path_*`` and ``p_*`` probabilities for each defect.

    ``logits`` has ``host``, ``path`` and one log-odds column per defect. To avoid double counting,
    the host rate excludes the row's path and the path rate excludes the row itself.
    """
    sums = [
        F.sum(F.round(_sigmoid(F.col(c)) / _FIXED_POINT_UNIT).cast("long")).alias(c)
        for c in base_rates
    ]
    paths = logits.groupBy("host", "path").agg(F.count("*").alias("n"), *sums)
    count_cols = ["n", *base_rates]
    host_totals = F.struct(*(F.sum(name).alias(name) for name in count_cols))
    hosts = paths.groupBy("host").agg(host_totals.alias("of_host"))
    paths = paths.select("host", "path", F.struct(*count_cols).alias("of_path"))
    sites = materialize(lookup(paths, hosts, ["host"]))

    columns = {}
    for defect, base_rate in base_rates.items():
        global_rate, host_weight, path_weight = _fit_priors(sites, defect)
        text_prob = _sigmoid(F.col(defect))
        (host_n, host_sum), (path_n, path_sum) = _site_counts(
            "of_host", defect
        ), _site_counts("of_path", defect)
        host_rate = (host_sum - path_sum + host_weight * global_rate) / (
            host_n - path_n + host_weight
        )
        path_rate = (path_sum - text_prob + path_weight * host_rate) / (
            path_n - 1 + path_weight
        )
        prior = F.greatest(
            F.least(path_rate, F.lit(1 - _FIXED_POINT_UNIT)), F.lit(_FIXED_POINT_UNIT)
        )
        logit_shift = F.log(prior / (1 - prior)) - math.log(base_rate / (1 - base_rate))
        columns |= {
            f"text_{defect}": text_prob,
            f"host_{defect}": host_rate,
            f"path_{defect}": prior,
            f"p_{defect}": _sigmoid(F.col(defect) + logit_shift),
        }
    return (
        lookup(logits, sites, ["host", "path"])
        .withColumns(columns)
        .drop("of_host", "of_path")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _site_counts(level: str, defect: str) -> tuple[Column, Column]:
    """Return a site's document count and its expected number of documents with the defect."""
    return (
        F.col(f"{level}.n").cast("double"),
        F.col(f"{level}.{defect}") * _FIXED_POINT_UNIT,
    )


def _fit_priors(sites: DataFrame, defect: str) -> tuple[float, float, float]:
    """Estimate the global defect rate and the host and path prior strengths, in documents.

    Uses the method of moments for nested beta-binomials: the true between-site variance is the
    observed variance minus the part explained by sampling noise.
    """
    (host_n, host_sum), (path_n, path_sum) = _site_counts(
        "of_host", defect
    ), _site_counts("of_path", defect)
    host_rate = host_sum / host_n
    stats = sites.agg(
        F.sum(path_n).alias("n"),
        F.sum(path_sum).alias("flawed"),
        F.count("*").alias("paths"),
        F.sum(path_n / host_n).alias("hosts"),
        F.sum(path_n * host_rate**2).alias("host_squares"),
        F.sum(path_n * host_n).alias("host_sizes"),
        F.sum(path_n * (path_sum / path_n - host_rate) ** 2).alias("path_scatter"),
        F.sum(path_n**2 / host_n).alias("path_sizes"),
    ).first()
    if not stats.paths:
        return 0.0, _STRONGEST, _STRONGEST
    global_rate = stats.flawed / stats.n
    sampling_variance = global_rate * (1 - global_rate)

    def estimate_strength(sum_squares: float, dof: float, size: float) -> float:
        excess = sum_squares - dof * sampling_variance
        if dof < 0.5 or excess <= 0:
            return _STRONGEST
        return min(max(sampling_variance * size / excess - 1, _WEAKEST), _STRONGEST)

    host_sum_squares = stats.host_squares - stats.n * global_rate**2
    return (
        global_rate,
        estimate_strength(
            host_sum_squares, stats.hosts - 1, stats.n - stats.host_sizes / stats.n
        ),
        estimate_strength(
            stats.path_scatter, stats.paths - stats.hosts, stats.n - stats.path_sizes
        ),
    )

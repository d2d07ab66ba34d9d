"""Mix a corpus to target weights using soft domain assignments.

A naive Bayes classifier, fitted on a table of labelled documents, gives each document its posterior
over the domains. Projected gradient descent then fits a nonnegative sampling rate per document, by
least squares, so that each domain's expected token count meets its target. Source targets can be
included in the same fit; each document belongs to exactly one source.

Only built-in DataFrame functions are used. Each gradient step is one aggregation over a narrow
table, and the driver collects only per-domain totals. Source targets and residuals stay in a
DataFrame, so the number of sources is not limited by driver memory.
"""

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.values import ColumnOrName
from reachmark.llm.corpus import KEY, select_key_and_text, sample_labelled_documents
from reachmark.operators.keyed import lookup
from reachmark.sources.scratch import materialize

_LOG = logging.getLogger(__name__)

# Number of hashed word features, which bounds the size of the broadcast model.
_FEATURES = 2**16
_STEPS_PER_CHECKPOINT = 10
# Maximum number of sources to broadcast; larger tables use a shuffle join.
_BROADCAST_SOURCES = 200_000


def temperature_weights(
    docs: DataFrame, group_col: str, size: ColumnOrName, exponent: float = 0.7
) -> DataFrame:
    """Return a ``weight`` per group: its size raised to ``exponent``, which reduces imbalance."""
    sizes = docs.groupBy(F.col(group_col).alias("name")).agg(F.sum(size).alias("size"))
    valid = sizes.where("name IS NOT NULL AND size > 0")
    return valid.select(
        F.col("name").alias(group_col), F.pow("size", exponent).alias("weight")
    )


def mix_documents(
    docs: DataFrame,
    labels: DataFrame,
    domain_weights: Mapping[str, float],
    source_weights: DataFrame | Mapping[str, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
    max_examples: int = 10_000,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Return each row's ``KEY``, ``n_tokens``, domain ``posteriors``, ``rate`` and ``copies``.

    ``labels`` has ``doc_id`` and ``domain`` columns; at most ``max_examples`` rows are used, and
    only from weighted domains. The mix has ``epochs`` times the corpus's whitespace-delimited
    tokens. Sources missing from ``source_weights``, including null, keep their combined share. The
    weight of a domain or source with no tokens is redistributed to the others. If
    ``source_weights`` is a DataFrame, it must have one row per ``source``, with its ``weight``.

    ``copies`` is the sampling rate stochastically rounded using a hash of the key, so duplicate
    rows get the same value. For an empty text, the posteriors equal the class priors. If the
    targets conflict, the rates are the least-squares solution and a warning is logged.
    """
    source = F.lit(None) if source_weights in (None, {}) else F.col("source")
    if not isinstance(source_weights, DataFrame):
        map_args = [
            F.lit(value) for pair in (source_weights or {}).items() for value in pair
        ]
        entries = F.explode(F.create_map(*map_args).cast("map<string, double>"))
        source_weights = docs.sparkSession.range(1).select(
            entries.alias("source", "weight")
        )
    examples = labels.select("doc_id", "domain").where(
        F.col("domain").isin(list(domain_weights))
    )
    domains, doc_stats = _domain_posteriors(
        select_key_and_text(docs, source.cast("string").alias("source")),
        sample_labelled_documents(docs, examples, max_examples),
    )
    doc_rates = _fit_rates(
        doc_stats.withColumn("rate", F.lit(float(epochs))),
        [domain_weights[domain] for domain in domains],
        source_weights.select(
            F.col("source").cast("string"), F.col("weight").cast("double")
        ),
        tolerance,
        max_steps,
    )
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEY), 11) / 2.0**53
    return doc_rates.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "rows"))
    ).select(
        *KEY,
        "n_tokens",
        F.map_from_arrays(F.lit(domains).cast("array<string>"), "posteriors").alias(
            "posteriors"
        ),
        "rate",
        F.floor(F.col("rate") + uniform_draw).alias("copies"),
    )


def _split_words() -> Column:
    # Splitting on a single character avoids the regex engine, but produces empty strings.
    return F.split(F.regexp_replace("text", r"[\t-\r]", " "), " ")


def _hash_word_feature() -> Column:
    return F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(_FEATURES)))


def _domain_posteriors(
    docs: DataFrame, examples: DataFrame
) -> tuple[list[str], DataFrame]:
    """Return the labelled domains and each distinct row's ``rows``, token count and posteriors.

    Naive Bayes assumes words are independent, which makes it overconfident on long texts. To
    compensate, the log-likelihood is divided by the square root of the token count.
    """
    tokens = examples.select("domain", F.explode(_split_words()).alias("word")).where(
        "word != ''"
    )
    counts = materialize(
        tokens.groupBy(_hash_word_feature().alias("feature"), "domain").count()
    )
    totals = dict(sorted(counts.groupBy("domain").sum("count").collect()))
    score_cols = [f"evidence_{i}" for i in range(len(totals))]

    def log_likelihood(domain: str, name: str) -> Column:
        domain_count = F.sum(
            F.when(F.col("domain") == domain, F.col("count")).otherwise(0)
        )
        return F.log((domain_count + 1) / (totals[domain] + _FEATURES)).alias(name)

    model = counts.groupBy("feature").agg(
        F.count("*"), *map(log_likelihood, totals, score_cols)
    )

    words = docs.select(
        *KEY, "source", F.posexplode(_split_words()).alias("place", "word")
    )
    n_rows = F.count_if(F.col("place") == 0)
    sums = (
        words.select(*KEY, "source", "place", _hash_word_feature().alias("feature"))
        .join(F.broadcast(model), "feature", "left")
        .groupBy(*KEY, "source")
        .agg(
            n_rows.alias("rows"),
            (F.count("feature") / n_rows).cast("long").alias("n_tokens"),
            *(
                (F.coalesce(F.sum(name), F.lit(0.0)) / n_rows).alias(name)
                for name in score_cols
            ),
        )
    )
    damping = F.sqrt(F.greatest("n_tokens", F.lit(1)))
    scores = [
        F.col(name) / damping + math.log(n)
        for name, n in zip(score_cols, totals.values())
    ]
    scored = sums.withColumn("scores", F.array(*scores).cast("array<double>")).drop(
        *score_cols
    )
    posteriors = F.transform(
        "scores",
        lambda s: 1
        / F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - s)),
    )
    return list(totals), scored.withColumn("posteriors", posteriors).drop("scores")


def _expected_tokens(n_domains: int) -> list[Column]:
    """Build aggregates for expected token counts: total (``tokens``) and by domain (``shares``)."""
    tokens = F.col("rate") * F.col("n_tokens") * F.col("rows")
    shares = [F.sum(tokens * F.col("posteriors")[i]) for i in range(n_domains)]
    return [
        F.sum(tokens).alias("tokens"),
        F.array(*shares).cast("array<double>").alias("shares"),
    ]


def _join_sources(docs: DataFrame, sources: DataFrame, n_sources: int) -> DataFrame:
    """Left join ``docs`` to ``sources`` on ``source``, broadcasting ``sources`` if it is small."""
    if n_sources <= _BROADCAST_SOURCES:
        return docs.join(F.broadcast(sources), "source", "left")
    return lookup(docs, sources, ["source"])


def _source_targets(docs: DataFrame, n_domains: int) -> DataFrame:
    """Compute each source's baseline (``natural``) and ``target`` token counts."""
    sources = materialize(
        docs.groupBy("source", "weight").agg(*_expected_tokens(n_domains))
    )
    is_weighted = F.col("weight").isNotNull() & (F.col("tokens") > 0)
    n_tokens, weight_sum = (
        sources.where(is_weighted).agg(F.sum("tokens"), F.sum("weight")).first()
    )
    target = F.col("tokens")
    if weight_sum:
        target = F.when(is_weighted, n_tokens * F.col("weight") / weight_sum).otherwise(
            target
        )
    return sources.withColumns({"natural": F.col("tokens"), "target": target}).drop(
        "weight"
    )


def _allocate_token_targets(
    natural: Sequence[float], weights: Sequence[float]
) -> list[float]:
    """Redistribute the total token count among non-empty groups in proportion to their weights."""
    weights = [weight if tokens else 0.0 for tokens, weight in zip(natural, weights)]
    return (
        [sum(natural) * weight / sum(weights) for weight in weights]
        if any(weights)
        else natural
    )


def _fit_rates(
    docs: DataFrame,
    domain_weights: Sequence[float],
    source_weights: DataFrame,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Fit sampling rates by projected gradient descent, starting from uniform rates.

    The loss is the sum of squared residuals, each divided by its group's baseline token count.
    With steps scaled per token, the curvature is at most 1 for the domains and 1 for the sources,
    so a fixed step size of 2/3 converges and typically cuts the residuals to a third per iteration.
    """
    n_domains = len(domain_weights)
    weights = materialize(source_weights.dropna())
    n_sources = weights.count()
    # Unweighted sources share one group; the prefix prevents other keys from colliding with it.
    group_key = F.when(
        F.col("weight").isNotNull(), F.concat(F.lit("/"), "source")
    ).otherwise("")
    docs = materialize(
        _join_sources(docs, weights, n_sources).withColumn("source", group_key)
    )
    empty_errors = F.array().cast("array<double>")
    sources = _source_targets(docs, n_domains).withColumn("misses", empty_errors)
    error = F.coalesce(
        F.try_divide(F.col("tokens") - F.col("target"), "natural"), F.lit(0.0)
    )

    def collect_stats(sources: DataFrame) -> list[float]:
        shares = (F.sum(F.col("shares")[i]) for i in range(n_domains))
        row = sources.agg(
            F.max(F.abs(error)), F.sum(F.col("natural") * error**2), *shares
        ).first()
        return [value or 0.0 for value in row]

    max_source_error, source_loss, *natural = collect_stats(sources)
    expected, targets = natural, _allocate_token_targets(natural, domain_weights)
    (initial_rate,) = docs.agg(F.max("rate")).first()
    doc_rates = docs
    rate = F.col("rate")
    loss = math.inf
    for step in range(1, max_steps + 1):
        errors = [
            (current - target) / size if size else 0.0
            for current, target, size in zip(expected, targets, natural)
        ]
        max_error = max([max_source_error, *map(abs, errors)])
        if max_error <= tolerance:
            return doc_rates
        prev_loss = loss
        loss = source_loss + sum(size * x**2 for x, size in zip(errors, natural))
        if loss > (1 - tolerance) * prev_loss:
            break
        # Keep each source's residuals since the last checkpoint, so those steps need only one join.
        sources = sources.select(
            "source",
            "natural",
            "target",
            F.array_append("misses", error).alias("misses"),
        )
        terms = F.zip_with(
            "posteriors", F.lit(errors).cast("array<double>"), lambda p, x: p * x
        )
        source_error = F.col("misses")[(step - 1) % _STEPS_PER_CHECKPOINT]
        gradient = F.aggregate(terms, source_error, lambda acc, x: acc + x)
        rate = F.greatest(rate - 2 / 3 * initial_rate * gradient, F.lit(0.0))
        doc_rates = _join_sources(docs, sources, n_sources).withColumn("rate", rate)
        if step % _STEPS_PER_CHECKPOINT == 0:
            doc_rates = materialize(doc_rates.withColumn("misses", empty_errors))
            rate = F.col("rate")
            docs = doc_rates.select(docs.columns)
        sources = materialize(
            doc_rates.groupBy(sources.columns).agg(*_expected_tokens(n_domains))
        )
        max_source_error, source_loss, *expected = collect_stats(sources)
    _LOG.warning("The mix misses a target by %.1f%%", 100 * max_error)
    return doc_rates

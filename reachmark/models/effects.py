"""Separate agent effects from campaign effects on the acceptance rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.functions.events import ACCEPT, INVITE, is_event_type, type_counts
from reachmark.operators.keyed import lookup, union_by_name
from reachmark.sources.scratch import materialize

# Up to this many campaigns, their factors are broadcast and an agent's pairs fit into one task.
FEW_CAMPAIGNS = 1_000_000


def fit_acceptance_effects(fact: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit accepts ≈ invites × overall rate × agent factor × campaign factor.

    Agent and campaign factors start at 1 and are updated alternately, holding the other fixed. A
    pseudo-count of 1 on observed and expected accepts shrinks small-sample factors towards 1.

    Up to ``FEW_CAMPAIGNS``, the pairs stay partitioned by agent, so iterations do not reshuffle them.
    """
    pairs = materialize(
        fact.where(is_event_type(INVITE, ACCEPT) & F.col("campaign_sk").isNotNull())
        .groupBy("agent_sk", "campaign_sk")
        .agg(*type_counts())
        .where("invites > 0")
        .select("agent_sk", "campaign_sk", "invites", "accepts")
    )
    overall_rate, campaign_count = pairs.agg(
        F.zeroifnull(F.sum("accepts") / F.sum("invites")),
        F.count_distinct("campaign_sk"),
    ).first()
    if use_broadcast := campaign_count <= FEW_CAMPAIGNS:
        pairs = pairs.repartition("agent_sk").persist()

    def join_factors(factors: DataFrame, key: str) -> DataFrame:
        factors = factors.select(key, "factor")
        return (
            pairs.join(factors, key)
            if use_broadcast
            else lookup(pairs, factors, [key], "inner")
        )

    def update_factors(weighted_pairs: DataFrame, key: str) -> DataFrame:
        expected = F.expr("sum(invites * factor)") * overall_rate
        factor = ((F.sum("accepts") + 1) / (expected + 1)).alias("factor")
        return weighted_pairs.groupBy(key).agg(
            F.sum("invites"), F.sum("accepts"), factor
        )

    try:
        weighted_pairs = pairs.withColumn("factor", F.lit(1.0))
        for _ in range(iterations):
            agents = update_factors(weighted_pairs, "agent_sk")
            campaigns = materialize(
                update_factors(join_factors(agents, "agent_sk"), "campaign_sk")
            )
            weighted_pairs = join_factors(
                F.broadcast(campaigns) if use_broadcast else campaigns, "campaign_sk"
            )
        factors_by_kind = {"AGENT": materialize(agents), "CAMPAIGN": campaigns}
    finally:
        pairs.unpersist()

    output_cols = ("kind", "entity_sk", "invites", "accepts", "factor")
    return union_by_name(
        *[
            df.select(F.lit(kind), "*").toDF(*output_cols)
            for kind, df in factors_by_kind.items()
        ]
    )

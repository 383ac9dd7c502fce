"""A/B test and epsilon-greedy bandit routing. Both use a seeded hash of the request id, so reruns are deterministic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    when,
)

from tidemill.functions.numbers import uniform_hash
from tidemill.operators.relational import lookup_join
from tidemill.operators.serving.requests import with_request, with_response

SEED = 1337


def ab_branch(ratio: float | None, branches: int = 2, seed: int = SEED) -> Column:
    """Assign a fraction ``ratio`` of request ids to branch 0 and the rest to branch 1."""
    if ratio is None or not 0 <= ratio <= 1:
        raise ValueError("an A/B test needs a ratio between 0 and 1")
    if branches != 2:
        raise ValueError(f"an A/B test has exactly two branches, not {branches}")
    return when(uniform_hash(seed, "puid") < ratio, 0).otherwise(1)


@dataclass(frozen=True)
class Bandit:
    """Epsilon-greedy router that tracks rewards per client. ``unit`` is its key in the logged ``routing`` map."""

    unit: str = "bandit"
    branches: int = 3
    epsilon: float = 0.1
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.branches < 2 or not 0 <= self.epsilon <= 1:
            raise ValueError(
                "a bandit needs at least two branches and an epsilon between 0 and 1"
            )

    def decisions(self, log_df: DataFrame) -> DataFrame:
        """Extract each logged request's ``instances`` count and ``branch``, which are needed to attribute feedback."""
        branch = col("routing")[self.unit]
        valid_branch = (
            when(branch.between(0, self.branches - 1), branch)
            .cast("int")
            .alias("branch")
        )
        return with_response(with_request(log_df)).select(
            "log_id", "client_id", "puid", "ts", "instances", valid_branch
        )

    def credits(self, feedback_df: DataFrame) -> DataFrame:
        """Add ``tries`` and ``successes`` from each decision's reward. Both are 0 for an invalid branch or reward."""
        reward = coalesce("reward", lit(0.0))
        is_valid = col("branch").isNotNull() & reward.between(0, 1)
        return feedback_df.withColumns(
            {
                "tries": when(is_valid, col("instances")).otherwise(0).cast("long"),
                "successes": when(is_valid, floor(reward * col("instances"))).otherwise(
                    0
                ),
            }
        )

    def tally(self, credits_df: DataFrame) -> DataFrame:
        """Sum tries and successes per client and branch, and add a success rate ``estimate`` (1 if untried)."""
        tries = F.sum("tries")
        successes = F.sum("successes")
        return (
            credits_df.filter(col("branch").isNotNull())
            .groupBy("client_id", "branch")
            .agg(
                tries.alias("tries"),
                successes.alias("successes"),
                ((successes + 1) / (tries + 1)).alias("estimate"),
            )
        )

    def state(self, credits_df: DataFrame, clients_df: DataFrame) -> DataFrame:
        """Return totals for every client and branch, including untried branches.

        ``is_best`` flags each client's branch with the highest estimate. Ties go to the lowest branch index.
        """
        zero_counts_df = (
            clients_df.select("client_id")
            .distinct()
            .select(
                "client_id",
                explode(lit(list(range(self.branches)))).alias("branch"),
                lit(0).alias("tries"),
                lit(0).alias("successes"),
            )
        )
        rank_window = Window.partitionBy("client_id").orderBy(
            desc("estimate"), "branch"
        )
        totals_df = self.tally(
            credits_df.select(*zero_counts_df.columns).union(zero_counts_df)
        )
        return totals_df.withColumn("is_best", row_number().over(rank_window) == 1)

    def route(self, requests_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Add the client's ``best_branch`` and the chosen ``branch``, exploring another with probability epsilon."""
        best_branches_df = state_df.filter("is_best").select(
            "client_id", col("branch").alias("best_branch")
        )
        best_branch = coalesce("best_branch", lit(0))
        explore_index = floor(
            uniform_hash(self.seed, lit("other"), "puid") * (self.branches - 1)
        ).cast("int")
        should_explore = uniform_hash(self.seed, lit("explore"), "puid") < self.epsilon
        branch = when(
            should_explore, explore_index + (explore_index >= best_branch).cast("int")
        ).otherwise(best_branch)
        return lookup_join(
            requests_df, best_branches_df, ["client_id"], "left"
        ).withColumns({"best_branch": best_branch, "branch": branch})

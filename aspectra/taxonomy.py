"""Label space of the analysis: aspects, sentiments and channels.

The taxonomy is a parameter of every operator; the telecom taxonomy is the
default.  Order matters: it is the order of label vectors, the tie-break order
of rankings and the order of per-aspect output rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Taxonomy:
    aspects: tuple[str, ...]
    sentiments: tuple[str, ...] = ("positive", "negative", "neutral")
    channels: tuple[str, ...] = ()
    default_sentiment: str = "neutral"

    # ----- literal columns -------------------------------------------------
    def aspects_col(self) -> Column:
        return F.array(*[F.lit(a) for a in self.aspects])

    def sentiments_col(self) -> Column:
        return F.array(*[F.lit(s) for s in self.sentiments])

    def aspect_index(self, col: Column) -> Column:
        """0-based taxonomy index of an aspect column, null when unknown."""
        pos = F.array_position(self.aspects_col(), col)
        return F.when(pos > 0, (pos - 1).cast("int"))

    def sentiment_index(self, col: Column) -> Column:
        """0-based sentiment class id (positive 0, negative 1, neutral 2)."""
        pos = F.array_position(self.sentiments_col(), col)
        return F.when(pos > 0, (pos - 1).cast("int"))

    @property
    def n_aspects(self) -> int:
        return len(self.aspects)


# The 15 telecom aspects, in taxonomy order.
TELECOM_ASPECTS = (
    "network_coverage", "internet_speed", "call_quality", "customer_support",
    "billing", "recharge_plans", "data_balance", "roaming", "sim_activation",
    "mobile_app_experience", "ott_bundle_services", "pricing",
    "value_for_money", "data_validity", "5g_experience",
)

# The five feedback source channels.
TELECOM_CHANNELS = (
    "app_review", "twitter", "complaint_ticket", "survey", "customer_care_chat",
)

TELECOM = Taxonomy(aspects=TELECOM_ASPECTS, channels=TELECOM_CHANNELS)
